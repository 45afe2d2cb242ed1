-- One row per reading occurrence and broken range or consistency rule.
SELECT zone_id, ts, source_file, 'carbon_negative' AS rule, carbon_direct, cfe_pct
FROM grid_readings WHERE carbon_direct < 0 OR carbon_lifecycle < 0
UNION ALL
SELECT zone_id, ts, source_file, 'pct_out_of_range', carbon_direct, cfe_pct
FROM grid_readings WHERE cfe_pct < 0 OR cfe_pct > 100 OR renewable_pct < 0 OR renewable_pct > 100
UNION ALL
SELECT zone_id, ts, source_file, 'missing_measure', carbon_direct, cfe_pct
FROM grid_readings WHERE carbon_direct IS NULL OR cfe_pct IS NULL
UNION ALL
SELECT zone_id, ts, source_file, 'method_missing', carbon_direct, cfe_pct
FROM grid_readings WHERE is_estimated AND estimation_method IS NULL
UNION ALL
SELECT zone_id, ts, source_file, 'zone_country_mismatch', carbon_direct, cfe_pct
FROM grid_readings
WHERE (country = 'Italy' AND NOT starts_with(zone_id, 'IT-')) OR (country = 'Sweden' AND NOT starts_with(zone_id, 'SE-'))
