-- The ten readings of lowest carbon intensity per country and year.
SELECT country, year, position, zone_id, ts, carbon_direct, cfe_pct
FROM (
    SELECT country, CAST(year(ts) AS INTEGER) AS year,
           CAST(row_number() OVER (PARTITION BY country, year(ts)
                                   ORDER BY carbon_direct, ts, zone_id, source_file) AS INTEGER) AS position,
           zone_id, ts, carbon_direct, cfe_pct
    FROM grid_readings
    WHERE carbon_direct IS NOT NULL
) AS r
WHERE position <= 10
