-- Zone-hours delivered more than once, exact repeats told apart from conflicting versions.
WITH d AS (
    SELECT ts, country, zone_name, zone_id, carbon_direct, carbon_lifecycle, cfe_pct, renewable_pct,
           data_source, is_estimated, estimation_method, source_file, count(*) AS n
    FROM grid_readings
    GROUP BY ALL
)
SELECT zone_id, ts, sum(n) AS rows, count(*) AS versions,
       count(DISTINCT regexp_extract(source_file, 'snapshots/([^/]*)/', 1)) AS snapshots,
       count(*) > 1 AND count(DISTINCT struct_pack(a := carbon_direct, b := carbon_lifecycle, c := cfe_pct,
                                                   d := renewable_pct, e := is_estimated)) > 1 AS conflicting
FROM d
GROUP BY zone_id, ts
HAVING sum(n) > 1
