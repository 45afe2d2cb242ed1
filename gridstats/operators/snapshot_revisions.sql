-- Earliest against latest snapshot of every zone-hour delivered in two or more snapshots.
WITH s AS (
    SELECT zone_id, ts, regexp_extract(source_file, 'snapshots/([^/]*)/', 1) AS snapshot,
           avg(carbon_direct) AS carbon, avg(cfe_pct) AS cfe, bool_or(coalesce(is_estimated, false)) AS est
    FROM grid_readings
    GROUP BY ALL
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id, ts ORDER BY snapshot) AS up,
           row_number() OVER (PARTITION BY zone_id, ts ORDER BY snapshot DESC) AS down,
           count(*) OVER (PARTITION BY zone_id, ts) AS k
    FROM s
)
SELECT o.zone_id, o.ts, o.snapshot AS old_snapshot, w.snapshot AS new_snapshot,
       o.carbon AS old_carbon, w.carbon AS new_carbon, w.carbon - o.carbon AS carbon_delta,
       o.cfe AS old_cfe, w.cfe AS new_cfe, w.cfe - o.cfe AS cfe_delta,
       o.est AS was_estimated, w.est AS now_estimated
FROM r AS o
JOIN r AS w ON w.zone_id = o.zone_id AND w.ts = o.ts AND w.down = 1
WHERE o.up = 1 AND o.k >= 2
