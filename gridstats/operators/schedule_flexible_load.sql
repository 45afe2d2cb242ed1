WITH hourly AS (
  SELECT zone_id, ts, avg(carbon_direct) AS value
  FROM grid_readings WHERE carbon_direct IS NOT NULL GROUP BY zone_id, ts
),
steps AS (SELECT unnest(range(4)) AS h),
jobs AS (
  SELECT s.zone_id, s.ts, avg(v.value) AS carbon
  FROM (SELECT zone_id, ts, ts + h * INTERVAL 1 HOUR AS at FROM hourly, steps) s
  JOIN hourly v ON v.zone_id = s.zone_id AND v.ts = s.at
  GROUP BY s.zone_id, s.ts HAVING count(*) = 4
)
SELECT zone_id, CAST(ts AS DATE) AS day, count(*) AS starts,
  min(struct_pack(c := round(carbon, 6), t := ts)).t AS best_start,
  min(carbon) AS best_carbon, max(carbon) AS worst_carbon
FROM jobs GROUP BY zone_id, CAST(ts AS DATE)
