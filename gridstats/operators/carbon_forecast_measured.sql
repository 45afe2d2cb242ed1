WITH usual AS (
  SELECT zone_id, hour(ts) AS h, avg(carbon_direct) AS naive
  FROM grid_readings WHERE ts < TIMESTAMP '2024-12-01' GROUP BY ALL
),
measured AS (
  SELECT zone_id, ts, avg(carbon_direct) AS actual
  FROM grid_readings WHERE ts >= TIMESTAMP '2024-12-01' AND carbon_direct IS NOT NULL GROUP BY ALL
)
SELECT m.zone_id, m.ts, m.actual, u.naive
FROM measured m LEFT JOIN usual u ON u.zone_id = m.zone_id AND u.h = hour(m.ts)
