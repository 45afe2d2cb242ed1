WITH delivered AS (
  SELECT zone_id, date_trunc('hour', ts) AS ts, regexp_extract(source_file, 'snapshots/(\d{4}-\d{2}-\d{2})', 1) AS snapshot,
    avg(carbon_direct) FILTER (carbon_direct >= 0 AND isfinite(carbon_direct)) AS carbon,
    avg(cfe_pct) FILTER (cfe_pct >= 0 AND cfe_pct <= 100) AS cfe
  FROM (SELECT DISTINCT * FROM grid_readings) GROUP BY ALL
),
carbon AS (SELECT zone_id, ts, hour(ts) AS h, arg_max(carbon, snapshot) AS v FROM delivered WHERE carbon IS NOT NULL GROUP BY ALL),
cfe AS (SELECT zone_id, ts, hour(ts) AS h, arg_max(cfe, snapshot) AS v FROM delivered WHERE cfe IS NOT NULL GROUP BY ALL),
zones AS (
  SELECT zone_id, min(country) AS country, date_trunc('hour', min(ts)) AS a, date_trunc('hour', max(ts)) AS b
  FROM grid_readings GROUP BY zone_id
),
hours AS (SELECT *, hour(ts) AS h FROM (SELECT zone_id, country, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS ts FROM zones))
SELECT hours.zone_id, hours.ts, hours.country,
  CASE WHEN c0.ts = c1.ts THEN c0.v
    ELSE coalesce(c0.v + (c1.v - c0.v) * epoch(hours.ts - c0.ts) / epoch(c1.ts - c0.ts), c0.v, c1.v) END AS carbon_direct,
  CASE WHEN f0.ts = f1.ts THEN f0.v
    ELSE coalesce(f0.v + (f1.v - f0.v) * epoch(hours.ts - f0.ts) / epoch(f1.ts - f0.ts), f0.v, f1.v) END AS cfe_pct,
  coalesce(c0.ts, c1.ts) IS NOT NULL AND c0.ts IS DISTINCT FROM c1.ts AS carbon_filled,
  coalesce(f0.ts, f1.ts) IS NOT NULL AND f0.ts IS DISTINCT FROM f1.ts AS cfe_filled
FROM hours
ASOF LEFT JOIN carbon c0 ON c0.zone_id = hours.zone_id AND c0.h = hours.h AND hours.ts >= c0.ts
ASOF LEFT JOIN carbon c1 ON c1.zone_id = hours.zone_id AND c1.h = hours.h AND hours.ts <= c1.ts
ASOF LEFT JOIN cfe f0 ON f0.zone_id = hours.zone_id AND f0.h = hours.h AND hours.ts >= f0.ts
ASOF LEFT JOIN cfe f1 ON f1.zone_id = hours.zone_id AND f1.h = hours.h AND hours.ts <= f1.ts
