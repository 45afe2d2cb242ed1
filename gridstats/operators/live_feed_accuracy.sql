WITH live AS (
  SELECT zone_id, ts, arg_max(struct_pack(c := carbon_direct), struct_pack(a := arrived_at, m := message_id)).c AS live, min(arrived_at) AS first_at
  FROM live_readings GROUP BY ALL
), snapshots AS (
  SELECT zone_id, ts, regexp_extract(source_file, 'snapshots/([^/]*)/', 1) AS snapshot, avg(carbon_direct) AS mean
  FROM grid_readings WHERE ts BETWEEN (SELECT min(ts) FROM live_readings) AND (SELECT max(ts) FROM live_readings) GROUP BY ALL
), files AS (
  SELECT zone_id, ts, arg_max(struct_pack(c := mean), snapshot).c AS delivered FROM snapshots GROUP BY ALL
), hours AS (
  SELECT coalesce(l.zone_id, f.zone_id) AS zone_id, coalesce(l.ts, f.ts) AS ts, l.zone_id IS NOT NULL AS l, f.zone_id IS NOT NULL AS f, live - delivered AS error, first_at
  FROM live l FULL JOIN files f ON l.zone_id = f.zone_id AND l.ts = f.ts
)
SELECT zone_id, strftime(ts, '%Y_%m') AS date, count(*) FILTER (NOT f) AS live_only, count(*) FILTER (NOT l) AS delivered_only,
       count(*) FILTER (l AND f) AS "both", count(error) AS compared, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error,
       avg(epoch_us(first_at) - epoch_us(ts)) / 3.6e9 AS mean_delay
FROM hours GROUP BY ALL
