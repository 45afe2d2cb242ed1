WITH months AS (
  SELECT regexp_extract(source_file, 'snapshots/([^/]*)/', 1) AS delivery, country, strftime(ts, '%Y_%m') AS date,
         count(*) AS n, sum(carbon_direct) AS c, count(carbon_direct) AS cn, sum(cfe_pct) AS f, count(cfe_pct) AS fn
  FROM grid_readings GROUP BY ALL
)
SELECT delivery, country, date, n AS new_rows, CAST(sum(n) OVER w AS BIGINT) AS hours,
       sum(c) OVER w / nullif(sum(cn) OVER w, 0) AS carbon_intensity, sum(f) OVER w / nullif(sum(fn) OVER w, 0) AS cfe
FROM months WINDOW w AS (PARTITION BY country, date ORDER BY delivery)
