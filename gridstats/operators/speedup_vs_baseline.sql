-- Speed-up of each configuration over the single-machine baseline.
WITH t AS (SELECT * FROM (SELECT DISTINCT * FROM run_timings) AS d WHERE custom IS NOT NULL),
b AS (SELECT measurement, custom, avg(query_duration) AS baseline_mean FROM t WHERE api = 'baseline' GROUP BY ALL),
c AS (
    SELECT measurement, custom, api, format, cached, count(*) AS runs, avg(query_duration) AS mean_query
    FROM t WHERE api <> 'baseline' GROUP BY ALL
)
SELECT c.measurement, c.custom, c.api, c.format, c.cached, c.runs, c.mean_query, b.baseline_mean,
       CASE WHEN c.mean_query <> 0 THEN b.baseline_mean / c.mean_query END AS speedup
FROM c JOIN b ON b.measurement = c.measurement AND b.custom = c.custom
