-- Recorded runs per planned configuration and the runs still missing.
SELECT p.experiment, p.repetitions, count(t.query_duration) AS runs,
       greatest(p.repetitions - count(t.query_duration), 0) AS missing,
       count(t.query_duration) >= p.repetitions AS complete,
       avg(t.query_duration) AS mean_query
FROM run_plan AS p
LEFT JOIN (SELECT DISTINCT * FROM run_timings) AS t
  ON t.measurement = p.measurement AND t.api = p.api AND t.custom = p.custom
 AND t.format IS NOT DISTINCT FROM p.format AND t.cached IS NOT DISTINCT FROM p.cached
GROUP BY p.experiment, p.repetitions
