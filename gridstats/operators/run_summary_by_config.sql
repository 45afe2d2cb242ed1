-- Run-time statistics per full run configuration.
SELECT measurement, mode, api, format, cached, coalesced, custom, count(*) AS runs,
       avg(query_duration) AS mean_query, stddev_samp(query_duration) AS stddev_query,
       min(query_duration) AS min_query, max(query_duration) AS max_query,
       count(fs_duration) AS saved_runs, avg(fs_duration) AS mean_fs, avg(influx_duration) AS mean_influx,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT * FROM run_timings) AS t
GROUP BY measurement, mode, api, format, cached, coalesced, custom
