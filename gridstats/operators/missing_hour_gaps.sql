-- Runs of consecutive missing hours inside each zone's reporting span.
WITH h AS (SELECT DISTINCT zone_id, ts FROM grid_readings),
n AS (SELECT zone_id, ts, lead(ts) OVER (PARTITION BY zone_id ORDER BY ts) AS next_ts FROM h)
SELECT zone_id, ts + INTERVAL 1 HOUR AS gap_start, next_ts - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', ts, next_ts) - 1 AS BIGINT) AS hours
FROM n
WHERE next_ts IS NOT NULL AND date_diff('hour', ts, next_ts) > 1
