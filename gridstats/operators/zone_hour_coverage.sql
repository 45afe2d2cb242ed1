-- Distinct hours present per zone and year against the hours of the year.
WITH g AS (
    SELECT zone_id, CAST(year(ts) AS INTEGER) AS year, min(country) AS yc, count(*) AS rows,
           count(DISTINCT ts) AS hours_present, min(ts) AS first_ts, max(ts) AS last_ts
    FROM grid_readings
    GROUP BY zone_id, year(ts)
)
SELECT zone_id, year, min(yc) OVER (PARTITION BY zone_id) AS country, rows, hours_present,
       CAST(CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 8784 ELSE 8760 END AS INTEGER) AS hours_in_year,
       hours_present / CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 8784.0 ELSE 8760.0 END AS coverage,
       first_ts, last_ts,
       CAST(date_diff('hour', first_ts, last_ts) + 1 - hours_present AS BIGINT) AS missing_in_span
FROM g
