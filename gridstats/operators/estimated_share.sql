-- Share of estimated readings per zone and month, with the most common method.
WITH g AS (
    SELECT zone_id, strftime(ts, '%Y_%m') AS month, count(*) AS rows,
           count(*) FILTER (WHERE is_estimated) AS estimated_rows,
           count(DISTINCT estimation_method) FILTER (WHERE is_estimated) AS methods
    FROM grid_readings
    GROUP BY zone_id, strftime(ts, '%Y_%m')
),
m AS (
    SELECT zone_id, strftime(ts, '%Y_%m') AS month, estimation_method, count(*) AS n
    FROM grid_readings
    WHERE is_estimated AND estimation_method IS NOT NULL
    GROUP BY ALL
),
t AS (
    SELECT zone_id, month, estimation_method,
           row_number() OVER (PARTITION BY zone_id, month ORDER BY n DESC, estimation_method) AS r
    FROM m
)
SELECT g.zone_id, g.month, g.rows, g.estimated_rows, g.estimated_rows / g.rows AS estimated_share,
       t.estimation_method AS top_method, g.methods
FROM g
LEFT JOIN t ON t.zone_id = g.zone_id AND t.month = g.month AND t.r = 1
