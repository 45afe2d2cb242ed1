-- Least-squares line of carbon intensity against CFE share per country.
WITH s AS (
    SELECT country, count(*) AS n, var_pop(cfe_pct) AS vx, var_pop(carbon_direct) AS vy,
           covar_pop(carbon_direct, cfe_pct) AS cxy, avg(cfe_pct) AS mx, avg(carbon_direct) AS my
    FROM grid_readings
    WHERE carbon_direct IS NOT NULL AND cfe_pct IS NOT NULL
    GROUP BY country
)
SELECT country, n,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM s
