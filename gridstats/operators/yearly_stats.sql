-- Yearly statistics per country and year: four-digit year text, Italy and
-- Sweden shortened to IT and SE, other names unchanged.
SELECT lpad(CAST(y AS VARCHAR), 4, '0') AS date,
       CASE WHEN c = 'Italy' THEN 'IT' WHEN c = 'Sweden' THEN 'SE' ELSE c END AS country,
       carbon_mean, carbon_min, carbon_max, cfe_mean, cfe_min, cfe_max
FROM (
    SELECT country AS c, year(ts) AS y,
           avg(carbon_direct) AS carbon_mean, min(carbon_direct) AS carbon_min, max(carbon_direct) AS carbon_max,
           avg(cfe_pct) AS cfe_mean, min(cfe_pct) AS cfe_min, max(cfe_pct) AS cfe_max
    FROM grid_readings
    GROUP BY country, year(ts)
) AS g
