-- Yearly statistics per stored country name and integer year.
SELECT country, CAST(year(ts) AS INTEGER) AS year,
       avg(carbon_direct) AS carbon_mean, min(carbon_direct) AS carbon_min, max(carbon_direct) AS carbon_max,
       avg(cfe_pct) AS cfe_mean, min(cfe_pct) AS cfe_min, max(cfe_pct) AS cfe_max
FROM grid_readings
GROUP BY country, year(ts)
