-- Yearly statistics per stored country name and integer year, over the
-- registered readings view. Runs on Spark SQL.
SELECT country,
       YEAR(ts) AS year,
       AVG(carbon_direct) AS carbon_mean,
       MIN(carbon_direct) AS carbon_min,
       MAX(carbon_direct) AS carbon_max,
       AVG(cfe_pct) AS cfe_mean,
       MIN(cfe_pct) AS cfe_min,
       MAX(cfe_pct) AS cfe_max
FROM {view}
GROUP BY country, YEAR(ts)
ORDER BY country, year
