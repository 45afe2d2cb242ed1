-- Monthly means of every country as a view. Runs on Spark SQL; a condition on
-- the country reaches the scan.
CREATE OR REPLACE TEMPORARY VIEW {means} AS
SELECT country,
       concat(lpad(CAST(year(ts) AS STRING), 4, '0'), '_', lpad(CAST(month(ts) AS STRING), 2, '0')) AS date,
       AVG(carbon_direct) AS carbon_intensity,
       AVG(cfe_pct) AS cfe
FROM {view}
GROUP BY 1, 2
