-- Monthly means of one country as SQL: a view of the monthly aggregate, then
-- the months in date order. Runs on Spark SQL.
CREATE OR REPLACE TEMPORARY VIEW {base} AS
SELECT concat(lpad(CAST(year(ts) AS STRING), 4, '0'), '_', lpad(CAST(month(ts) AS STRING), 2, '0')) AS date,
       AVG(carbon_direct) AS carbon_intensity,
       AVG(cfe_pct) AS cfe
FROM {view}
WHERE country = {country}
GROUP BY 1
