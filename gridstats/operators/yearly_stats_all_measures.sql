-- Yearly mean, minimum, maximum and counts of each of the four measures.
SELECT country, CAST(year(ts) AS INTEGER) AS year, 'carbon_direct' AS measure, count(*) AS rows,
       count(carbon_direct) AS non_null, avg(carbon_direct) AS mean, min(carbon_direct) AS min, max(carbon_direct) AS max
FROM grid_readings GROUP BY country, year(ts)
UNION ALL
SELECT country, CAST(year(ts) AS INTEGER), 'carbon_lifecycle', count(*),
       count(carbon_lifecycle), avg(carbon_lifecycle), min(carbon_lifecycle), max(carbon_lifecycle)
FROM grid_readings GROUP BY country, year(ts)
UNION ALL
SELECT country, CAST(year(ts) AS INTEGER), 'cfe_pct', count(*),
       count(cfe_pct), avg(cfe_pct), min(cfe_pct), max(cfe_pct)
FROM grid_readings GROUP BY country, year(ts)
UNION ALL
SELECT country, CAST(year(ts) AS INTEGER), 'renewable_pct', count(*),
       count(renewable_pct), avg(renewable_pct), min(renewable_pct), max(renewable_pct)
FROM grid_readings GROUP BY country, year(ts)
