-- Year-over-year change of the yearly means per country.
WITH y AS (
    SELECT country, CAST(year(ts) AS INTEGER) AS year, avg(carbon_direct) AS carbon_mean, avg(cfe_pct) AS cfe_mean
    FROM grid_readings
    GROUP BY country, year(ts)
)
SELECT c.country, c.year, c.carbon_mean, c.cfe_mean,
       c.carbon_mean - p.carbon_mean AS carbon_change,
       CASE WHEN p.carbon_mean <> 0 THEN 100.0 * (c.carbon_mean - p.carbon_mean) / p.carbon_mean END AS carbon_change_pct,
       c.cfe_mean - p.cfe_mean AS cfe_change
FROM y AS c
JOIN y AS p ON p.country = c.country AND p.year = c.year - 1
