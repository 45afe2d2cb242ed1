-- Monthly means of every country with the rows per month.
SELECT country, strftime(ts, '%Y_%m') AS date, avg(carbon_direct) AS carbon_intensity, avg(cfe_pct) AS cfe,
       count(*) AS hours
FROM grid_readings
GROUP BY country, strftime(ts, '%Y_%m')
