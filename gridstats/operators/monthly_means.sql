-- Monthly means of Italy.
SELECT strftime(ts, '%Y_%m') AS date, avg(carbon_direct) AS carbon_intensity, avg(cfe_pct) AS cfe
FROM grid_readings
WHERE country = 'Italy'
GROUP BY strftime(ts, '%Y_%m')
