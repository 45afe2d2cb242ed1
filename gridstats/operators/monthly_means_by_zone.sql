-- Monthly means per zone with the smallest stored country name.
SELECT zone_id, strftime(ts, '%Y_%m') AS date, min(country) AS country,
       avg(carbon_direct) AS carbon_intensity, avg(cfe_pct) AS cfe, count(*) AS hours
FROM grid_readings
GROUP BY zone_id, strftime(ts, '%Y_%m')
