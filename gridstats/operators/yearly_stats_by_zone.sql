-- Yearly statistics per zone; country is the smallest stored name of the zone-year.
SELECT zone_id, CAST(year(ts) AS INTEGER) AS year, min(country) AS country, count(*) AS rows,
       avg(carbon_direct) AS carbon_mean, min(carbon_direct) AS carbon_min, max(carbon_direct) AS carbon_max,
       avg(cfe_pct) AS cfe_mean, min(cfe_pct) AS cfe_min, max(cfe_pct) AS cfe_max
FROM grid_readings
GROUP BY zone_id, year(ts)
