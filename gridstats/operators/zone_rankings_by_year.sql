-- Zones of each country and year ranked by mean carbon intensity, cleanest first.
WITH z AS (
    SELECT zone_id, CAST(year(ts) AS INTEGER) AS year, min(country) AS country,
           avg(carbon_direct) AS carbon_mean, avg(cfe_pct) AS cfe_mean
    FROM grid_readings
    GROUP BY zone_id, year(ts)
)
SELECT country, year, zone_id,
       CAST(row_number() OVER (PARTITION BY country, year ORDER BY carbon_mean, zone_id) AS INTEGER) AS position,
       count(*) OVER (PARTITION BY country, year) AS zones,
       carbon_mean, cfe_mean
FROM z
WHERE carbon_mean IS NOT NULL
