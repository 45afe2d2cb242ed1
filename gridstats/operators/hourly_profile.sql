-- Mean carbon intensity and CFE by UTC hour of day per country and year.
WITH h AS (
    SELECT country, CAST(year(ts) AS INTEGER) AS year, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS rows,
           avg(carbon_direct) AS carbon_mean, avg(cfe_pct) AS cfe_mean
    FROM grid_readings
    GROUP BY country, year(ts), hour(ts)
)
SELECT country, year, hour, rows, carbon_mean, cfe_mean,
       CASE WHEN carbon_mean IS NOT NULL THEN CAST(row_number() OVER (
           PARTITION BY country, year, carbon_mean IS NULL ORDER BY carbon_mean, hour) AS INTEGER) END AS rank_clean
FROM h
