-- The five months of Italy ranked by carbon_intensity ASC, ties by earlier month.
WITH m AS (
    SELECT strftime(ts, '%Y_%m') AS date, avg(carbon_direct) AS carbon_intensity, avg(cfe_pct) AS cfe
    FROM grid_readings
    WHERE country = 'Italy'
    GROUP BY strftime(ts, '%Y_%m')
)
SELECT position, date, carbon_intensity, cfe
FROM (
    SELECT CAST(row_number() OVER (ORDER BY carbon_intensity ASC, date) AS INTEGER) AS position, date, carbon_intensity, cfe
    FROM m
    WHERE carbon_intensity IS NOT NULL
) AS r
WHERE position <= 5
