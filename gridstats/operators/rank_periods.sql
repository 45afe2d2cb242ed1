-- Every month of Italy ranked by carbon intensity, descending, ties by earlier month.
WITH m AS (
    SELECT strftime(ts, '%Y_%m') AS date, avg(carbon_direct) AS carbon_intensity, avg(cfe_pct) AS cfe
    FROM grid_readings
    WHERE country = 'Italy'
    GROUP BY strftime(ts, '%Y_%m')
)
SELECT 'carbon_intensity' AS measure,
       CAST(row_number() OVER (ORDER BY carbon_intensity DESC, date) AS INTEGER) AS position,
       date, carbon_intensity, cfe
FROM m
WHERE carbon_intensity IS NOT NULL
