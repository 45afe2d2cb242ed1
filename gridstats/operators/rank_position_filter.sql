-- First and last five positions of the descending rankings of Italy's months.
WITH m AS (
    SELECT strftime(ts, '%Y_%m') AS date, avg(carbon_direct) AS carbon_intensity, avg(cfe_pct) AS cfe
    FROM grid_readings
    WHERE country = 'Italy'
    GROUP BY strftime(ts, '%Y_%m')
),
r AS (
    SELECT 'carbon_intensity' AS measure, row_number() OVER (ORDER BY carbon_intensity DESC, date) AS position,
           count(*) OVER () AS n, date, carbon_intensity, cfe
    FROM m WHERE carbon_intensity IS NOT NULL
    UNION ALL
    SELECT 'cfe', row_number() OVER (ORDER BY cfe DESC, date), count(*) OVER (), date, carbon_intensity, cfe
    FROM m WHERE cfe IS NOT NULL
)
SELECT measure, 'first' AS "end", CAST(position AS INTEGER) AS position, date, carbon_intensity, cfe FROM r WHERE position <= 5
UNION ALL
SELECT measure, 'last', CAST(position AS INTEGER), date, carbon_intensity, cfe FROM r WHERE position > n - 5
