-- The five monthly tables of Italy stacked with a result name.
WITH m AS (
    SELECT strftime(ts, '%Y_%m') AS date, avg(carbon_direct) AS carbon_intensity, avg(cfe_pct) AS cfe
    FROM grid_readings
    WHERE country = 'Italy'
    GROUP BY strftime(ts, '%Y_%m')
),
r AS (
    SELECT 'by_date' AS result, row_number() OVER (ORDER BY date) AS position, date, carbon_intensity, cfe FROM m
    UNION ALL
    SELECT 'by_carbon_intensity_top', row_number() OVER (ORDER BY carbon_intensity DESC, date), date, carbon_intensity, cfe
    FROM m WHERE carbon_intensity IS NOT NULL
    UNION ALL
    SELECT 'by_carbon_intensity_bottom', row_number() OVER (ORDER BY carbon_intensity ASC, date), date, carbon_intensity, cfe
    FROM m WHERE carbon_intensity IS NOT NULL
    UNION ALL
    SELECT 'by_cfe_top', row_number() OVER (ORDER BY cfe DESC, date), date, carbon_intensity, cfe
    FROM m WHERE cfe IS NOT NULL
    UNION ALL
    SELECT 'by_cfe_bottom', row_number() OVER (ORDER BY cfe ASC, date), date, carbon_intensity, cfe
    FROM m WHERE cfe IS NOT NULL
)
SELECT result, CAST(position AS INTEGER) AS position, date, carbon_intensity, cfe
FROM r
WHERE result = 'by_date' OR position <= 5
