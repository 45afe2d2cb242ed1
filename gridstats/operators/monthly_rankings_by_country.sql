-- Top and bottom five months of both measures within each country.
WITH m AS (
    SELECT country, strftime(ts, '%Y_%m') AS date, avg(carbon_direct) AS carbon_intensity, avg(cfe_pct) AS cfe
    FROM grid_readings
    GROUP BY country, strftime(ts, '%Y_%m')
),
r AS (
    SELECT country, 'carbon_intensity' AS measure, 'top' AS "end",
           row_number() OVER (PARTITION BY country ORDER BY carbon_intensity DESC, date) AS position, date, carbon_intensity, cfe
    FROM m WHERE carbon_intensity IS NOT NULL
    UNION ALL
    SELECT country, 'carbon_intensity', 'bottom',
           row_number() OVER (PARTITION BY country ORDER BY carbon_intensity ASC, date), date, carbon_intensity, cfe
    FROM m WHERE carbon_intensity IS NOT NULL
    UNION ALL
    SELECT country, 'cfe', 'top',
           row_number() OVER (PARTITION BY country ORDER BY cfe DESC, date), date, carbon_intensity, cfe
    FROM m WHERE cfe IS NOT NULL
    UNION ALL
    SELECT country, 'cfe', 'bottom',
           row_number() OVER (PARTITION BY country ORDER BY cfe ASC, date), date, carbon_intensity, cfe
    FROM m WHERE cfe IS NOT NULL
)
SELECT country, measure, "end", CAST(position AS INTEGER) AS position, date, carbon_intensity, cfe
FROM r
WHERE position <= 5
