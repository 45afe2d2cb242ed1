WITH months AS (
  SELECT strftime(ts, '%Y_%m') AS date, avg(carbon_direct) AS carbon_intensity, avg(cfe_pct) AS cfe
  FROM grid_readings WHERE country = 'Italy' GROUP BY 1
), ranked AS (
  SELECT 'by_carbon_intensity_top' AS result, row_number() OVER (ORDER BY carbon_intensity DESC, date) AS position, * FROM months WHERE carbon_intensity IS NOT NULL
  UNION ALL SELECT 'by_carbon_intensity_bottom', row_number() OVER (ORDER BY carbon_intensity, date), * FROM months WHERE carbon_intensity IS NOT NULL
  UNION ALL SELECT 'by_cfe_top', row_number() OVER (ORDER BY cfe DESC, date), * FROM months WHERE cfe IS NOT NULL
  UNION ALL SELECT 'by_cfe_bottom', row_number() OVER (ORDER BY cfe, date), * FROM months WHERE cfe IS NOT NULL
)
SELECT result, CAST(position AS INTEGER) AS position, date, carbon_intensity, cfe FROM ranked WHERE position <= 5
