-- The four rankings of one country's months, each from its table function. Runs on Spark SQL.
SELECT 'by_carbon_intensity_top' AS result, * FROM carbon_top(:country, :k)
UNION ALL SELECT 'by_carbon_intensity_bottom', * FROM carbon_bottom(:country, :k)
UNION ALL SELECT 'by_cfe_top', * FROM cfe_top(:country, :k)
UNION ALL SELECT 'by_cfe_bottom', * FROM cfe_bottom(:country, :k)
