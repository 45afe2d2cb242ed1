-- One ranking of a country's months as a table function: the k first months by
-- one measure, ties by the earlier month. Runs on Spark SQL.
CREATE OR REPLACE TEMPORARY FUNCTION {name}(of_country STRING DEFAULT 'Italy', k INT DEFAULT 5)
RETURNS TABLE (position INT, date STRING, carbon_intensity DOUBLE, cfe DOUBLE)
RETURN SELECT position, date, carbon_intensity, cfe
FROM (
  SELECT row_number() OVER (ORDER BY {measure} {direction}, date) AS position, date, carbon_intensity, cfe
  FROM {means}
  WHERE country = {name}.of_country AND {measure} IS NOT NULL
)
WHERE position <= {name}.k
