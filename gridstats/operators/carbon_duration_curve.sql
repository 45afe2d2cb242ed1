WITH finite AS (
  SELECT * FROM grid_readings WHERE isfinite(carbon_direct)
), hours AS (
  SELECT zone_id, ts, avg(carbon_direct) AS carbon FROM finite GROUP BY ALL
), zones AS (
  SELECT zone_id, min(country) AS country FROM finite GROUP BY ALL
), ranked AS (
  SELECT country, zone_id, ts, carbon, row_number() OVER (PARTITION BY country ORDER BY round(carbon, 6) DESC, ts, zone_id) AS position,
         count(*) OVER (PARTITION BY country) AS n
  FROM hours JOIN zones USING (zone_id)
)
SELECT country, zone_id, ts, carbon, position, position / n AS share FROM ranked
