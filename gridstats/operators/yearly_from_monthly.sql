-- Yearly means rebuilt from monthly means weighted by their non-NULL counts.
WITH m AS (
    SELECT country, strftime(ts, '%Y_%m') AS date,
           avg(carbon_direct) AS carbon_intensity, avg(cfe_pct) AS cfe,
           count(carbon_direct) AS carbon_n, count(cfe_pct) AS cfe_n
    FROM grid_readings
    GROUP BY country, strftime(ts, '%Y_%m')
)
SELECT country, CAST(substr(date, 1, 4) AS INTEGER) AS year, count(*) AS months,
       sum(CASE WHEN carbon_intensity IS NOT NULL THEN carbon_intensity * carbon_n END)
         / sum(CASE WHEN carbon_intensity IS NOT NULL THEN carbon_n END) AS carbon_mean,
       sum(CASE WHEN cfe IS NOT NULL THEN cfe * cfe_n END)
         / sum(CASE WHEN cfe IS NOT NULL THEN cfe_n END) AS cfe_mean
FROM m
GROUP BY country, CAST(substr(date, 1, 4) AS INTEGER)
