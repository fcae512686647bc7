WITH states AS (
    SELECT *, total_precipitation_inches > 0.1 AS rainy,
           rainy <> lag(rainy) OVER (PARTITION BY location, forecast_date ORDER BY version)
               AS flipped
    FROM ${revision_intervals}
    WHERE total_precipitation_inches IS NOT NULL
)
SELECT location, forecast_date, count(*) FILTER (flipped) AS flips,
       max(valid_from) FILTER (flipped) AS last_flip_at, arg_max(rainy, version) AS ends_rainy
FROM states
GROUP BY ALL
HAVING flips >= 2
