WITH earlier AS (FROM bronze_forecasts WHERE load_timestamp < '2025-03-10')
SELECT location, observation_date,
       CASE WHEN was.day_number IS NULL THEN 'added' WHEN now.day_number IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       was.avg_temperature AS old_avg_temperature, now.avg_temperature AS new_avg_temperature,
       was.max_temperature AS old_max_temperature, now.max_temperature AS new_max_temperature,
       was.total_precipitation AS old_total_precipitation,
       now.total_precipitation AS new_total_precipitation
FROM (WITH bronze_forecasts AS (FROM earlier) SELECT * FROM ${gold_daily}) AS was
FULL JOIN ${gold_daily} AS now USING (location, observation_date)
WHERE was.avg_temperature IS DISTINCT FROM now.avg_temperature
   OR was.max_temperature IS DISTINCT FROM now.max_temperature
   OR was.total_precipitation IS DISTINCT FROM now.total_precipitation
