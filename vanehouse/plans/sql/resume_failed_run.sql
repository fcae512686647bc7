WITH enlarged AS ${bronze_after_load}
SELECT location, count(*) FILTER (layer = 'bronze') AS bronze_rows,
       count(*) FILTER (layer = 'silver_hourly') AS silver_hourly_rows,
       count(*) FILTER (layer = 'silver_daily') AS silver_daily_rows,
       count(*) FILTER (layer = 'gold_daily') AS gold_daily_rows,
       count(*) FILTER (layer = 'gold_weekly') AS gold_weekly_rows,
       max(ingestion_timestamp) AS newest_ingestion
FROM (
    WITH bronze_forecasts AS (FROM enlarged)
    SELECT location, 'silver_hourly' AS layer, ingestion_timestamp FROM ${silver_hourly}
    UNION ALL SELECT metadata.location, 'bronze', NULL FROM bronze_forecasts
    UNION ALL SELECT location, 'silver_daily', NULL FROM ${silver_daily}
    UNION ALL SELECT location, 'gold_daily', NULL FROM ${gold_daily}
    UNION ALL SELECT location, 'gold_weekly', NULL FROM ${gold_weekly}
)
WHERE location IS NOT NULL
GROUP BY location
