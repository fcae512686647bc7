WITH remaining AS (
    FROM bronze_forecasts WHERE load_timestamp::DATE NOT BETWEEN '2025-03-10' AND '2025-03-12'
),
repaired_hours AS (WITH bronze_forecasts AS (FROM remaining) SELECT * FROM ${silver_hourly}),
repaired_days AS (
    WITH bronze_forecasts AS (FROM remaining)
    SELECT location, forecast_date::DATE AS observation_date, max_temperature_fahrenheit
    FROM ${silver_daily}
),
repaired_gold AS (WITH bronze_forecasts AS (FROM remaining) SELECT * FROM ${gold_daily}),
fates AS (
    SELECT location, observation_timestamp::DATE AS observation_date,
           CASE WHEN earlier.load_timestamp::DATE BETWEEN '2025-03-10' AND '2025-03-12'
                THEN later.load_timestamp IS NOT NULL END AS is_replaced
    FROM ${silver_hourly} AS earlier
    LEFT JOIN repaired_hours AS later USING (location, observation_timestamp)
    UNION ALL
    SELECT location, forecast_date::DATE, NULL FROM ${silver_daily}
),
counts AS (
    SELECT location, observation_date, count(*) FILTER (is_replaced) AS replaced_hours,
           count(*) FILTER (NOT is_replaced) AS deleted_hours
    FROM fates GROUP BY ALL
)
SELECT counts.*, max_temperature_fahrenheit, day_number, avg_temperature,
       temp_change_from_prev_day, total_precipitation, num_observations
FROM counts
LEFT JOIN repaired_days USING (location, observation_date)
LEFT JOIN repaired_gold USING (location, observation_date)
