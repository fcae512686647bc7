WITH compared AS (
    SELECT location, observation_date, num_observations, forecast_date,
           round(max_temperature - max_temperature_fahrenheit, 9) AS max_difference,
           round(min_temperature - min_temperature_fahrenheit, 9) AS min_difference,
           round(total_precipitation - total_precipitation_inches, 9) AS precipitation_difference
    FROM ${gold_daily}
    FULL JOIN (SELECT *, forecast_date::DATE AS observation_date FROM ${silver_daily})
        USING (location, observation_date)
)
SELECT * EXCLUDE (num_observations, forecast_date),
       CASE WHEN num_observations IS NULL THEN 'daily_only'
            WHEN forecast_date IS NULL THEN 'hourly_only'
            WHEN abs(max_difference) > 0.1 OR abs(min_difference) > 0.1
                 OR abs(precipitation_difference) > 0.01 THEN 'differs'
            WHEN max_difference + min_difference + precipitation_difference IS NULL
                THEN 'incomplete'
            ELSE 'agrees' END AS status
FROM compared
