-- A mean is rounded as a number of tenths, where a half is exact even as a double.
WITH days AS (
    SELECT location, observation_timestamp::DATE AS observation_date,
           round(sum(temperature_fahrenheit::DECIMAL(18, 9)) * 10 / count(*)) / 10
               AS avg_temperature,
           round(min(temperature_fahrenheit)::DECIMAL(18, 9), 1)::DOUBLE AS min_temperature,
           round(max(temperature_fahrenheit)::DECIMAL(18, 9), 1)::DOUBLE AS max_temperature,
           round(sum(humidity_percent) * 10 / count(humidity_percent)) / 10 AS avg_humidity,
           min(humidity_percent) AS min_humidity, max(humidity_percent) AS max_humidity,
           round(sum(precipitation_inches::DECIMAL(38, 9)), 2)::DOUBLE AS total_precipitation,
           count(*) AS num_observations
    FROM ${silver_hourly}
    WHERE is_valid_temperature
    GROUP BY ALL
)
SELECT location, observation_date, (row_number() OVER history)::INT AS day_number,
       avg_temperature, min_temperature, max_temperature,
       round(max_temperature - min_temperature, 1) AS temperature_range,
       CASE WHEN avg_temperature >= 90 THEN 'Very Hot' WHEN avg_temperature >= 80 THEN 'Hot'
            WHEN avg_temperature >= 70 THEN 'Warm' WHEN avg_temperature >= 60 THEN 'Mild'
            ELSE 'Cool' END AS temperature_category,
       round(avg_temperature - lag(avg_temperature) OVER history, 1) AS temp_change_from_prev_day,
       avg_humidity, min_humidity, max_humidity, total_precipitation,
       max_temperature >= 95 AS is_hot_day,
       coalesce(total_precipitation > 0.1, false) AS is_rainy_day, num_observations
FROM days
WINDOW history AS (PARTITION BY location ORDER BY observation_date)
