WITH means AS (
    SELECT location, date_trunc('month', observation_timestamp)::DATE AS month_start,
           hour(observation_timestamp)::INT AS hour_of_day, count(*) AS hours,
           avg(temperature_fahrenheit) AS mean_temperature
    FROM ${silver_hourly}
    WHERE is_valid_temperature
    GROUP BY ALL
)
SELECT *,
       mean_temperature - avg(mean_temperature) OVER (PARTITION BY location, month_start)
           AS departure
FROM means
