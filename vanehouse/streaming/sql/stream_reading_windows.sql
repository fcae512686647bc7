WITH counted AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, observed_at::TIMESTAMP)
              - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM (SELECT DISTINCT * FROM current_readings)
    WHERE location IS NOT NULL AND observed_at IS NOT NULL AND temperature_2m BETWEEN -50 AND 130
)
SELECT location, window_start, count(*) AS readings, avg(temperature_2m) AS avg_temperature,
       min(temperature_2m) AS min_temperature, max(temperature_2m) AS max_temperature,
       max(wind_speed_10m) AS max_wind_speed
FROM counted
GROUP BY ALL
