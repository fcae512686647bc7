WITH hot AS (
    SELECT *, observed_at > lag(observed_at) OVER (PARTITION BY location ORDER BY observed_at)
                            + INTERVAL 6 HOUR AS after_gap
    FROM (SELECT DISTINCT * FROM current_readings)
    WHERE location IS NOT NULL AND observed_at IS NOT NULL AND temperature_2m BETWEEN 95 AND 130
), episodes AS (
    SELECT *,
           count(*) FILTER (after_gap) OVER (PARTITION BY location ORDER BY observed_at) AS episode
    FROM hot
)
SELECT location, min(observed_at) AS start_time, max(observed_at) AS end_time,
       count(*) AS readings, max(temperature_2m) AS peak_temperature
FROM episodes
GROUP BY location, episode
