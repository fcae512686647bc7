WITH wet AS (
    SELECT location, observation_timestamp AS time, precipitation_inches AS inches,
           time - lag(time) OVER (PARTITION BY location ORDER BY time) > INTERVAL 3 HOUR
               AS after_gap
    FROM ${silver_hourly} WHERE precipitation_inches > 0
), events AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY location ORDER BY time) AS event
    FROM wet
)
SELECT location, min(time) AS start_time, max(time) AS end_time, count(*) AS wet_hours,
       sum(inches) AS total_inches, max(inches) AS peak_inches,
       first(time ORDER BY inches DESC, time) AS peak_time
FROM events
GROUP BY location, event
