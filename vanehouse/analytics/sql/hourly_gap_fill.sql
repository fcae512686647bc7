WITH anchors AS (
    SELECT location, observation_timestamp, temperature_fahrenheit,
           lead(temperature_fahrenheit) OVER timeline AS next_temperature,
           date_diff('hour', observation_timestamp, lead(observation_timestamp) OVER timeline)
               AS span
    FROM ${silver_hourly}
    WHERE is_valid_temperature AND minute(observation_timestamp) = 0
    WINDOW timeline AS (PARTITION BY location ORDER BY observation_timestamp)
)
SELECT location, observation_timestamp, temperature_fahrenheit, false AS is_filled FROM anchors
UNION ALL
SELECT location, observation_timestamp + to_hours(step),
       (temperature_fahrenheit * (span - step) + next_temperature * step) / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM anchors WHERE span <= 25)
