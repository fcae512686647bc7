-- A label takes the offset of the day before, unless only the newer offset shows that label.
WITH zoned AS (
    SELECT location, observation_timestamp AS label, timezone, temperature_fahrenheit,
           CASE WHEN timezone IN (SELECT name FROM pg_timezone_names())
                     AND (timezone LIKE '%/%' OR timezone IN ('UTC', 'EST'))
                THEN timezone END AS known
    FROM ${silver_hourly} LEFT JOIN locations USING (location)
), readings AS (
    SELECT *, timezone(known, label - INTERVAL 24 HOUR) + INTERVAL 24 HOUR AS by_older,
           timezone(known, label + INTERVAL 24 HOUR) - INTERVAL 24 HOUR AS by_newer
    FROM zoned
)
SELECT location, label AS observation_timestamp, timezone,
       CASE WHEN timezone(known, by_older) <> label AND timezone(known, by_newer) = label
            THEN by_newer ELSE by_older END AS utc_timestamp,
       temperature_fahrenheit
FROM readings
