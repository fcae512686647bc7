WITH usable AS (
    SELECT DISTINCT *, date_trunc('hour', observed_at::TIMESTAMP) AS observation_timestamp
    FROM current_readings
    WHERE location IS NOT NULL AND observed_at IS NOT NULL AND temperature_2m BETWEEN -50 AND 130
)
SELECT location, observation_timestamp, reading_id, temperature_2m AS observed_temperature,
       CASE WHEN precipitation >= 0 THEN precipitation END AS observed_precipitation,
       weather_code AS observed_code, count(*) OVER same_hour AS readings
FROM usable
WINDOW same_hour AS (PARTITION BY location, observation_timestamp)
QUALIFY row_number() OVER (same_hour ORDER BY observed_at, received_at DESC, reading_id DESC) = 1
