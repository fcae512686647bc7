WITH day_ahead AS (
    SELECT * FROM ${hourly_reports}
    WHERE lead_days = 1
    QUALIFY row_number() OVER (
        PARTITION BY location, observation_timestamp
        ORDER BY ingestion_timestamp DESC, load_timestamp DESC, source_file DESC, position DESC) = 1
)
SELECT location, observation_timestamp::DATE AS observation_date, count(*) AS hours,
       avg(temperature_fahrenheit - observed_temperature) AS bias,
       avg(abs(temperature_fahrenheit - observed_temperature)) AS mae
FROM day_ahead JOIN ${observed_hours} USING (location, observation_timestamp)
WHERE temperature_fahrenheit BETWEEN -50 AND 130
GROUP BY ALL
