SELECT source_file, position, location, observation_timestamp,
       (observation_timestamp::DATE - fetch_date)::INT AS lead_days,
       temperature_fahrenheit, humidity_percent, precipitation_inches,
       precipitation_probability_percent, weather_code, ingestion_timestamp, load_timestamp
FROM ${hourly_positions}
WHERE observation_timestamp IS NOT NULL
