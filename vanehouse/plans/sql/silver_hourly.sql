SELECT location, observation_timestamp, temperature_fahrenheit, humidity_percent,
       precipitation_inches, precipitation_probability_percent, weather_code,
       coalesce(temperature_fahrenheit BETWEEN -50 AND 130, false) AS is_valid_temperature,
       coalesce(humidity_percent BETWEEN 0 AND 100, false) AS is_valid_humidity,
       ingestion_timestamp, load_timestamp
FROM ${winning_hourly_reports}
