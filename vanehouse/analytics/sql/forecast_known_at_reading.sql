SELECT reading_id, reading.location, temperature_2m AS observed_temperature,
       temperature_fahrenheit AS forecast_temperature, source_file, lead_days
FROM current_readings AS reading
LEFT JOIN ${hourly_reports} AS report
       ON report.location = reading.location
      AND observation_timestamp = date_trunc('hour', observed_at::TIMESTAMP)
      AND load_timestamp <= received_at - INTERVAL 24 HOUR
QUALIFY row_number() OVER (
    PARTITION BY reading_id
    ORDER BY ingestion_timestamp DESC NULLS LAST, load_timestamp DESC, source_file DESC,
             position DESC) = 1
