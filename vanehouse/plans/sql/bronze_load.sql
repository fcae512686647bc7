SELECT source_file, is_new, metadata.location, metadata.ingestion_timestamp,
       raw_data.current.temperature_2m AS current_temperature,
       len(raw_data.hourly.time)::INT AS hourly_times, len(raw_data.daily.time)::INT AS daily_times,
       list_max(raw_data.hourly.temperature_2m) AS max_hourly_temperature, bronze_version
FROM ${bronze_after_load}
