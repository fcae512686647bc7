WITH blocks AS (
    SELECT metadata.location, metadata.ingestion_timestamp, unnest(raw_data.current),
           load_timestamp, source_file
    FROM bronze_forecasts
)
SELECT blocks.* EXCLUDE (load_timestamp, source_file), label
FROM blocks LEFT JOIN weather_codes USING (weather_code)
WHERE location IS NOT NULL
  AND coalesce(temperature_2m, relative_humidity_2m, apparent_temperature, precipitation,
               weather_code, wind_speed_10m) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location
    ORDER BY ingestion_timestamp DESC NULLS LAST, load_timestamp DESC, source_file DESC) = 1
