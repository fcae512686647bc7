-- The landed files that fit the declared schema, as the bronze rows that they would become.
WITH misfits AS (
    SELECT file_path FROM ${landed_fields} JOIN ${declared_fields} USING (field_path)
    WHERE NOT list_contains(fitting, type)
), typed AS (
    SELECT file_path, modified_at, from_json(try_cast(content AS JSON), '{
        "metadata": {"ingestion_timestamp": "VARCHAR", "source_api": "VARCHAR",
                     "location": "VARCHAR", "latitude": "DOUBLE", "longitude": "DOUBLE",
                     "ingestion_version": "VARCHAR"},
        "raw_data": {
            "current": {"temperature_2m": "DOUBLE", "relative_humidity_2m": "BIGINT",
                        "apparent_temperature": "DOUBLE", "precipitation": "DOUBLE",
                        "weather_code": "BIGINT", "wind_speed_10m": "DOUBLE"},
            "hourly": {"time": ["VARCHAR"], "temperature_2m": ["DOUBLE"],
                       "relative_humidity_2m": ["BIGINT"], "precipitation": ["DOUBLE"],
                       "precipitation_probability": ["BIGINT"], "weather_code": ["BIGINT"]},
            "daily": {"time": ["VARCHAR"], "temperature_2m_max": ["DOUBLE"],
                      "temperature_2m_min": ["DOUBLE"], "precipitation_sum": ["DOUBLE"],
                      "weather_code": ["BIGINT"]}}}') AS document
    FROM landing_files ANTI JOIN misfits USING (file_path)
    WHERE json_type(try_cast(content AS JSON)) = 'OBJECT'
)
SELECT file_path AS source_file, document.metadata, document.raw_data,
       modified_at AS load_timestamp, '1.0' AS bronze_version
FROM typed
