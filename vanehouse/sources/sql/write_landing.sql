SELECT file_path, logged.timestamp AS ingestion_timestamp,
       'https://forecast.example/v1/forecast' AS source_api,
       logged.location, latitude, longitude, '1.0' AS ingestion_version,
       body::JSON AS raw_data, len(list_distinct(json_keys(body)))::INT AS payload_keys
FROM ${ingest_forecasts} AS logged JOIN api_responses USING (attempt_id)
WHERE success
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY requested_at DESC, attempt_id DESC) = 1
