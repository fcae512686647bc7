WITH landing_files AS (
    SELECT file_path, TIMESTAMPTZ '9999-01-01' AS modified_at,
           json_object('metadata',
                       json_object('ingestion_timestamp', ingestion_timestamp,
                                   'location', location),
                       'raw_data', raw_data)::VARCHAR AS content
    FROM ${write_landing}
)
SELECT * FROM ${stream_landing_to_gold}
