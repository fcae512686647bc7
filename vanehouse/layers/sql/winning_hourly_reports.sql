SELECT * FROM ${hourly_reports}
QUALIFY row_number() OVER (
    PARTITION BY location, observation_timestamp
    ORDER BY ingestion_timestamp DESC NULLS LAST, load_timestamp DESC, source_file DESC,
             position DESC) = 1
