SELECT * FROM ${daily_positions}
WHERE forecast_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location, forecast_date
    ORDER BY load_timestamp DESC, ingestion_timestamp DESC NULLS LAST, source_file DESC,
             position DESC) = 1
