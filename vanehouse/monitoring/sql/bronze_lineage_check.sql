SELECT source_file, metadata.location, metadata.ingestion_timestamp, load_timestamp,
       count(*) OVER () AS bronze_row_count
FROM bronze_forecasts
ORDER BY source_file
LIMIT 5
