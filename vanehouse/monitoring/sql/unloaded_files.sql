SELECT file_path, if(source_file IS NULL, 'new', 'relanded') AS status, modified_at, load_timestamp
FROM landing_files LEFT JOIN bronze_forecasts ON source_file = file_path
WHERE source_file IS NULL OR modified_at > load_timestamp
