SELECT source_file, load_timestamp,
       first_value(source_file) OVER (equals ORDER BY load_timestamp, source_file) AS original_file,
       count(*) OVER equals AS group_size
FROM bronze_forecasts
WHERE metadata IS NOT NULL AND raw_data IS NOT NULL
WINDOW equals AS (PARTITION BY metadata, raw_data)
QUALIFY source_file <> original_file
