WITH hourly AS (SELECT source_file, count(*) AS hours FROM ${winning_hourly_reports} GROUP BY ALL),
     daily AS (SELECT source_file, count(*) AS days FROM ${winning_daily_reports} GROUP BY ALL)
SELECT source_file, metadata.location, coalesce(hours, 0) AS hourly_rows,
       coalesce(days, 0) AS daily_rows, hours IS NULL AND days IS NULL AS is_superseded
FROM bronze_forecasts LEFT JOIN hourly USING (source_file) LEFT JOIN daily USING (source_file)
