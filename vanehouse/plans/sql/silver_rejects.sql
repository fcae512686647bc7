WITH blocks AS (
    SELECT source_file, metadata.location, raw_data.hourly AS h, raw_data.daily AS d
    FROM bronze_forecasts
), whole AS (
    SELECT source_file, location, 'hourly' AS series,
           len(h.time) + len(h.temperature_2m) + len(h.relative_humidity_2m) + len(h.precipitation)
           + len(h.precipitation_probability) + len(h.weather_code) AS elements
    FROM blocks
    UNION ALL
    SELECT source_file, location, 'daily',
           len(d.time) + len(d.temperature_2m_max) + len(d.temperature_2m_min)
           + len(d.precipitation_sum) + len(d.weather_code)
    FROM blocks
)
SELECT source_file, series, -1 AS position,
       CASE WHEN location IS NULL THEN 'no_location' ELSE 'missing_array' END AS reason,
       NULL AS time_text
FROM whole WHERE location IS NULL OR elements IS NULL
UNION ALL
SELECT source_file, 'hourly', position, 'bad_time', time_text
FROM ${hourly_positions} WHERE observation_timestamp IS NULL
UNION ALL
SELECT source_file, 'daily', position, 'bad_time', time_text
FROM ${daily_positions} WHERE forecast_date IS NULL
