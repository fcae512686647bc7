-- Every position of every complete daily series. The date is null where the time is bad.
WITH series AS (
    SELECT source_file, load_timestamp, metadata.location, metadata.ingestion_timestamp, d,
           [len(d.time), len(d.temperature_2m_max), len(d.temperature_2m_min),
            len(d.precipitation_sum), len(d.weather_code)] AS lengths
    FROM (SELECT *, raw_data.daily AS d FROM bronze_forecasts)
), positions AS (
    SELECT source_file, load_timestamp, location, ingestion_timestamp,
           unnest(range(list_max(lengths)))::INT AS position, unnest(d.time) AS time_text,
           unnest(d.temperature_2m_max) AS max_temperature_fahrenheit,
           unnest(d.temperature_2m_min) AS min_temperature_fahrenheit,
           unnest(d.precipitation_sum) AS total_precipitation_inches,
           unnest(d.weather_code) AS weather_code
    FROM series
    WHERE location IS NOT NULL AND list_count(lengths) = 5
)
SELECT *,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d') AND time_text >= '0001'
            THEN try_strptime(time_text, '%Y-%m-%d') END AS forecast_date,
       CASE WHEN regexp_matches(ingestion_timestamp, '^\d{4}-\d\d-\d\d')
                 AND ingestion_timestamp >= '0001'
            THEN try_cast(ingestion_timestamp[:10] AS DATE) END AS fetch_date
FROM positions
