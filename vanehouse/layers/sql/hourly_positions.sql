-- Every position of every complete hourly series. The timestamp is null where the time is bad.
WITH series AS (
    SELECT source_file, load_timestamp, metadata.location, metadata.ingestion_timestamp, h,
           [len(h.time), len(h.temperature_2m), len(h.relative_humidity_2m), len(h.precipitation),
            len(h.precipitation_probability), len(h.weather_code)] AS lengths
    FROM (SELECT *, raw_data.hourly AS h FROM bronze_forecasts)
), positions AS (
    SELECT source_file, load_timestamp, location, ingestion_timestamp,
           unnest(range(list_max(lengths)))::INT AS position, unnest(h.time) AS time_text,
           unnest(h.temperature_2m) AS temperature_fahrenheit,
           unnest(h.relative_humidity_2m) AS humidity_percent,
           unnest(h.precipitation) AS precipitation_inches,
           unnest(h.precipitation_probability) AS precipitation_probability_percent,
           unnest(h.weather_code) AS weather_code
    FROM series
    WHERE location IS NOT NULL AND list_count(lengths) = 6
)
SELECT *,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d') AND time_text >= '0001'
            THEN try_strptime(time_text, '%Y-%m-%dT%H:%M') END AS observation_timestamp,
       CASE WHEN regexp_matches(ingestion_timestamp, '^\d{4}-\d\d-\d\d')
                 AND ingestion_timestamp >= '0001'
            THEN try_cast(ingestion_timestamp[:10] AS DATE) END AS fetch_date
FROM positions
