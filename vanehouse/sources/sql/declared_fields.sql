-- Every declared path with the JSON types that fit it. Any type fits a text field.
WITH kinds(fitting, paths) AS (
    VALUES (['OBJECT'], ['metadata', 'raw_data', 'raw_data.current', 'raw_data.hourly',
                         'raw_data.daily']),
           (NULL, ['metadata.ingestion_timestamp', 'metadata.source_api', 'metadata.location',
                   'metadata.ingestion_version', 'raw_data.hourly.time[]',
                   'raw_data.daily.time[]']),
           (['BIGINT', 'UBIGINT'],
            ['raw_data.current.relative_humidity_2m', 'raw_data.current.weather_code',
             'raw_data.hourly.relative_humidity_2m[]', 'raw_data.hourly.weather_code[]',
             'raw_data.hourly.precipitation_probability[]', 'raw_data.daily.weather_code[]']),
           (['BIGINT', 'UBIGINT', 'DOUBLE'],
            ['metadata.latitude', 'metadata.longitude', 'raw_data.current.temperature_2m',
             'raw_data.current.apparent_temperature', 'raw_data.current.precipitation',
             'raw_data.current.wind_speed_10m', 'raw_data.hourly.temperature_2m[]',
             'raw_data.hourly.precipitation[]', 'raw_data.daily.temperature_2m_max[]',
             'raw_data.daily.temperature_2m_min[]', 'raw_data.daily.precipitation_sum[]'])
), fields AS (
    SELECT unnest(paths) AS field_path, fitting FROM kinds
)
SELECT * FROM fields
UNION ALL
SELECT rtrim(field_path, '[]'), ['ARRAY'] FROM fields WHERE field_path LIKE '%[]'
