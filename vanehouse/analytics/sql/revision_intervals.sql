WITH per_load AS (
    SELECT *, (max_temperature_fahrenheit, min_temperature_fahrenheit, total_precipitation_inches,
               weather_code) AS state
    FROM ${daily_positions}
    WHERE forecast_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location, forecast_date, load_timestamp
        ORDER BY ingestion_timestamp DESC NULLS LAST, source_file DESC, position DESC) = 1
), changes AS (
    SELECT * FROM per_load
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY location, forecast_date ORDER BY load_timestamp)
)
SELECT location, forecast_date, (row_number() OVER loads)::INT AS version,
       load_timestamp AS valid_from, lead(load_timestamp) OVER loads AS valid_to,
       max_temperature_fahrenheit, min_temperature_fahrenheit, total_precipitation_inches,
       weather_code
FROM changes
WINDOW loads AS (PARTITION BY location, forecast_date ORDER BY load_timestamp)
