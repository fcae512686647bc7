WITH votes AS (
    SELECT location, forecast_date, fetch_date, max_temperature_fahrenheit AS high
    FROM ${daily_positions}
    WHERE forecast_date IS NOT NULL AND fetch_date IS NOT NULL AND high BETWEEN -50 AND 130
    QUALIFY row_number() OVER (
        PARTITION BY location, forecast_date, fetch_date
        ORDER BY ingestion_timestamp DESC, load_timestamp DESC, source_file DESC, position DESC) = 1
)
SELECT location, forecast_date, count(*) AS votes, avg(high) AS mean_high,
       stddev_samp(high) AS spread, arg_max(high, fetch_date) AS latest_high
FROM votes
GROUP BY ALL
