-- Every layer is rebuilt for every load date.
WITH loads AS (
    SELECT load_timestamp::DATE AS load_date, count(*) AS documents_loaded
    FROM bronze_forecasts GROUP BY ALL
), ranked AS (
    SELECT location, observation_timestamp, load_timestamp::DATE AS loaded_on,
           coalesce(temperature_fahrenheit BETWEEN -50 AND 130, false) AS is_valid,
           row_number() OVER (ORDER BY ingestion_timestamp NULLS FIRST, load_timestamp, source_file,
                                       position) AS newness
    FROM ${hourly_reports}
), hours AS (
    SELECT load_date, location, observation_timestamp, arg_max(is_valid, newness) AS is_valid
    FROM loads JOIN ranked ON loaded_on <= load_date GROUP BY ALL
), hourly AS (
    SELECT load_date, count(*) AS hours,
           count(DISTINCT (location, observation_timestamp::DATE)) FILTER (is_valid) AS summaries
    FROM hours GROUP BY ALL
), daily AS (
    SELECT load_date, count(DISTINCT (location, forecast_date)) AS days
    FROM loads JOIN ${daily_positions} ON load_timestamp::DATE <= load_date
    WHERE forecast_date IS NOT NULL GROUP BY ALL
)
SELECT load_date, documents_loaded,
       (sum(documents_loaded) OVER (ORDER BY load_date))::BIGINT AS bronze_rows,
       coalesce(hours, 0) AS silver_hourly_rows, coalesce(days, 0) AS silver_daily_rows,
       coalesce(summaries, 0) AS gold_daily_rows
FROM loads LEFT JOIN hourly USING (load_date) LEFT JOIN daily USING (load_date)
