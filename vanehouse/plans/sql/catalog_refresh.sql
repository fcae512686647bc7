-- A prefix on the fetch time makes every later load outrank the history that silver already held.
WITH ranked AS (
    SELECT * REPLACE (struct_update(
        metadata,
        ingestion_timestamp := concat((load_timestamp >= '2025-03-10')::INT,
                                      ':' || metadata.ingestion_timestamp)) AS metadata)
    FROM bronze_forecasts
),
weeks AS (WITH bronze_forecasts AS (FROM ranked) SELECT * FROM ${gold_weekly}),
counts AS (
    SELECT location, year(moment) AS year, date_trunc('week', moment)::TIMESTAMP AS week_start_date,
           count(*) FILTER (is_hour) AS silver_hourly_rows,
           count(*) FILTER (NOT is_hour) AS silver_daily_rows
    FROM (
        SELECT location, observation_timestamp AS moment, true AS is_hour FROM ${silver_hourly}
        UNION ALL
        SELECT location, forecast_date, false FROM ${silver_daily}
    )
    GROUP BY ALL
)
SELECT * FROM weeks JOIN counts USING (location, year, week_start_date)
