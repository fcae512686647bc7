WITH newest_valid AS (
    SELECT *, count(*) OVER same_hour AS reports
    FROM ${hourly_reports}
    WHERE temperature_fahrenheit BETWEEN -50 AND 130
    WINDOW same_hour AS (PARTITION BY location, observation_timestamp)
    QUALIFY row_number() OVER (same_hour ORDER BY ingestion_timestamp DESC NULLS LAST,
                               load_timestamp DESC, source_file DESC, position DESC) = 1
)
SELECT location, observation_timestamp, silver.temperature_fahrenheit AS rejected_temperature,
       coalesce(reports, 0) AS valid_reports,
       newest_valid.temperature_fahrenheit AS fallback_temperature,
       source_file AS fallback_source_file
FROM ${silver_hourly} AS silver LEFT JOIN newest_valid USING (location, observation_timestamp)
WHERE NOT is_valid_temperature
