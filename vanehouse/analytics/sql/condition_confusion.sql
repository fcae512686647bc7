WITH cells AS (
    SELECT coalesce(forecast.family, 'unknown') AS forecast_family,
           coalesce(observed.family, 'unknown') AS observed_family, count(*) AS hours
    FROM ${silver_hourly} AS silver JOIN ${observed_hours} USING (location, observation_timestamp)
    LEFT JOIN weather_codes AS forecast ON forecast.weather_code = silver.weather_code
    LEFT JOIN weather_codes AS observed ON observed.weather_code = observed_code
    GROUP BY ALL
)
SELECT *, hours / sum(hours) OVER (PARTITION BY forecast_family) AS share_of_forecast,
       hours / sum(hours) OVER (PARTITION BY observed_family) AS share_of_observed
FROM cells
