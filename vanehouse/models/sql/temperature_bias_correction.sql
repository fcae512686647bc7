WITH pairs AS (
    SELECT location, temperature_fahrenheit AS forecast, observed_temperature AS observed,
           observation_timestamp < '2025-02-15' AS trains
    FROM ${silver_hourly} JOIN ${observed_hours} USING (location, observation_timestamp)
    WHERE is_valid_temperature
), lines AS (
    SELECT location, regr_intercept(observed, forecast) AS intercept,
           regr_slope(observed, forecast) AS slope, count(*) AS train_pairs
    FROM pairs WHERE trains GROUP BY ALL
    HAVING count(*) >= 30 AND min(forecast) < max(forecast)
)
SELECT lines.*, count(forecast) AS test_pairs, sqrt(avg(pow(forecast - observed, 2))) AS raw_rmse,
       sqrt(avg(pow(intercept + slope * forecast - observed, 2))) AS corrected_rmse
FROM lines LEFT JOIN (FROM pairs WHERE NOT trains) USING (location)
GROUP BY ALL
