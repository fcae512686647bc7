WITH checks AS (
    SELECT load_timestamp::DATE AS load_date,
           unnest(['temperature', 'humidity', 'precipitation', 'probability', 'weather_code'])
               AS expectation,
           unnest([temperature_fahrenheit BETWEEN -50 AND 130, humidity_percent BETWEEN 0 AND 100,
                   precipitation_inches >= 0, precipitation_probability_percent BETWEEN 0 AND 100,
                   CASE WHEN weather_code IS NOT NULL THEN label IS NOT NULL END]) AS passed
    FROM ${hourly_reports} LEFT JOIN weather_codes USING (weather_code)
)
SELECT load_date, expectation, count(*) AS checked, count(*) FILTER (passed IS NULL) AS missing,
       count(*) FILTER (NOT passed) AS out_of_range,
       count(*) FILTER (passed) / count(*) AS pass_rate
FROM checks
GROUP BY ALL
