SELECT location, observation_timestamp, lead_days,
       round(temperature_fahrenheit - observed_temperature, 9) AS error
FROM ${hourly_reports} JOIN ${observed_hours} USING (location, observation_timestamp)
WHERE lead_days IS NOT NULL AND temperature_fahrenheit BETWEEN -50 AND 130
