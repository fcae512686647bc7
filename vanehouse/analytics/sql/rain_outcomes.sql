SELECT lead_days, precipitation_probability_percent AS stated_percent,
       (observed_precipitation > 0)::INT AS outcome
FROM ${hourly_reports} JOIN ${observed_hours} USING (location, observation_timestamp)
WHERE stated_percent BETWEEN 0 AND 100 AND observed_precipitation IS NOT NULL
