SELECT lead_days, count(*) AS pairs,
       avg(abs(report.temperature_fahrenheit - actual.observed_temperature)) AS mae,
       avg(abs(earlier.observed_temperature - actual.observed_temperature)) AS persistence_mae,
       1 - mae / nullif(persistence_mae, 0) AS skill
FROM ${hourly_reports} AS report
JOIN ${observed_hours} AS actual USING (location, observation_timestamp)
JOIN ${observed_hours} AS earlier
  ON earlier.location = report.location
 AND earlier.observation_timestamp = report.observation_timestamp - to_days(lead_days + 1)
WHERE lead_days >= 0 AND report.temperature_fahrenheit BETWEEN -50 AND 130
GROUP BY lead_days
