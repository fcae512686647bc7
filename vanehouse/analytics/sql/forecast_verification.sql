SELECT coalesce(locations.region, 'unknown') AS region, lead_days, count(*) AS pairs,
       count(DISTINCT location) AS locations, avg(error) AS bias, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse
FROM ${temperature_errors} LEFT JOIN locations USING (location)
GROUP BY ALL
