-- The locations that are grouped into climates, without their group.
SELECT location, avg(avg_temperature) AS mean_temperature, avg(temperature_range) AS mean_range,
       avg(avg_humidity) AS mean_humidity
FROM ${gold_daily}
GROUP BY location
HAVING count(*) >= 14 AND mean_humidity IS NOT NULL
