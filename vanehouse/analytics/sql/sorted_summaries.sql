SELECT row_number() OVER (ORDER BY observation_date, location) AS report_order,
       location, observation_date, avg_temperature, min_temperature, max_temperature, avg_humidity,
       min_humidity, max_humidity, total_precipitation, num_observations
FROM ${gold_daily}
