SELECT row_number() OVER (ORDER BY total_precipitation DESC, location, observation_date)
           AS report_order,
       location, observation_date, total_precipitation, avg_temperature, avg_humidity
FROM ${gold_daily}
WHERE is_rainy_day
