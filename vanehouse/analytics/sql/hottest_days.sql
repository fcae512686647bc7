SELECT row_number() OVER (ORDER BY max_temperature DESC, location, observation_date)
           AS report_order,
       location, observation_date, avg_temperature, max_temperature, temperature_category,
       is_hot_day
FROM ${gold_daily}
QUALIFY report_order <= 3
