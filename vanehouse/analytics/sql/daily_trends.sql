SELECT location, observation_date, day_number, avg_temperature,
       lag(avg_temperature) OVER history AS prev_day_avg_temp,
       lead(avg_temperature) OVER history AS next_day_avg_temp, temp_change_from_prev_day
FROM ${gold_daily}
WINDOW history AS (PARTITION BY location ORDER BY observation_date)
