SELECT row_number() OVER (ORDER BY abs(temp_change_from_prev_day) DESC, location, observation_date)
           AS report_order,
       location, observation_date, day_number, avg_temperature, temp_change_from_prev_day
FROM ${gold_daily}
WHERE temp_change_from_prev_day IS NOT NULL
QUALIFY report_order <= 3
