SELECT row_number() OVER (ORDER BY week_start_date, location, year) AS report_order,
       location, year, week_start_date, weekly_avg_temperature, weekly_min_temperature,
       weekly_max_temperature, weekly_total_precipitation
FROM ${gold_weekly}
