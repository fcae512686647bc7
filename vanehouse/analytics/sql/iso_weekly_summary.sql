SELECT location, isoyear(observation_date)::INT AS iso_year,
       week(observation_date)::INT AS week_of_year,
       date_trunc('week', observation_date)::TIMESTAMP AS week_start_date,
       round(avg(round(avg_temperature * 10))) / 10 AS weekly_avg_temperature,
       min(min_temperature) AS weekly_min_temperature,
       max(max_temperature) AS weekly_max_temperature,
       round(avg(round(avg_humidity * 10))) / 10 AS weekly_avg_humidity,
       round(sum(total_precipitation), 2) AS weekly_total_precipitation,
       count(*) AS num_days_in_week
FROM ${gold_daily}
GROUP BY ALL
