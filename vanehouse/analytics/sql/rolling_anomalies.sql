SELECT location, observation_date, avg_temperature, count(*) OVER baseline AS baseline_days,
       CASE WHEN baseline_days >= 7 THEN avg(avg_temperature) OVER baseline END AS baseline_mean,
       CASE WHEN baseline_days >= 7 THEN stddev_samp(avg_temperature) OVER baseline END
           AS baseline_stddev,
       CASE WHEN min(avg_temperature) OVER baseline < max(avg_temperature) OVER baseline
            THEN (avg_temperature - baseline_mean) / baseline_stddev END AS z_score
FROM ${gold_daily}
WINDOW baseline AS (PARTITION BY location ORDER BY observation_date
                    RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
