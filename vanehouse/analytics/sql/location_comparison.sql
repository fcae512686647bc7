SELECT location, year, week_start_date, region, weekly_avg_temperature,
       count(*) OVER same_week AS peers,
       (rank() OVER (same_week ORDER BY weekly_avg_temperature DESC))::INT AS warmth_rank,
       median(weekly_avg_temperature) OVER same_week AS region_median,
       round(weekly_avg_temperature - region_median, 2) AS difference
FROM ${gold_weekly} JOIN locations USING (location)
WHERE region IS NOT NULL
WINDOW same_week AS (PARTITION BY region, year, week_start_date)
