WITH placed AS (
    SELECT gold.*, coalesce(region, 'unknown') AS area,
           strftime(observation_date, '%Y-%m') AS period
    FROM ${gold_daily} AS gold LEFT JOIN locations USING (location)
)
SELECT ['region_month', 'region', 'month', 'all'][grouping(area, period) + 1] AS level,
       coalesce(area, 'ALL') AS region, coalesce(period, 'ALL') AS month,
       count(DISTINCT location) AS locations, count(*) AS days,
       count(*) FILTER (is_hot_day) AS hot_days, count(*) FILTER (is_rainy_day) AS rainy_days,
       avg(avg_temperature) AS mean_temperature, min(min_temperature) AS min_temperature,
       max(max_temperature) AS max_temperature
FROM placed
GROUP BY CUBE (area, period)
HAVING count(*) > 0
