WITH months AS (
    SELECT location, date_trunc('month', observation_date)::DATE AS month_start, count(*) AS days,
           sum(greatest(65 - avg_temperature, 0)) AS heating_degree_days,
           sum(greatest(avg_temperature - 65, 0)) AS cooling_degree_days,
           sum(total_precipitation) AS precipitation
    FROM ${gold_daily} GROUP BY ALL
)
SELECT *, sum(heating_degree_days) OVER so_far AS heating_to_date,
       sum(cooling_degree_days) OVER so_far AS cooling_to_date
FROM months
WINDOW so_far AS (PARTITION BY location ORDER BY month_start)
