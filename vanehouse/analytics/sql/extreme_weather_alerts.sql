WITH kinds AS (
    SELECT location, observation_date, unnest(['heat', 'rain', 'frost']) AS kind,
           unnest([is_hot_day, is_rainy_day, max_temperature <= 32]) AS applies,
           unnest([max_temperature, total_precipitation, min_temperature]) AS value
    FROM ${gold_daily}
), runs AS (
    SELECT *, observation_date - (row_number() OVER timeline)::INT AS run
    FROM kinds WHERE applies
    WINDOW timeline AS (PARTITION BY location, kind ORDER BY observation_date)
)
SELECT location, kind, min(observation_date) AS start_date, max(observation_date) AS end_date,
       count(*)::INT AS days, if(kind = 'frost', min(value), max(value)) AS peak
FROM runs
GROUP BY location, kind, run
HAVING count(*) >= 3
