WITH attempts AS (
    SELECT location, observation_date, unnest(['warmest', 'coldest', 'wettest']) AS kind,
           unnest([max_temperature, min_temperature, total_precipitation]) AS value
    FROM ${gold_daily}
)
SELECT *,
       if(kind = 'coldest', min(value) OVER earlier, max(value) OVER earlier) AS previous_record,
       count(*) OVER earlier AS earlier_days
FROM attempts
WINDOW earlier AS (PARTITION BY location, kind ORDER BY observation_date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY earlier_days >= 14
    AND if(kind = 'coldest', value < previous_record, value > previous_record)
