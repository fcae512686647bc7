WITH RECURSIVE summaries AS MATERIALIZED ${gold_daily}, smoothed AS (
    SELECT location, observation_date, day_number, avg_temperature,
           NULL::DOUBLE AS expected_temperature, avg_temperature AS level, 0::DOUBLE AS trend
    FROM summaries WHERE day_number = 1
    UNION ALL
    SELECT today.location, today.observation_date, today.day_number, today.avg_temperature,
           level + trend AS expected, 0.5 * today.avg_temperature + 0.5 * expected AS new_level,
           0.2 * (new_level - level) + 0.8 * trend
    FROM smoothed JOIN summaries AS today
      ON today.location = smoothed.location AND today.day_number = smoothed.day_number + 1
)
SELECT * EXCLUDE (day_number) FROM smoothed
