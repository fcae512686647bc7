WITH RECURSIVE rainy AS MATERIALIZED (
    SELECT location, observation_date FROM ${gold_daily} WHERE is_rainy_day
), links AS MATERIALIZED (
    SELECT location, neighbour FROM ${nearby_locations} UNION SELECT location, location FROM rainy
), reached AS (
    SELECT location, observation_date, location AS place, observation_date AS day FROM rainy
    UNION
    SELECT reached.location, reached.observation_date, rainy.location, rainy.observation_date
    FROM reached JOIN links ON links.location = place
    JOIN rainy ON rainy.location = neighbour AND abs(rainy.observation_date - day) <= 1
)
SELECT location, observation_date, min(day) AS system_start,
       first(place ORDER BY day, place) AS system_location, count(*) AS system_days,
       count(DISTINCT place) AS system_locations
FROM reached
GROUP BY ALL
