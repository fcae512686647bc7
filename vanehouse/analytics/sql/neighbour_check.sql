WITH summaries AS ${gold_daily}, compared AS (
    SELECT own.location, own.observation_date, own.max_temperature, count(*) AS neighbours,
           median(other.max_temperature) AS neighbour_median
    FROM summaries AS own JOIN ${nearby_locations} USING (location)
    JOIN summaries AS other
      ON other.location = neighbour AND other.observation_date = own.observation_date
    GROUP BY ALL
)
SELECT *, round(max_temperature - neighbour_median, 2) AS difference,
       neighbours >= 2 AND abs(difference) > 10 AS is_outlier
FROM compared
