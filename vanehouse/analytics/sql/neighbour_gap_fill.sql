WITH RECURSIVE links AS MATERIALIZED ${nearby_locations},
filled(location, observation_date, avg_temperature, fill_round)
USING KEY (location, observation_date) AS (
    SELECT location, observation_date, avg_temperature, 0 FROM ${gold_daily}
    UNION ALL
    SELECT neighbour, filled.observation_date, avg(filled.avg_temperature), filled.fill_round + 1
    FROM filled JOIN links USING (location)
    ANTI JOIN recurring.filled AS known
      ON known.location = neighbour AND known.observation_date = filled.observation_date
    GROUP BY ALL
)
SELECT * FROM filled
