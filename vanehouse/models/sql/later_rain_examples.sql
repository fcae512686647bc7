-- The hours that the rain model scores, without its prediction.
WITH newest AS (
    SELECT * FROM ${hourly_reports}
    WHERE lead_days IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location, observation_timestamp, lead_days
        ORDER BY ingestion_timestamp DESC, load_timestamp DESC, source_file DESC, position DESC) = 1
)
SELECT location, observation_timestamp, lead_days,
       precipitation_probability_percent / 100 AS stated_probability,
       observed_precipitation > 0 AS rained
FROM newest JOIN ${observed_hours} USING (location, observation_timestamp)
WHERE precipitation_probability_percent BETWEEN 0 AND 100 AND rained IS NOT NULL
  AND observation_timestamp >= '2025-02-15'
