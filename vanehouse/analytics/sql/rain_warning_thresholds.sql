WITH warnings AS (
    SELECT lead_days, precipitation_probability_percent AS stated,
           observed_precipitation > 0 AS rained,
           unnest(range(10, 100, 10))::INT AS threshold_percent
    FROM ${hourly_reports} JOIN ${observed_hours} USING (location, observation_timestamp)
    WHERE lead_days IS NOT NULL AND stated BETWEEN 0 AND 100 AND rained IS NOT NULL
)
SELECT lead_days, threshold_percent,
       count(*) FILTER (rained AND stated >= threshold_percent) AS hits,
       count(*) FILTER (rained AND stated < threshold_percent) AS misses,
       count(*) FILTER (NOT rained AND stated >= threshold_percent) AS false_alarms,
       hits / nullif(hits + misses, 0) AS detection_rate,
       false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio,
       hits / nullif(hits + misses + false_alarms, 0) AS threat_score
FROM warnings
GROUP BY lead_days, threshold_percent
