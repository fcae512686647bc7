SELECT * EXCLUDE (is_source),
       CASE WHEN count(*) OVER same_key = 2 THEN 'updated'
            WHEN is_source THEN 'inserted' ELSE 'untouched' END AS action
FROM ${hourly_merge_sides}
WINDOW same_key AS (PARTITION BY location, observation_timestamp)
QUALIFY is_source = max(is_source) OVER same_key
