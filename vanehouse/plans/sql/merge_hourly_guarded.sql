SELECT * EXCLUDE (is_source),
       CASE WHEN count(*) OVER (PARTITION BY location, observation_timestamp) = 2
            THEN if(is_source, 'updated', 'stale')
            ELSE if(is_source, 'inserted', 'untouched') END AS action
FROM ${hourly_merge_sides}
QUALIFY row_number() OVER (PARTITION BY location, observation_timestamp
                           ORDER BY ingestion_timestamp DESC NULLS LAST, is_source DESC) = 1
