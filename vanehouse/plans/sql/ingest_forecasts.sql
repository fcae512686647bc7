SELECT attempt_id,
       regexp_replace(strftime(requested_at, '%Y-%m-%dT%H:%M:%S.%f'), '\.0{6}$', '') AS timestamp,
       judged.location, success,
       CASE WHEN success
            THEN collector || strftime(requested_at, '/weather/year=%Y/month=%m/day=%d/weather_')
                 || judged.location || strftime(requested_at, '_%Y%m%d.json') END AS file_path,
       error_message
FROM ${classify_responses} AS judged JOIN api_responses USING (attempt_id)
