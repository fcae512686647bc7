WITH counts AS (
    SELECT logged_at::DATE AS log_date,
           CASE WHEN success THEN 'success'
                WHEN error_message LIKE 'API request timed out%' THEN 'timeout'
                WHEN error_message LIKE 'Network connection failed%' THEN 'connection'
                WHEN error_message LIKE 'HTTP error%' THEN 'http'
                WHEN error_message LIKE 'API returned invalid JSON%' THEN 'invalid_json'
                WHEN error_message LIKE 'API returned empty%' THEN 'invalid_structure'
                WHEN error_message LIKE 'Error saving data%' THEN 'save'
                ELSE 'other' END AS outcome,
           count(*) AS attempts, count(DISTINCT location) AS locations
    FROM ${audit_entries}
    GROUP BY ALL
)
SELECT *, attempts / sum(attempts) OVER (PARTITION BY log_date) AS share FROM counts
