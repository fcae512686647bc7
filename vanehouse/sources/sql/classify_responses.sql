WITH judged AS (
    SELECT attempt_id, location,
           CASE WHEN error_kind = 'timeout' THEN 'API request timed out after 30 seconds'
                WHEN error_kind = 'connection' THEN 'Network connection failed'
                WHEN error_kind IS NOT NULL THEN concat('Unexpected error: ', error_detail)
                WHEN status_code >= 400 THEN concat('HTTP error: ', status_code, ' - ', reason)
                WHEN body IS NULL OR NOT json_valid(body) THEN 'API returned invalid JSON'
                WHEN NOT list_contains(json_keys(body), 'current')
                    THEN 'API returned empty or invalid data structure'
           END AS error_message
    FROM api_responses
)
SELECT attempt_id, location, error_message IS NULL AS success, error_message FROM judged
