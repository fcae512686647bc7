WITH recorded AS (
    SELECT * FROM api_responses
    WHERE requested_at::DATE = DATE '2025-03-28'
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY requested_at, attempt_id) = 1
)
SELECT location, status_code, reason, body,
       CASE WHEN attempt_id IS NULL THEN 'connection' ELSE error_kind END AS error_kind,
       error_detail
FROM ${build_requests} LEFT JOIN recorded USING (location)
