WITH answers AS (
    SELECT requested_at::DATE AS run_date, location, success, error_message
    FROM api_responses JOIN ${classify_responses} USING (attempt_id, location)
    QUALIFY row_number() OVER (PARTITION BY run_date, location ORDER BY requested_at, attempt_id) = 1
),
requests AS (
    SELECT unnest([DATE '2025-03-27', DATE '2025-03-28', DATE '2025-03-29']) AS run_date, *
    FROM ${build_requests}
),
attempts AS (
    SELECT run_date, location,
           if(run_date = '2025-03-27', regexp_replace(url, '7$', '16'), url) AS url,
           CASE WHEN success IS NOT TRUE THEN 'fetch_failed'
                WHEN run_date = '2025-03-28' THEN 'save_failed' ELSE 'landed' END AS outcome,
           if(success IS NULL, 'Network connection failed', error_message) AS fetch_error
    FROM requests LEFT JOIN answers USING (run_date, location)
)
SELECT *, count(*) FILTER (outcome = 'landed') OVER run AS run_landed,
       count(*) FILTER (outcome != 'landed') OVER run AS run_failures,
       bool_or(outcome = 'landed') OVER run AS run_succeeded
FROM attempts
WINDOW run AS (PARTITION BY run_date)
