SELECT location, logged_at::DATE AS log_date, count(*) AS attempts,
       max(logged_at) AS last_attempt_at,
       last(error_message ORDER BY logged_at, log_file, line_no) AS last_error
FROM ${audit_entries}
WHERE location IS NOT NULL
GROUP BY ALL
HAVING NOT bool_or(success)
