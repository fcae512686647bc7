WITH placed AS (
    SELECT *, row_number() OVER feed AS place, lead(logged_at) OVER feed AS next_at,
           count(*) FILTER (success) OVER feed AS run
    FROM ${audit_entries}
    WHERE location IS NOT NULL
    WINDOW feed AS (PARTITION BY collector, location ORDER BY logged_at, log_file, line_no)
)
SELECT collector, location,
       (row_number() OVER (PARTITION BY collector, location ORDER BY run))::INT AS outage_number,
       min(logged_at) AS first_failed_at, max(logged_at) AS last_failed_at, count(*) AS failures,
       last(error_message ORDER BY place) AS last_error,
       last(next_at ORDER BY place) AS recovered_at
FROM placed
WHERE NOT success
GROUP BY collector, location, run
HAVING count(*) >= 2
