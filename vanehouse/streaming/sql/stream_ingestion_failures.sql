SELECT collector, logged_at::DATE AS log_date, count(*) AS attempts,
       count(*) FILTER (NOT success) AS failures,
       max(logged_at) FILTER (success) AS last_success_at,
       failures > attempts / 2 AS is_failing
FROM ${audit_entries}
GROUP BY collector, log_date
