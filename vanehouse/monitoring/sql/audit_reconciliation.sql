WITH logged AS (
    SELECT file_path, count(*) AS successes FROM ${audit_entries}
    WHERE success AND file_path IS NOT NULL GROUP BY ALL
), paths AS (
    SELECT file_path FROM logged
    UNION SELECT file_path FROM landing_files
    UNION SELECT source_file FROM bronze_forecasts
), found AS (
    SELECT file_path, coalesce(successes, 0) AS logged_successes,
           file_path IN (SELECT file_path FROM landing_files) AS in_landing,
           file_path IN (SELECT source_file FROM bronze_forecasts) AS in_bronze
    FROM paths LEFT JOIN logged USING (file_path)
)
SELECT *, CASE WHEN logged_successes = 0 THEN 'unlogged' WHEN in_bronze THEN 'loaded'
               WHEN in_landing THEN 'waiting' ELSE 'lost' END AS status
FROM found
