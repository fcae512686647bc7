WITH lines AS (
    SELECT *, try_cast(line_text AS JSON) AS line, line ->> 'timestamp' AS stamp FROM audit_lines
), checked AS (
    SELECT *, coalesce(
        json_type(line, '$.success') = 'BOOLEAN'
        AND regexp_full_match(stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
        AND year(try_cast(stamp AS TIMESTAMP)) > 0
        AND coalesce(json_type(line, '$.location'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(line, '$.file_path'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(line, '$.error_message'), 'NULL') IN ('VARCHAR', 'NULL'),
        false) AS is_readable,
        CASE WHEN is_readable THEN line END AS entry
    FROM lines
)
SELECT log_file, line_no, split_part(log_file, '/', 1) AS collector, is_readable,
       line_no > min(line_no) OVER (PARTITION BY log_file, line_text) AS is_repeat,
       (entry ->> 'timestamp')::TIMESTAMP AS logged_at, entry ->> 'location' AS location,
       (entry ->> 'success')::BOOLEAN AS success, entry ->> 'file_path' AS file_path,
       entry ->> 'error_message' AS error_message
FROM checked
