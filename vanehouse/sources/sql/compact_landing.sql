WITH dated AS (
    SELECT *,
           regexp_extract(file_path, 'year=(\d{4})/month=(\d\d)/day=(\d\d)', ['y', 'm', 'd'])
               AS part
    FROM landing_files
)
SELECT CASE WHEN part.y = '' THEN 'unknown' ELSE concat_ws('-', part.y, part.m, part.d) END
           AS fetch_day,
       count(*) AS files, count(*) FILTER (content = '') AS empty_files,
       sum(strlen(content))::BIGINT AS content_bytes, max(modified_at) AS last_modified_at
FROM dated
GROUP BY fetch_day
