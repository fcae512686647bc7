-- The paths and types of the non-null values in each landed file that is a JSON object.
WITH RECURSIVE nodes AS (
    SELECT file_path, NULL::VARCHAR AS field_path, try_cast(content AS JSON) AS node
    FROM landing_files
    WHERE json_type(node) = 'OBJECT'
    UNION ALL
    SELECT file_path, if(key IS NULL, field_path || '[]', concat_ws('.', field_path, key)), member
    FROM (
        SELECT file_path, field_path, unnest(json_keys(node)) AS key,
               unnest(list_concat(node -> '$.*', node -> '$[*]')) AS member
        FROM nodes
        WHERE json_type(node) IN ('OBJECT', 'ARRAY')
    )
)
SELECT DISTINCT file_path, field_path, json_type(node) AS type
FROM nodes
WHERE field_path IS NOT NULL AND type <> 'NULL'
