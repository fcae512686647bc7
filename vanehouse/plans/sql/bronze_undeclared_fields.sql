WITH RECURSIVE nodes AS (
    SELECT source_file, NULL::VARCHAR AS field_path, NULL::VARCHAR AS pattern, content::JSON AS node
    FROM ${bronze_after_load} JOIN landing_files ON is_new AND source_file = file_path
    UNION ALL
    SELECT source_file,
           if(is_array, field_path || '[' || step || ']', concat_ws('.', field_path, step)),
           if(is_array, pattern || '[]', concat_ws('.', pattern, step)),
           child
    FROM (
        SELECT source_file, field_path, pattern, json_type(node) = 'ARRAY' AS is_array,
               unnest(if(is_array, range(json_array_length(node)::INT)::VARCHAR[], json_keys(node))) AS step,
               unnest(if(is_array, json_extract(node, '$[*]'), json_extract(node, '$.*'))) AS child
        FROM nodes WHERE json_type(node) IN ('ARRAY', 'OBJECT')
    )
)
SELECT DISTINCT ON (source_file, field_path) source_file, field_path,
       CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS json_type,
       CASE WHEN json_type = 'string' THEN node ->> '$' END AS string_value,
       CASE WHEN json_type = 'number' THEN node::DOUBLE END AS number_value,
       CASE WHEN json_type = 'boolean' THEN node::BOOLEAN END AS boolean_value
FROM nodes
WHERE json_type(node) NOT IN ('ARRAY', 'OBJECT', 'NULL') AND pattern NOT IN (SELECT field_path FROM ${declared_fields})
