SELECT field_path,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string'
            ELSE lower(type) END AS json_type,
       count(DISTINCT file_path) AS files,
       field_path IN (SELECT field_path FROM ${declared_fields}) AS is_declared
FROM ${landed_fields}
GROUP BY field_path, json_type
