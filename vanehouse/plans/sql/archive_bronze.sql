SELECT source_file,
       CASE WHEN is_new THEN 'new' WHEN is_superseded THEN 'archived' ELSE 'kept' END AS status,
       loaded.* EXCLUDE (source_file, is_new, bronze_version)
FROM ${bronze_load} AS loaded LEFT JOIN ${superseded_documents} USING (source_file)
