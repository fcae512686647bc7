-- Bronze with the new landed files, whose load time only needs to be later than all others.
SELECT *, false AS is_new FROM bronze_forecasts
UNION ALL
SELECT * REPLACE (TIMESTAMPTZ '9999-01-01' AS load_timestamp), true
FROM ${readable_documents} ANTI JOIN bronze_forecasts USING (source_file)
