WITH waits AS (
    SELECT load_timestamp::DATE AS load_date,
           date_sub('second', try_cast(metadata.ingestion_timestamp AS TIMESTAMP),
                    load_timestamp::TIMESTAMP) AS waited
    FROM bronze_forecasts
    WHERE regexp_full_match(metadata.ingestion_timestamp,
                            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
      AND metadata.ingestion_timestamp >= '0001'
)
SELECT load_date, count(*) AS documents, count(*) FILTER (waited >= 24 * 3600) AS late_documents,
       median(waited) / 60 AS median_minutes, quantile_disc(waited, 0.95) / 60 AS p95_minutes,
       max(waited) / 60 AS max_minutes
FROM waits
WHERE waited IS NOT NULL
GROUP BY load_date
