WITH fetches AS (
    SELECT DISTINCT metadata.location, try_cast(metadata.ingestion_timestamp[:10] AS DATE) AS day
    FROM bronze_forecasts
    WHERE regexp_matches(metadata.ingestion_timestamp, '^\d{4}-\d\d-\d\d')
), steps AS (
    SELECT *, lead(day) OVER (PARTITION BY location ORDER BY day) AS next_day
    FROM fetches WHERE location IS NOT NULL AND year(day) > 0
)
SELECT location, day + 1 AS gap_start, next_day - 1 AS gap_end,
       (next_day - day - 1)::INT AS missing_days
FROM steps
WHERE next_day - day > 1
