WITH loads AS (
    SELECT metadata.location, count(*) AS loaded, max(load_timestamp) AS last_load_timestamp
    FROM bronze_forecasts WHERE metadata.location IS NOT NULL GROUP BY ALL
), aged AS (
    SELECT *, ((SELECT max(load_timestamp) FROM bronze_forecasts)::DATE
               - last_load_timestamp::DATE)::INT AS age_days
    FROM loads
)
SELECT location, coalesce(loaded, 0) AS documents, last_load_timestamp, age_days,
       CASE WHEN locations.location IS NULL THEN 'unlisted' WHEN loaded IS NULL THEN 'never_loaded'
            WHEN age_days > 1 THEN 'stale' ELSE 'fresh' END AS status
FROM aged FULL JOIN locations USING (location)
