WITH mentions AS (
    SELECT metadata.location, true AS is_document FROM bronze_forecasts
    UNION ALL
    SELECT location, false FROM current_readings
)
SELECT location,
       (SELECT min(listed.location) FROM locations AS listed
        WHERE lower(trim(listed.location, ' ')) = lower(trim(mentions.location, ' ')))
           AS probably_means,
       count(*) FILTER (is_document) AS documents, count(*) FILTER (NOT is_document) AS readings
FROM mentions ANTI JOIN locations USING (location)
WHERE location IS NOT NULL
GROUP BY location
