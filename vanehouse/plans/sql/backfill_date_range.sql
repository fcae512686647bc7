WITH documents AS (FROM bronze_forecasts)
SELECT *, false AS is_backfilled FROM (
    WITH bronze_forecasts AS (FROM documents WHERE load_timestamp < '2025-02-01')
    SELECT * FROM ${silver_hourly})
WHERE observation_timestamp::DATE NOT BETWEEN '2025-01-25' AND '2025-02-03'
UNION ALL
SELECT *, true FROM ${silver_hourly}
WHERE observation_timestamp::DATE BETWEEN '2025-01-25' AND '2025-02-03'
