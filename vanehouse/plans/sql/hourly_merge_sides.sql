-- Hourly silver of the earlier loads, the target, and of the later ones, the source.
WITH documents AS (FROM bronze_forecasts)
SELECT *, false AS is_source FROM (
    WITH bronze_forecasts AS (FROM documents WHERE load_timestamp < '2025-03-10')
    SELECT * FROM ${silver_hourly})
UNION ALL
SELECT *, true FROM (
    WITH bronze_forecasts AS (FROM documents WHERE load_timestamp >= '2025-03-10')
    SELECT * FROM ${silver_hourly})
