WITH known AS (FROM bronze_forecasts WHERE load_timestamp <= '2025-02-01')
SELECT * FROM (WITH bronze_forecasts AS (FROM known) SELECT * FROM ${silver_hourly})
