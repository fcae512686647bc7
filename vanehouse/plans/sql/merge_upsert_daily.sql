WITH first_loads AS (
    SELECT location, forecast_date, min(load_timestamp) AS first_load
    FROM ${daily_positions} GROUP BY ALL
)
SELECT silver.*,
       CASE WHEN load_timestamp < '2025-03-10' THEN 'untouched'
            WHEN first_load < '2025-03-10' THEN 'updated' ELSE 'inserted' END AS action
FROM ${silver_daily} AS silver JOIN first_loads USING (location, forecast_date)
