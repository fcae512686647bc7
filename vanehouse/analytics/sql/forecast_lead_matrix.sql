WITH newest AS (
    SELECT location, forecast_date, forecast_date::DATE - fetch_date AS lead_days,
           max_temperature_fahrenheit AS high
    FROM ${daily_positions}
    WHERE lead_days BETWEEN 0 AND 6
    QUALIFY row_number() OVER (
        PARTITION BY location, forecast_date, lead_days
        ORDER BY ingestion_timestamp DESC, load_timestamp DESC, source_file DESC, position DESC) = 1
)
SELECT location, forecast_date,
       max(high) FILTER (lead_days = 0) AS max_lead_0,
       max(high) FILTER (lead_days = 1) AS max_lead_1,
       max(high) FILTER (lead_days = 2) AS max_lead_2,
       max(high) FILTER (lead_days = 3) AS max_lead_3,
       max(high) FILTER (lead_days = 4) AS max_lead_4,
       max(high) FILTER (lead_days = 5) AS max_lead_5,
       max(high) FILTER (lead_days = 6) AS max_lead_6
FROM newest
GROUP BY ALL
