SELECT row_number() OVER (ORDER BY forecast_date, location) AS report_order,
       location, forecast_date, max_temperature_fahrenheit, min_temperature_fahrenheit,
       total_precipitation_inches
FROM ${silver_daily}
