SELECT location, load_timestamp, forecast_date, max_temperature_fahrenheit,
       min_temperature_fahrenheit, total_precipitation_inches, weather_code
FROM ${winning_daily_reports}
