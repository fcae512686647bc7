SELECT row_number() OVER (ORDER BY observation_timestamp DESC, location) AS report_order,
       location, observation_timestamp, temperature_fahrenheit, humidity_percent,
       precipitation_inches, is_valid_temperature
FROM ${silver_hourly}
QUALIFY report_order <= 5
