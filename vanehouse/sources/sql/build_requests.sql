SELECT location,
       'https://forecast.example/v1/forecast'
       || '?latitude=' || latitude::VARCHAR::DECIMAL(7, 4)
       || '&longitude=' || longitude::VARCHAR::DECIMAL(7, 4)
       || '&current=temperature_2m%2Crelative_humidity_2m%2Capparent_temperature'
       || '%2Cprecipitation%2Cweather_code%2Cwind_speed_10m'
       || '&hourly=temperature_2m%2Crelative_humidity_2m%2Cprecipitation_probability'
       || '%2Cprecipitation%2Cweather_code'
       || '&daily=temperature_2m_max%2Ctemperature_2m_min%2Cprecipitation_sum%2Cweather_code'
       || '&temperature_unit=fahrenheit&wind_speed_unit=mph&precipitation_unit=inch'
       || coalesce('&timezone=' || replace(url_encode(timezone), '%20', '+'), '')
       || '&forecast_days=7' AS url
FROM locations
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
