SELECT temperature_category, coalesce(codes.family, 'unknown') AS family, count(*) AS days,
       count(*) FILTER (is_rainy_day) AS rainy_days, count(DISTINCT gold.location) AS locations
FROM ${gold_daily} AS gold
LEFT JOIN ${silver_daily} AS silver
       ON silver.location = gold.location AND forecast_date::DATE = observation_date
LEFT JOIN weather_codes AS codes USING (weather_code)
GROUP BY ALL
