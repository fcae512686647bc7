WITH enlarged AS ${bronze_after_load}
SELECT * FROM (WITH bronze_forecasts AS (FROM enlarged) SELECT * FROM ${gold_daily})
