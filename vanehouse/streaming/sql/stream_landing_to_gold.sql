WITH bronze_forecasts AS ${readable_documents}
SELECT * FROM ${gold_daily}
