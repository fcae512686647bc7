SELECT * FROM ${silver_hourly}
