SELECT * FROM ${silver_daily}
