SELECT * FROM ${bronze_load}
