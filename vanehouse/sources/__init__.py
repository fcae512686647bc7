"""Sources and sinks: the forecast API, the landing directory, logs and tables."""
