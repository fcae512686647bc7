"""Pipeline monitoring: fetches, files, loads, data quality and table sizes."""
