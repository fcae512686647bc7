"""Dimension lookups for locations and weather codes.

Both tables are read directly from files, so Spark has size statistics for them. It broadcasts them
when they are small, and otherwise uses a shuffle join and splits skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

UNKNOWN = "unknown"


def with_region(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add each location's ``region``, defaulting to ``unknown`` if unmatched or null."""
    regions = locations.select("location", "region")
    return df.join(regions, "location", "left").fillna({"region": UNKNOWN})


def with_weather_family(
    df: DataFrame, weather_codes: DataFrame, code_col: str, output_col: str
) -> DataFrame:
    """Add the weather family for ``code_col`` as ``output_col``, defaulting to ``unknown``."""
    families = weather_codes.select(
        col("weather_code").alias(code_col), col("family").alias(output_col)
    )
    return df.join(families, code_col, "left").fillna({output_col: UNKNOWN})
