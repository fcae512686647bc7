"""Validation rules and classification thresholds for weather measurements."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Business thresholds, in degrees Fahrenheit, percent and inches. Ranges are inclusive.
TEMPERATURE_RANGE = (-50, 130)
PERCENT_RANGE = (0, 100)
HOT_THRESHOLD = 95
FREEZING_POINT = 32
RAIN_THRESHOLD = 0.1
# (label, minimum average temperature) for each band, warmest first.
TEMPERATURE_BANDS = (("Very Hot", 90), ("Hot", 80), ("Warm", 70), ("Mild", 60))
COLDEST_BAND = "Cool"


def null_to_false(condition: Column) -> Column:
    """Coalesce a nullable condition to false."""
    return coalesce(condition, lit(False))


def is_valid_temperature(fahrenheit: Column) -> Column:
    """Check whether a temperature is non-null and physically plausible."""
    return null_to_false(fahrenheit.between(*TEMPERATURE_RANGE))


def is_valid_percent(percent: Column) -> Column:
    """Check whether a humidity or probability is non-null and between 0 and 100."""
    return null_to_false(percent.between(*PERCENT_RANGE))


def is_hot(fahrenheit: Column, threshold: float = HOT_THRESHOLD) -> Column:
    """Check whether a temperature is at or above the heat threshold."""
    return null_to_false(fahrenheit >= threshold)


def is_rainy(inches: Column, threshold: float = RAIN_THRESHOLD) -> Column:
    """Check whether daily precipitation is strictly above the threshold."""
    return null_to_false(inches > threshold)


def temperature_band(
    fahrenheit: Column,
    bands: Sequence[tuple[str, float]] = TEMPERATURE_BANDS,
    coldest: str = COLDEST_BAND,
) -> Column:
    """Return the label of the warmest band whose lower bound the temperature meets."""
    return coalesce(
        *(when(fahrenheit >= lower_bound, label) for label, lower_bound in bands),
        lit(coldest)
    )
