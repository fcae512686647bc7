"""Observations: polled readings, cleaned for use as ground truth in forecast verification."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_trunc,
    struct,
    unix_micros,
    when,
)

from vanehouse.functions.weather import is_valid_temperature
from vanehouse.layers.series import HOURLY
from vanehouse.operators.joins import prepare_lookup


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a location, timestamp and valid temperature, and add their hour bucket."""
    return (
        readings.filter(col("location").isNotNull() & col("observed_at").isNotNull())
        .filter(is_valid_temperature(col("temperature_2m")))
        .withColumn("observation_timestamp", date_trunc("hour", "observed_at"))
    )


def build_reading_rank_struct(*value_cols: str) -> Column:
    """Build a struct of sort keys and ``value_cols`` whose maximum is an hour's preferred reading.

    The reading closest to the start of the hour ranks highest, with ties broken by latest arrival.
    """
    negated_micros = (-unix_micros("observed_at")).alias("earliness")
    return struct(negated_micros, "received_at", "reading_id", *value_cols)


def observed_hours(readings: DataFrame) -> DataFrame:
    """Return the top-ranked reading per location and hour. Duplicate deliveries count once."""
    rank_struct = build_reading_rank_struct(
        "temperature_2m", "precipitation", "weather_code"
    )
    best_reading = col("best")
    precipitation = col("best.precipitation")
    return (
        filter_valid_readings(readings)
        .groupBy(*HOURLY.keys)
        .agg(
            F.max(rank_struct).alias("best"),
            count_distinct("reading_id").alias("readings"),
        )
        .select(
            *HOURLY.keys,
            "best.reading_id",
            best_reading["temperature_2m"].alias("observed_temperature"),
            when(precipitation >= 0, precipitation).alias("observed_precipitation"),
            best_reading["weather_code"].alias("observed_code"),
            "readings",
        )
    )


def join_observations(
    forecasts: DataFrame, observations: DataFrame, measure_col: str
) -> DataFrame:
    """Join hourly forecasts to one observed measure on location and hour."""
    return forecasts.join(
        prepare_lookup(observations.select(*HOURLY.keys, measure_col)), HOURLY.keys
    )


def get_rain_outcomes(observations: DataFrame) -> DataFrame:
    """Return a ``rained`` flag for each location and hour with non-null precipitation."""
    precipitation = col("observed_precipitation")
    return observations.filter(precipitation.isNotNull()).select(
        *HOURLY.keys, (precipitation > 0).alias("rained")
    )
