"""Forecast verification against observations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_trunc,
    floor,
    least,
    lit,
    sqrt,
    struct,
)

from vanehouse.functions.times import hours_interval
from vanehouse.functions.weather import is_valid_percent, is_valid_temperature
from vanehouse.layers.dimensions import with_weather_family, with_region
from vanehouse.layers.observations import get_rain_outcomes, join_observations
from vanehouse.layers.series import HOURLY
from vanehouse.layers.spans import deduplicate_spans, join_reports_at_hours
from vanehouse.operators.versions import as_of_join


def build_temperature_pairs(spans: DataFrame, observations: DataFrame) -> DataFrame:
    """Join ``observed_temperature`` to reports that have a lead time and a valid temperature."""
    is_valid = col("lead_days").isNotNull() & is_valid_temperature(
        col("temperature_fahrenheit")
    )
    return join_reports_at_hours(
        spans, observations.select(*HOURLY.keys, "observed_temperature")
    ).filter(is_valid)


def build_rain_pairs(spans: DataFrame, observations: DataFrame) -> DataFrame:
    """Join the observed ``rained`` outcome to reports that have a valid rain probability."""
    is_valid = is_valid_percent(col("precipitation_probability_percent"))
    return join_reports_at_hours(spans, get_rain_outcomes(observations)).filter(
        is_valid
    )


def compute_temperature_scores(pairs: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute bias, mean absolute error and root mean squared error by region and lead time.

    Errors are pre-aggregated by location, so the region join runs on aggregates, not on every pair.
    """
    error = col("temperature_fahrenheit") - col("observed_temperature")
    error_sums = pairs.groupBy("location", "lead_days").agg(
        count("*").alias("pairs"),
        F.sum(error).alias("error"),
        F.sum(F.abs(error)).alias("absolute"),
        F.sum(error * error).alias("squared"),
    )
    pair_count = F.sum("pairs")
    return (
        with_region(error_sums, locations)
        .groupBy("region", "lead_days")
        .agg(
            pair_count.alias("pairs"),
            count("*").alias("locations"),
            (F.sum("error") / pair_count).alias("bias"),
            (F.sum("absolute") / pair_count).alias("mae"),
            sqrt(F.sum("squared") / pair_count).alias("rmse"),
        )
    )


def rain_reliability(pairs: DataFrame) -> DataFrame:
    """Compute observed rain frequency and Brier score by lead time and 10% probability bin."""
    percent = col("precipitation_probability_percent")
    probability = percent / 100
    outcome = col("rained").cast("int")
    probability_bin = least(floor(percent / 10) * 10, lit(90)).cast("int")
    return (
        pairs.dropna(subset="lead_days")
        .groupBy("lead_days", probability_bin.alias("probability_bin"))
        .agg(
            count("*").alias("pairs"),
            (avg(percent) / 100).alias("mean_probability"),
            avg(outcome).alias("observed_frequency"),
            avg((probability - outcome) ** 2).alias("brier_score"),
        )
    )


def condition_confusion(
    silver_hourly: DataFrame, observations: DataFrame, weather_codes: DataFrame
) -> DataFrame:
    """Build a forecast vs. observed weather family confusion matrix with row and column shares."""
    code_counts = (
        join_observations(silver_hourly, observations, "observed_code")
        .groupBy("weather_code", "observed_code")
        .count()
    )
    code_counts = with_weather_family(
        code_counts, weather_codes, "weather_code", "forecast_family"
    )
    code_counts = with_weather_family(
        code_counts, weather_codes, "observed_code", "observed_family"
    )
    matrix = code_counts.groupBy("forecast_family", "observed_family").agg(
        F.sum("count").alias("hours")
    )
    for axis in ("forecast", "observed"):
        total = F.sum("hours").over(Window.partitionBy(f"{axis}_family"))
        matrix = matrix.withColumn(f"share_of_{axis}", col("hours") / total)
    return matrix


def join_forecast_as_of(
    readings: DataFrame, spans: DataFrame, lead_hours: int = 24
) -> DataFrame:
    """Join each reading to the silver forecast as of ``lead_hours`` before it was received.

    Spans are first deduplicated within each load, and only hours with a reading are unpacked.
    """
    hour = date_trunc("hour", "observed_at").alias(HOURLY.time_column)
    report = struct(*HOURLY.precedence, "temperature_fahrenheit", "lead_days")
    forecast_versions = join_reports_at_hours(
        deduplicate_spans(spans, HOURLY, within=["load_timestamp"]),
        readings.select("location", hour).distinct(),
    ).withColumns({"known_at": col("load_timestamp"), "report": report})
    readings_with_cutoff = readings.select(
        "reading_id",
        "location",
        hour,
        col("temperature_2m").alias("observed_temperature"),
        (col("received_at") - hours_interval(lead_hours)).alias("known_at"),
    ).distinct()
    return as_of_join(
        readings_with_cutoff, forecast_versions, HOURLY.keys, "known_at", "report"
    ).select(
        "reading_id",
        "location",
        "observed_temperature",
        col("report.temperature_fahrenheit").alias("forecast_temperature"),
        "report.source_file",
        "report.lead_days",
    )
