"""Revision analysis: how the forecast for an hour or day changes as lead time decreases."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

from vanehouse.functions.weather import is_rainy, is_valid_temperature
from vanehouse.layers.series import DAILY, HOURLY
from vanehouse.layers.spans import join_reports_at_hours
from vanehouse.operators.timelines import TIME_BUCKET, cut, with_cross_bucket_aggregate
from vanehouse.operators.versions import get_latest_per_key


def get_states_by_load(daily_reports: DataFrame) -> DataFrame:
    """Return each day's silver state after every load that reported it, as of ``valid_from``."""
    latest_per_load = get_latest_per_key(
        daily_reports, [*DAILY.keys, "load_timestamp"], DAILY.precedence
    )
    valid_from = col("load_timestamp").alias("valid_from")
    return latest_per_load.select(*DAILY.keys, valid_from, *DAILY.measures.values())


def build_version_history(daily_reports: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of daily silver: one row per version and validity interval.

    When streaming, each file is a separate load, so days with many loads are split across tasks.
    """
    measures = list(DAILY.measures.values())
    states = get_states_by_load(daily_reports)
    state = struct(*measures)
    changes = _with_previous_value(states, state).filter(
        ~state.eqNullSafe(col("previous"))
    )
    changes = with_cross_bucket_aggregate(changes, DAILY.keys, "earlier", F.sum, lit(1))
    changes = with_cross_bucket_aggregate(
        changes, DAILY.keys, "next", F.min, col("valid_from"), from_later=True
    )
    return changes.select(
        *DAILY.keys,
        (zeroifnull("earlier") + row_number().over(_version_window()))
        .cast("int")
        .alias("version"),
        "valid_from",
        coalesce(lead("valid_from").over(_version_window()), "next").alias("valid_to"),
        *measures,
    )


def rain_flip_flops(history: DataFrame, min_flips: int = 2) -> DataFrame:
    """Find days whose forecast flipped between rainy and dry at least ``min_flips`` times.

    ``history`` can come from :func:`build_version_history` or :func:`get_states_by_load`, since
    repeated states don't count as flips.
    """
    rainy = col("rainy")
    states = history.dropna(subset="total_precipitation_inches").select(
        *DAILY.keys,
        "valid_from",
        is_rainy(col("total_precipitation_inches")).alias("rainy"),
    )
    return (
        _with_previous_value(states, rainy)
        .withColumn("flipped_at", when(rainy != col("previous"), col("valid_from")))
        .groupBy(*DAILY.keys)
        .agg(
            count("flipped_at").alias("flips"),
            F.max("flipped_at").alias("last_flip_at"),
            max_by(rainy, "valid_from").alias("ends_rainy"),
        )
        .filter(col("flips") >= min_flips)
    )


def _version_window() -> WindowSpec:
    return Window.partitionBy(*DAILY.keys, TIME_BUCKET).orderBy("valid_from")


def _with_previous_value(states: DataFrame, value: Column) -> DataFrame:
    """Split each day's states into time buckets and add the lag of ``value`` as ``previous``."""
    keys = DAILY.keys
    timestamped_value = struct("valid_from", value.alias("value"))
    bucketed_states = with_cross_bucket_aggregate(
        cut(states, keys, ["valid_from"]), keys, "last", F.max, timestamped_value
    )
    previous = coalesce(lag(value).over(_version_window()), "last.value")
    return bucketed_states.withColumn("previous", previous).drop("last")


def pivot_highs_by_lead_time(
    daily_reports: DataFrame, max_lead_days: int = 6
) -> DataFrame:
    """Pivot each day's forecast highs into one column per lead time, keeping the latest of each."""
    lead_days = col("lead_days")
    precedence = struct(*HOURLY.precedence)
    high_columns = (
        max_by("max_temperature_fahrenheit", when(lead_days == days, precedence)).alias(
            f"max_lead_{days}"
        )
        for days in range(max_lead_days + 1)
    )
    return (
        daily_reports.filter(lead_days.between(0, max_lead_days))
        .groupBy(*DAILY.keys)
        .agg(*high_columns)
    )


def compute_revision_sizes(spans: DataFrame, silver_hourly: DataFrame) -> DataFrame:
    """Summarize differences between earlier and final valid forecast temperatures, by lead time."""
    temperature = col("temperature_fahrenheit")
    report_id = struct("position", "source_file")
    final_forecasts = silver_hourly.filter("is_valid_temperature").select(
        *HOURLY.keys,
        temperature.alias("final_temperature"),
        report_id.alias("final_report"),
    )
    revision = col("final_temperature") - temperature
    return (
        join_reports_at_hours(spans, final_forecasts)
        .filter(col("lead_days").isNotNull() & is_valid_temperature(temperature))
        .filter(report_id != col("final_report"))
        .groupBy("lead_days")
        .agg(
            count("*").alias("pairs"),
            avg(revision).alias("mean_revision"),
            avg(F.abs(revision)).alias("mean_abs_revision"),
            F.max(F.abs(revision)).alias("max_abs_revision"),
        )
    )


def compute_consensus(daily_reports: DataFrame) -> DataFrame:
    """Compute time-lagged ensemble statistics for each day's forecast high.

    Reports are deduplicated to the latest valid high per lead time, regardless of how many
    collectors fetched it. A large ``spread`` (standard deviation) indicates an uncertain forecast.
    """
    high = col("max_temperature_fahrenheit")
    valid_reports = daily_reports.filter(
        col("lead_days").isNotNull() & is_valid_temperature(high)
    )
    return (
        get_latest_per_key(valid_reports, [*DAILY.keys, "lead_days"], HOURLY.precedence)
        .groupBy(*DAILY.keys)
        .agg(
            count("*").alias("votes"),
            avg(high).alias("mean_high"),
            stddev_samp(high).alias("spread"),
            min_by(high, "lead_days").alias("latest_high"),
        )
    )
