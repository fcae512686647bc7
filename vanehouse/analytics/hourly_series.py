"""Hourly silver time series: fallback values, gap interpolation, daily cycle and UTC conversion."""

import zoneinfo

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    hour,
    lead,
    lit,
    minute,
    sequence,
    struct,
    timestamp_diff,
    to_utc_timestamp,
    trunc,
    when,
)

from vanehouse.functions.times import hours_interval
from vanehouse.functions.weather import is_valid_temperature
from vanehouse.layers.series import HOURLY
from vanehouse.layers.spans import join_reports_at_hours
from vanehouse.session import materialize

# IANA time zone names that Java does not support, mapped to equivalent supported names.
_TIMEZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Etc/GMT+10",
    "MST": "Etc/GMT+7",
    "ROC": "Asia/Taipei",
}


def find_fallback_temperatures(silver_hourly: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the latest valid temperature, if any, for each hour whose current one is invalid."""
    temperature = col("temperature_fahrenheit")
    invalid_hours = materialize(
        silver_hourly.filter(~col("is_valid_temperature")).select(
            *HOURLY.keys, temperature.alias("rejected_temperature")
        )
    )
    valid_reports = (
        join_reports_at_hours(spans, invalid_hours)
        .filter(is_valid_temperature(temperature))
        .select(*HOURLY.keys, struct(*HOURLY.precedence, temperature).alias("report"))
    )
    latest_report = F.max("report")
    return (
        valid_reports.unionByName(invalid_hours, allowMissingColumns=True)
        .groupBy(*HOURLY.keys)
        .agg(
            F.max("rejected_temperature").alias("rejected_temperature"),
            count("report").alias("valid_reports"),
            latest_report["temperature_fahrenheit"].alias("fallback_temperature"),
            latest_report["source_file"].alias("fallback_source_file"),
        )
    )


def interpolate_gaps(silver_hourly: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Return valid on-the-hour temperatures, linearly interpolating gaps up to ``max_gap_hours``.

    Silver has one row per location and hour, so the date range bounds each window partition's size.
    """
    timestamp = col(HOURLY.time_column)
    temperature = col("temperature_fahrenheit")
    window = Window.partitionBy("location").orderBy(timestamp)
    span, step = col("span"), col("step")
    hours_to_fill = when(span <= max_gap_hours + 1, span - 1).otherwise(0)
    temperature_delta = when(step > 0, col("rise") * step / span).otherwise(0)
    return (
        silver_hourly.filter(col("is_valid_temperature") & (minute(timestamp) == 0))
        .withColumns(
            {
                "span": timestamp_diff("HOUR", timestamp, lead(timestamp).over(window)),
                "rise": lead(temperature).over(window) - temperature,
            }
        )
        .withColumn("step", explode(sequence(lit(0), hours_to_fill.cast("int"))))
        .select(
            "location",
            (timestamp + hours_interval(step)).alias(HOURLY.time_column),
            (temperature + temperature_delta).alias("temperature_fahrenheit"),
            (step > 0).alias("is_filled"),
        )
    )


def compute_daily_cycle(silver_hourly: DataFrame) -> DataFrame:
    """Compute the mean valid temperature per location, month and hour of day.

    ``departure`` is the difference from the average of that month's hourly means. Each hour of day
    is weighted equally, so frequently missing hours don't bias the baseline.
    """
    hourly_means = (
        silver_hourly.filter("is_valid_temperature")
        .groupBy(
            "location",
            trunc("observation_date", "month").alias("month_start"),
            hour(HOURLY.time_column).alias("hour_of_day"),
        )
        .agg(
            count("*").alias("hours"),
            avg("temperature_fahrenheit").alias("mean_temperature"),
        )
    )
    monthly_mean = avg("mean_temperature").over(
        Window.partitionBy("location", "month_start")
    )
    return hourly_means.withColumn("departure", col("mean_temperature") - monthly_mean)


def with_utc_time(silver_hourly: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the location's ``timezone`` and convert each local time to ``utc_timestamp``.

    Local times skipped or repeated by a DST transition use the pre-transition offset. A missing or
    unknown time zone yields null instead of failing the Spark job.
    """
    zone = col("zone")
    timezones = (
        locations.select("location", "timezone", col("timezone").alias("zone"))
        .replace(_TIMEZONE_ALIASES, subset="zone")
        .withColumn(
            "zone",
            when(zone.isin(_get_supported_timezones(locations.sparkSession)), zone),
        )
    )
    return (
        silver_hourly.join(timezones, "location", "left")
        .withColumn("utc_timestamp", to_utc_timestamp(HOURLY.time_column, zone))
        .drop("zone")
    )


def _get_supported_timezones(spark: SparkSession) -> list[str]:
    java = spark._jvm.java
    java_zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    return sorted(zoneinfo.available_timezones().intersection(java_zone_ids))
