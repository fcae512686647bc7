"""Checks for location coverage, data freshness, load latency and unrecognised location names."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lead,
    lit,
    lower,
    timestamp_diff,
    to_date,
    trim,
    when,
)

from vanehouse.functions.times import fetch_date, parse_instant
from vanehouse.operators.histograms import (
    median_positions,
    nth_smallest,
    with_cumulative_counts,
)
from vanehouse.plans.warehouse import Warehouse


def find_coverage_gaps(bronze: DataFrame) -> DataFrame:
    """Find date ranges with no documents between each location's first and last fetch."""
    fetch_days = (
        bronze.select(
            "metadata.location",
            fetch_date(col("metadata.ingestion_timestamp")).alias("day"),
        )
        .dropna()
        .distinct()
    )
    next_day = lead("day").over(Window.partitionBy("location").orderBy("day"))
    return fetch_days.select(
        "location",
        date_add("day", 1).alias("gap_start"),
        date_sub(next_day, 1).alias("gap_end"),
        (datediff(next_day, "day") - 1).alias("missing_days"),
    ).filter(col("missing_days") > 0)


def check_freshness(
    bronze: DataFrame, locations: DataFrame, max_age_days: int = 1
) -> DataFrame:
    """Classify each location as ``fresh``, ``stale``, ``never_loaded`` or ``unlisted``.

    Age is relative to the table's latest load, so the result doesn't depend on when the check runs.
    """
    loads = (
        bronze.filter(col("metadata.location").isNotNull())
        .groupBy(col("metadata.location").alias("location"))
        .agg(
            count("*").alias("documents"),
            F.max("load_timestamp").alias("last_load_timestamp"),
        )
    )
    configured = locations.select("location", lit(True).alias("is_listed"))
    age = datediff(bronze.agg(F.max("load_timestamp")).scalar(), "last_load_timestamp")
    status = (
        when(col("is_listed").isNull(), "unlisted")
        .when(col("documents") == 0, "never_loaded")
        .when(col("age_days") > max_age_days, "stale")
        .otherwise("fresh")
    )
    return (
        loads.join(configured, "location", "full")
        .fillna({"documents": 0})
        .withColumn("age_days", age)
        .withColumn("status", status)
        .drop("is_listed")
    )


def compute_load_delays(bronze: DataFrame, late_threshold_hours: int = 24) -> DataFrame:
    """Compute fetch-to-load latency statistics, in minutes, for each load date.

    Documents without a parseable fetch time are excluded. The quantiles are exact to the second.
    """
    fetched_at = parse_instant(col("metadata.ingestion_timestamp"))
    delay_seconds = timestamp_diff("SECOND", fetched_at, "load_timestamp").alias(
        "waited"
    )
    histogram = bronze.groupBy(
        to_date("load_timestamp").alias("load_date"), delay_seconds
    ).count()
    late_count = when(
        col("waited") >= late_threshold_hours * 3600, col("count")
    ).otherwise(0)
    middle_values = (
        nth_smallest("waited", position) for position in median_positions(col("total"))
    )
    return (
        with_cumulative_counts(histogram.dropna(), ["load_date"], "waited")
        .groupBy("load_date")
        .agg(
            F.sum("count").alias("documents"),
            F.sum(late_count).alias("late_documents"),
            (sum(middle_values) / 120).alias("median_minutes"),
            (nth_smallest("waited", col("total") * 95 / 100) / 60).alias("p95_minutes"),
            (F.max("waited") / 60).alias("max_minutes"),
        )
    )


def find_unlisted_names(
    bronze: DataFrame, readings: DataFrame, locations: DataFrame
) -> DataFrame:
    """Find unconfigured location names in documents and readings, and suggest a match for each.

    The suggestion is a configured name that differs only in case or surrounding spaces.
    """
    normalized_name = lower(trim("location")).alias("spelling")
    configured = locations.groupBy(normalized_name).agg(
        F.min("location").alias("probably_means")
    )
    is_document = col("is_document")
    return (
        bronze.select("metadata.location", lit(True).alias("is_document"))
        .union(readings.select("location", lit(False)))
        .dropna()
        .groupBy("location")
        .agg(
            count_if(is_document).alias("documents"),
            count_if(~is_document).alias("readings"),
        )
        .join(locations, "location", "left_anti")
        .select("*", normalized_name)
        .join(configured, "spelling", "left")
        .select("location", "probably_means", "documents", "readings")
    )


def count_rows_per_location(warehouse: Warehouse) -> DataFrame:
    """Return each location's row counts in the five layers and latest fetch in hourly silver."""
    silver_hourly = warehouse.silver_hourly.read()
    layers = {
        "bronze_rows": warehouse.bronze.read().select("metadata.location"),
        "silver_hourly_rows": silver_hourly.select("location", "ingestion_timestamp"),
        "silver_daily_rows": warehouse.silver_daily.read().select("location"),
        "gold_daily_rows": warehouse.gold_daily.read().select("location"),
        "gold_weekly_rows": warehouse.gold_weekly.read().select("location"),
    }
    tagged_layers = (df.withColumn("layer", lit(name)) for name, df in layers.items())
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_layers
        )
        .filter(col("location").isNotNull())
        .groupBy("location")
        .agg(
            *(count_if(col("layer") == name).alias(name) for name in layers),
            F.max("ingestion_timestamp").alias("newest_ingestion"),
        )
    )
