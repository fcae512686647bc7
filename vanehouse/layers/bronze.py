"""Bronze layer: all readable documents, unvalidated, with source file and load timestamp."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, trunc, unix_micros

from vanehouse.functions.times import timestamp_literal
from vanehouse.layers.series import HOURLY, Series

BRONZE_VERSION = "1.0"


def with_lineage(parsed_files: DataFrame, load_time: Column) -> DataFrame:
    """Convert readable parsed landing files to bronze rows with lineage columns."""
    return parsed_files.filter("is_readable").select(
        col("file_path").alias("source_file"),
        "metadata",
        "raw_data",
        load_time.alias("load_timestamp"),
        lit(BRONZE_VERSION).alias("bronze_version"),
        "content",
    )


def filter_by_load_time(
    bronze: DataFrame, after: datetime | None = None, through: datetime | None = None
) -> DataFrame:
    """Filter bronze documents or derived rows to ``after < load_timestamp <= through``."""
    # Also filter on the stored table's partition column to enable partition pruning.
    load_week = col("load_week") if "load_week" in bronze.columns else None
    if after is not None:
        bronze = bronze.filter(col("load_timestamp") > timestamp_literal(after))
        if load_week is not None:
            bronze = bronze.filter(load_week >= trunc(timestamp_literal(after), "week"))
    if through is not None:
        bronze = bronze.filter(col("load_timestamp") <= timestamp_literal(through))
        if load_week is not None:
            bronze = bronze.filter(
                load_week <= trunc(timestamp_literal(through), "week")
            )
    return bronze


def filter_by_series_dates(
    bronze: DataFrame, series: Series, first: date, last: date
) -> DataFrame:
    """Return documents with a series timestamp dated ``first`` to ``last``, inclusive."""
    # Valid timestamp strings sort chronologically, and a "~" suffix sorts after any time that day.
    lower_bound = first.isoformat()
    upper_bound = f"{last.isoformat()}~"
    if series is HOURLY and "last_hour" in bronze.columns:
        overlaps = (col("last_hour") >= lower_bound) & (
            col("first_hour") <= upper_bound
        )
        bronze = bronze.filter(overlaps | col("last_hour").isNull())
    times_col = f"raw_data.{series.name}.time"
    return bronze.filter(
        exists(times_col, lambda time: time.between(lower_bound, upper_bound))
    )


def split_by_load_time(
    bronze: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those loaded before ``cutoff`` and those loaded at or after it."""
    before_cutoff = cutoff - timedelta(microseconds=1)
    return filter_by_load_time(bronze, through=before_cutoff), filter_by_load_time(
        bronze, after=before_cutoff
    )


def get_max_load_timestamp(rows: DataFrame) -> datetime | None:
    """Return the latest ``load_timestamp``, or None if there are no rows."""
    return _moment(rows, F.max("load_timestamp"))


def get_min_load_timestamp(rows: DataFrame) -> datetime | None:
    """Return the earliest ``load_timestamp``, or None if there are no rows."""
    return _moment(rows, F.min("load_timestamp"))


def _moment(rows: DataFrame, aggregate: Column) -> datetime | None:
    micros = rows.agg(unix_micros(aggregate)).first()[0]
    if micros is None:
        return None
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
