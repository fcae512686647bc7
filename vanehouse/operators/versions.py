"""Deduplication, version history and as-of joins for versioned rows.

A *precedence* is a list of columns compared in order. Greater values rank higher; nulls rank last.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_last,
    greatest,
    isnull,
    lit,
    xxhash64,
)

from vanehouse.operators.timelines import TIME_BUCKET, cut, with_cross_bucket_aggregate


def _precedence_window(keys: Sequence[str], precedence: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *(desc_nulls_last(name) for name in precedence)
    )


def higher_precedence_window(
    keys: Sequence[str], precedence: Sequence[str]
) -> WindowSpec:
    """Return a window over the rows with the same key that rank above the current row."""
    return _precedence_window(keys, precedence).rowsBetween(
        Window.unboundedPreceding, -1
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the highest precedence.

    Spark plans this as a window group limit before and after the shuffle, so each task emits at
    most one row per key regardless of skew.
    """
    row_number = F.row_number().over(_precedence_window(keys, precedence))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def build_version_history(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str], arrival_col: str
) -> DataFrame:
    """Keep the rows that were ever their key's current version, adding ``superseded_at``.

    A row is current from ``arrival_col`` until a higher-precedence row arrives, or indefinitely
    (null). Callers reduce the input to about one row per key and arrival, which bounds the window.
    """
    superseded_at = F.min(arrival_col).over(higher_precedence_window(keys, precedence))
    return df.withColumn("superseded_at", superseded_at).filter(
        isnull("superseded_at") | (col(arrival_col) < col("superseded_at"))
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    version_col: str,
) -> DataFrame:
    """Add to each row the maximum ``version_col`` for its key as of the row's ``time_col``.

    Both inputs must have the key and time columns. They are unioned into one timeline per key, so
    the cost scales with the sum of their sizes rather than the product, as in a join on the key.
    Hot keys are split across tasks, even if all their rows have the same timestamp.
    """
    combined = df.withColumn("_is_row", lit(True)).unionByName(
        versions.select(*keys, time_col, version_col), allowMissingColumns=True
    )
    bucketed = cut(combined, keys, [time_col, "_is_row", xxhash64(*combined.columns)])
    running_window = (
        Window.partitionBy(*keys, TIME_BUCKET)
        .orderBy(time_col, asc_nulls_first("_is_row"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        with_cross_bucket_aggregate(bucketed, keys, "_earlier", F.max, col(version_col))
        .withColumn(
            version_col, greatest(F.max(version_col).over(running_window), "_earlier")
        )
        .filter("_is_row")
        .drop("_is_row", "_earlier", TIME_BUCKET)
    )
