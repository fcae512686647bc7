"""Exact ranks and quantiles computed from value counts.

Temperatures with one decimal place have fewer than two thousand distinct values. Counting them
first reduces a group of any size to that many rows, with partial aggregation before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count: str = "count"
) -> DataFrame:
    """Add the inclusive cumulative count ``at_most`` and the ``total`` count within each group."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    start = Window.unboundedPreceding
    return histogram.withColumns(
        {
            "at_most": F.sum(count).over(window.rowsBetween(start, Window.currentRow)),
            "total": F.sum(count).over(
                window.rowsBetween(start, Window.unboundedFollowing)
            ),
        }
    )


def nth_smallest(value_col: str, position: Column) -> Column:
    """Aggregate :func:`with_cumulative_counts` output to the value at the 1-based ``position``."""
    return F.min(when(col("at_most") >= position, col(value_col)))


def median_positions(size: Column) -> tuple[Column, Column]:
    """Return the positions of the two values to average for the median; equal for odd ``size``."""
    return floor((size + 1) / 2), floor(size / 2) + 1
