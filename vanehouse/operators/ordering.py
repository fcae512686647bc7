"""Row numbers and running totals that avoid processing a whole table or hot key in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from vanehouse.session import materialize

SortOrder = Sequence[Column | str]


def _sum_before(value: Column, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_window), lit(0))


def get_top_rows(
    df: DataFrame, order_by: SortOrder, count: int, name: str
) -> DataFrame:
    """Return the top ``count`` rows in total order, prepending a 1-based row number ``name``."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(count).select(row_number.alias(name), "*")


def number_rows(df: DataFrame, order_by: SortOrder, name: str) -> DataFrame:
    """Sort all rows by a total order and prepend a 1-based row number column ``name``.

    Each range partition numbers its rows locally, offset by the row counts of the preceding
    partitions. The broadcast offset table has one row per shuffle partition.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    sizes = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("_id").alias("first_id")
    )
    offset = _sum_before(col("size"), Window.orderBy("_range")) + 1 - col("first_id")
    offsets = sizes.select("_range", offset.alias("_shift"))
    row_number = col("_id") + col("_shift")
    return sorted_df.join(broadcast(offsets), "_range").select(
        row_number.alias(name), *df.columns
    )


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    period: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over preceding rows of the same non-null key.

    ``period`` must be non-decreasing along ``order_by``. Each key is partitioned by period and the
    periods are summed separately, so the per-key window processes only one total per period.
    """
    df = materialize(df.withColumns({"_period": period, "_value": value}))
    period_keys = [*keys, "_period"]
    offset = _sum_before(col("total"), Window.partitionBy(*keys).orderBy("_period"))
    offsets = (
        df.groupBy(*period_keys)
        .agg(F.sum("_value").alias("total"))
        .select(*period_keys, offset.alias("_carried"))
    )
    local_sum = _sum_before(
        col("_value"), Window.partitionBy(*period_keys).orderBy(*order_by)
    )
    return (
        df.join(offsets.hint("merge"), period_keys)
        .withColumn(name, col("_carried") + local_sum)
        .drop("_period", "_value", "_carried")
    )


def with_run_number(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    max_gap: Column | int,
    end: str | None = None,
) -> DataFrame:
    """Sessionize rows by adding ``run``, which increments after each gap larger than ``max_gap``.

    Rows are points in time, or non-overlapping intervals if ``end`` is given. Callers pass at most
    one row per key and day or hour, so the date range bounds the window and there are no hot keys.
    """
    window = Window.partitionBy(*keys).orderBy(start)
    is_same_run = col(start) <= lag(end or start).over(window) + max_gap
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.withColumn("_opens", when(is_same_run, 0).otherwise(1))
        .withColumn("run", F.sum("_opens").over(running_window))
        .drop("_opens")
    )
