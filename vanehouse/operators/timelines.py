"""Per-key running aggregates for keys that may have too many rows for one task.

Rows are range-partitioned into roughly task-sized buckets. Windows run per key and bucket, and
the key's other buckets are joined in as a single pre-aggregated value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from vanehouse.session import materialize, materialize_with

TIME_BUCKET = "_stretch"
ROWS_PER_TASK = 1_000_000


def cut(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a :data:`TIME_BUCKET` column that is non-decreasing along ``order_by`` within each key.

    Only a bucket's last key can extend into the next bucket. All other keys get a null bucket, so
    :func:`with_cross_bucket_aggregate` can skip them. Key comparison is null-safe. If every key
    fits in a task, all buckets are null: the rows are not repartitioned, and Spark optimises away
    the cross-bucket aggregates.
    """
    rows, row_count = materialize_with(rows, count("*"))
    hot_keys = rows.groupBy(*keys).count().filter(col("count") > ROWS_PER_TASK)
    if row_count <= ROWS_PER_TASK or hot_keys.isEmpty():
        return rows.withColumn(TIME_BUCKET, lit(None).cast("int"))

    key = struct(*keys)
    partitioned = rows.repartitionByRange(*keys, *order_by)
    bucketed = materialize(partitioned.withColumn(TIME_BUCKET, spark_partition_id()))
    boundary_keys = (
        bucketed.groupBy(TIME_BUCKET)
        .agg(F.max(key).alias("_key"))
        .select("_key")
        .distinct()
    )
    return (
        bucketed.join(broadcast(boundary_keys), key == col("_key"), "left")
        .withColumn(TIME_BUCKET, when(isnotnull("_key"), col(TIME_BUCKET)))
        .drop("_key")
    )


def with_cross_bucket_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    name: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    from_later: bool = False,
) -> DataFrame:
    """Add column ``name`` aggregating ``value`` over the key's earlier (or later) buckets.

    The result is null if there are no such buckets. ``agg_func`` must be able to combine its own
    partial results, like sum, min or max. Only one key can cross each bucket boundary, so at most
    one row per bucket is broadcast.
    """
    key = struct(*keys)
    bucket_order = desc(TIME_BUCKET) if from_later else asc(TIME_BUCKET)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(bucket_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucketed = rows.filter(isnotnull(TIME_BUCKET))
    partial_aggs = bucketed.groupBy(*keys, TIME_BUCKET).agg(agg_func(value).alias(name))
    cross_bucket_aggs = partial_aggs.select(
        key.alias("_key"),
        col(TIME_BUCKET).alias("_into"),
        agg_func(col(name)).over(preceding_window).alias(name),
    ).filter(isnotnull(name))
    join_condition = (key == col("_key")) & (col(TIME_BUCKET) == col("_into"))
    return rows.join(broadcast(cross_bucket_aggs), join_condition, "left").drop(
        "_key", "_into"
    )
