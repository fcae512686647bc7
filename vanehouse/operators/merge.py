"""Source-to-target merges, implemented as pure transformations.

The joins use a sort-merge hint because their inputs often come from exploded arrays, whose size
Spark underestimates enough to broadcast them.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from vanehouse.operators.versions import get_latest_per_key

# Spark sizes tasks by compressed bytes, but sorting silver rows takes ten times that much memory.
ROWS_PER_TASK = 500_000


class InvalidMergeKeyError(ValueError):
    """Raised when a duplicate or null source key would make a merge ambiguous."""


def compute_task_count(rows: int) -> int:
    """Return the number of tasks needed to sort ``rows`` rows while keeping task size bounded."""
    return max(1, math.ceil(rows / ROWS_PER_TASK))


def validate_merge_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`InvalidMergeKeyError` if any key is duplicated or contains a null."""
    has_null = reduce(or_, (col(key).isNull() for key in keys))
    invalid_key = (
        source.groupBy(*keys).count().filter(has_null | (col("count") > 1)).first()
    )
    if invalid_key is not None:
        raise InvalidMergeKeyError(
            f"The source has a repeated or null key: {invalid_key.asDict()}"
        )


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no matching key in ``other``."""
    return rows.join(other.select(*keys).hint("merge"), list(keys), "left_anti")


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], tasks: int = 1
) -> DataFrame:
    """Fully replace matched target rows, insert new source rows and keep unmatched target rows."""
    # The target inherits this partitioning. Spark would move a target repartition after the join.
    source_keys = (
        source.select(*keys).repartition(tasks, *keys) if tasks > 1 else source
    )
    return anti_join(target, source_keys, keys).unionByName(source)


def keep_newest(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    tasks: int | None = None,
) -> DataFrame:
    """Upsert, replacing a target row only if the source row has higher precedence.

    The merge is idempotent and independent of the order of the sources. The result is sorted by
    the keys, so the write can reuse the merge's single shuffle.
    """
    combined = target.withColumn("_stored", lit(True)).unionByName(
        source.withColumn("_stored", lit(False))
    )
    partitioned = (
        combined.repartitionByRange(tasks, *keys)
        if tasks
        else combined.repartitionByRange(*keys)
    )
    return get_latest_per_key(partitioned, keys, [*precedence, "_stored"]).drop(
        "_stored"
    )


def merge_actions(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str] = (),
) -> DataFrame:
    """Return each source key with the ``action`` that a merge would apply to it.

    The action is ``inserted`` or ``updated``, or ``stale`` if ``precedence`` is given and the
    target row ranks higher than the source row.
    """
    rank = struct(lit(True).alias("present"), *precedence)
    target_ranks = target.select(*keys, rank.alias("stored")).hint("merge")
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("offered") < col("stored"), "stale")
        .otherwise("updated")
    )
    return (
        source.select(*keys, rank.alias("offered"))
        .join(target_ranks, list(keys), "left")
        .select(*keys, action.alias("action"))
    )


def with_actions(
    merged: DataFrame, actions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label merged rows with their :func:`merge_actions`, defaulting to ``untouched``."""
    return merged.join(actions, list(keys), "left").fillna({"action": "untouched"})
