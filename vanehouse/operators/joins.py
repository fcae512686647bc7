"""Lookup joins for large tables whose join keys may be heavily skewed."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from vanehouse.session import materialize, materialize_with

BROADCAST_LIMIT_SETTING = "spark.vanehouse.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 2**20
_WORD_BYTES = 8


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare a DataFrame for use as the right side of a join.

    It is materialized and measured because Spark's size estimates are unreliable after an explode.
    It is broadcast if it fits the broadcast limit. Otherwise it uses a sort-merge join with both
    sides read directly from a shuffle, the only plan in which AQE splits a hot key across tasks.
    """
    materialized, can_broadcast = materialize_and_check_size(df)
    return materialized.hint("broadcast" if can_broadcast else "merge")


def materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether its size in bytes fits the broadcast limit."""
    materialized, size_bytes = materialize_with(
        df, F.sum(_estimate_bytes(struct("*"), df.schema))
    )
    return materialized, (size_bytes or 0) <= _get_broadcast_limit(df)


def iter_lookup_partitions(
    df: DataFrame, column: str
) -> Iterator[tuple[list[str], DataFrame]]:
    """Like :func:`prepare_lookup`, but yield chunks, each with the ``column`` values it covers.

    The column must have low cardinality, like a partition column. A chunk can exceed the broadcast
    limit only if it covers a single value.
    """
    materialized = materialize(df)
    limit = _get_broadcast_limit(df)
    value = col(column).cast("string")
    sizes = materialized.groupBy(value).agg(
        F.sum(_estimate_bytes(struct("*"), df.schema))
    )
    chunks: list[dict[str, int]] = []
    for partition, size_bytes in sorted(sizes.collect()):
        if not chunks or sum(chunks[-1].values()) + size_bytes > limit:
            chunks.append({})
        chunks[-1][partition] = size_bytes
    for chunk in chunks:
        strategy = "broadcast" if sum(chunk.values()) <= limit else "merge"
        yield list(chunk), materialized.filter(value.isin(list(chunk))).drop(
            column
        ).hint(strategy)


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (ArrayType, MapType)):
        return _estimate_bytes(to_json(value), StringType())
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            lit(_WORD_BYTES),
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return _WORD_BYTES + coalesce(octet_length(value), lit(0))
    return lit(_WORD_BYTES)
