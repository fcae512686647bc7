"""Two-sided key salting that splits skewed joins into groups of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from vanehouse.operators.joins import prepare_lookup


def salt_join_keys(
    left: DataFrame, right: DataFrame, join_key: str, size: int
) -> tuple[DataFrame, DataFrame]:
    """Replace ``join_key`` with a salted ``tile`` key; each matching row pair shares exactly one.

    Hot keys are salted on both sides: each side is hashed into shards of about ``size`` rows, and a
    tile pairs a left shard with a right shard. A join or cogroup on the tile is then balanced
    regardless of skew. The join key must be a non-null number or string.
    """
    all_keys = left.select(join_key, lit(True).alias("is_left")).union(
        right.select(join_key, lit(False))
    )
    is_left = col("is_left")
    hot_keys = prepare_lookup(
        all_keys.groupBy(join_key)
        .agg(
            ceil(count_if(is_left) / size).alias("_left_shards"),
            ceil(count_if(~is_left) / size).alias("_right_shards"),
        )
        .filter(greatest("_left_shards", "_right_shards") > 1)
    )
    salted_key = concat_ws("/", join_key, "_left", "_right").alias("tile")

    def get_shard_count(salt_col: str) -> Column:
        return greatest(f"{salt_col}_shards", lit(1))

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        return (
            df.join(hot_keys, join_key, "left")
            .withColumn(
                salt_col, pmod(xxhash64(*df.columns), get_shard_count(salt_col))
            )
            .withColumn(
                other_salt_col,
                explode(sequence(lit(0), get_shard_count(other_salt_col) - 1)),
            )
            .select(salted_key, *(name for name in df.columns if name != join_key))
        )

    return add_salt(left, "_left", "_right"), add_salt(right, "_right", "_left")
