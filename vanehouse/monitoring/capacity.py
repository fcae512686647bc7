"""Workload estimates from probabilistic sketches whose size is independent of data volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    when,
    xxhash64,
)

from vanehouse.layers.series import HOURLY
from vanehouse.schemas import BINARY, DATE, LONG, record
from vanehouse.sources.tables import TableLayout, partition_by_month

HOUR_SKETCHES = TableLayout(
    record(load_date=DATE, reports=LONG, hours=BINARY),
    keys=("load_date",),
    partitioning=partition_by_month("load_month", "load_date"),
)

# 2^14 registers take 8 KB and give a standard error of 0.8 percent.
_REGISTER_BITS = 14
# This many counters keep each count's error below 0.1 percent of the total row count.
_COUNTERS = 3000


def build_hour_sketches(reports: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the location-hours for each load date."""
    return reports.groupBy("load_date").agg(
        count("*").alias("reports"),
        hll_sketch_agg(xxhash64(*HOURLY.keys), _REGISTER_BITS).alias("hours"),
    )


def estimate_distinct_hours(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct location-hours per load date and over the rolling window ending on it."""
    is_current_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("load_date", "age").alias("load_date"))
        .agg(
            F.max(when(is_current_day, col("reports"))).alias("reports"),
            F.max(when(is_current_day, hll_sketch_estimate("hours"))).alias(
                "day_hours"
            ),
            hll_sketch_estimate(hll_union_agg("hours")).alias("week_hours"),
        )
        .filter(col("reports").isNotNull())
    )


def find_frequent_locations(df: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find locations with an estimated ``min_share`` or more of rows, without shuffling by key."""
    top_k = min(int(1 / min_share) + 1, _COUNTERS)
    return (
        df.filter(col("location").isNotNull())
        .agg(
            expr(f"approx_top_k(location, {top_k}, {_COUNTERS})").alias("top"),
            count("*").alias("total_rows"),
        )
        .select(inline("top").alias("location", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= min_share * col("total_rows"))
    )
