"""Skill scores for temperature forecasts and rain warnings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    make_dt_interval,
    try_divide,
    when,
)

from vanehouse.layers.series import HOURLY
from vanehouse.operators.joins import prepare_lookup

WARNING_THRESHOLDS = tuple(range(10, 100, 10))


def score_against_persistence(pairs: DataFrame, observations: DataFrame) -> DataFrame:
    """Compare temperature forecast error with a persistence (no-change) baseline, by lead time.

    The baseline is the observation at the same hour on the day before the fetch. ``skill`` is the
    relative reduction in mean absolute error: 1 is perfect and 0 is no better than the baseline.
    """
    lead_days = col("lead_days")
    actual = col("observed_temperature")
    # Pre-aggregate per hour so that frequently fetched locations don't skew the join.
    errors = (
        pairs.filter(lead_days >= 0)
        .groupBy(*HOURLY.keys, lead_days, actual)
        .agg(
            count("*").alias("pairs"),
            F.sum(F.abs(col("temperature_fahrenheit") - actual)).alias("error"),
        )
        .withColumn(
            "last_seen", col(HOURLY.time_column) - make_dt_interval(days=lead_days + 1)
        )
    )
    baseline = observations.select(
        "location", col(HOURLY.time_column).alias("last_seen"), actual.alias("repeated")
    )
    pair_count = F.sum("pairs")
    baseline_error = col("pairs") * F.abs(col("repeated") - actual)
    return (
        errors.join(prepare_lookup(baseline), ["location", "last_seen"])
        .groupBy(lead_days)
        .agg(
            pair_count.alias("pairs"),
            (F.sum("error") / pair_count).alias("mae"),
            (F.sum(baseline_error) / pair_count).alias("persistence_mae"),
        )
        .withColumn("skill", 1 - try_divide("mae", "persistence_mae"))
    )


def score_rain_warnings(
    pairs: DataFrame, thresholds: Sequence[int] = WARNING_THRESHOLDS
) -> DataFrame:
    """Score rain warnings triggered at or above each probability threshold, by lead time.

    ``threat_score`` is hits / (hits + misses + false alarms), so it penalizes both error types.
    """
    probability = col("precipitation_probability_percent")
    rained = col("rained")
    warned = probability >= col("threshold_percent")
    hits = col("hits")
    misses = col("misses")
    false_alarms = col("false_alarms")

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        pairs.dropna(subset="lead_days")
        .groupBy("lead_days", probability, rained)
        .count()
        .withColumn("threshold_percent", explode(lit(list(thresholds))))
        .groupBy("lead_days", "threshold_percent")
        .agg(
            sum_counts_if(warned & rained).alias("hits"),
            sum_counts_if(~warned & rained).alias("misses"),
            sum_counts_if(warned & ~rained).alias("false_alarms"),
        )
        .withColumns(
            {
                "detection_rate": try_divide(hits, hits + misses),
                "false_alarm_ratio": try_divide(false_alarms, hits + false_alarms),
                "threat_score": try_divide(hits, hits + misses + false_alarms),
            }
        )
    )
