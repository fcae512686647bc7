"""Weather event detection: multi-day heat, rain and frost alerts, and sessionized rain events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, min_by, struct, when

from vanehouse.functions.decimals import denoised_sum
from vanehouse.functions.times import hours_interval
from vanehouse.functions.weather import FREEZING_POINT
from vanehouse.layers.series import DAY_KEYS, HOURLY
from vanehouse.operators.ordering import with_run_number
from vanehouse.schemas import DATE, DOUBLE, INT, STRING, record
from vanehouse.sources.tables import TableLayout, partition_by_month

ALERTS_LAYOUT = TableLayout(
    record(
        location=STRING,
        kind=STRING,
        start_date=DATE,
        end_date=DATE,
        days=INT,
        peak=DOUBLE,
    ),
    keys=("location", "kind", "start_date"),
    partitioning=partition_by_month("start_month", "start_date"),
)


def detect_alerts(gold_daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Return one alert per run of consecutive hot, rainy or freezing days, with its peak value."""

    def build_alert_candidate(kind: str, condition: Column, measure: str) -> Column:
        return struct(
            lit(kind).alias("kind"), when(condition, col(measure)).alias("value")
        )

    candidates = array(
        build_alert_candidate("heat", col("is_hot_day"), "max_temperature"),
        build_alert_candidate("rain", col("is_rainy_day"), "total_precipitation"),
        build_alert_candidate(
            "frost", col("max_temperature") <= FREEZING_POINT, "min_temperature"
        ),
    )
    flagged_days = gold_daily.select(*DAY_KEYS, inline(candidates)).dropna(
        subset="value"
    )
    peak = when(col("kind") == "frost", F.min("value")).otherwise(F.max("value"))
    return (
        with_run_number(
            flagged_days, ["location", "kind"], "observation_date", max_gap=1
        )
        .groupBy("location", "kind", "run")
        .agg(
            F.min("observation_date").alias("start_date"),
            F.max("observation_date").alias("end_date"),
            count("*").cast("int").alias("days"),
            peak.alias("peak"),
        )
        .filter(col("days") >= min_days)
        .drop("run")
    )


def rain_events(silver_hourly: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Group wet hours at most ``max_gap_hours`` apart into events, with total and peak rainfall."""
    time_col = HOURLY.time_column
    precipitation = col("precipitation_inches")
    return (
        with_run_number(
            silver_hourly.filter(precipitation > 0),
            ["location"],
            time_col,
            hours_interval(max_gap_hours),
        )
        .groupBy("location", "run")
        .agg(
            F.min(time_col).alias("start_time"),
            F.max(time_col).alias("end_time"),
            count("*").alias("wet_hours"),
            denoised_sum(precipitation).alias("total_inches"),
            F.max(precipitation).alias("peak_inches"),
            min_by(time_col, struct(-precipitation, time_col)).alias("peak_time"),
        )
        .drop("run")
    )
