"""Per-location climate statistics over weeks and months, computed from the gold daily table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    lit,
    sort_array,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from vanehouse.functions.decimals import denoised, denoised_sum
from vanehouse.layers.series import DAY_KEYS

_DAYS_PER_CHUNK = 64
# The outdoor temperature at which a building needs neither heating nor cooling.
DEGREE_DAY_BASE = 65
# Maps each record kind to its measure column and direction (1 for highest, -1 for lowest).
RECORD_MEASURES = {
    "warmest": ("max_temperature", 1),
    "coldest": ("min_temperature", -1),
    "wettest": ("total_precipitation", 1),
}


def score_anomalies(
    gold_daily: DataFrame, baseline_days: int = 14, min_days: int = 7
) -> DataFrame:
    """Compute each day's temperature z-score against a window of the preceding calendar days."""
    baseline_window = (
        Window.partitionBy("location")
        .orderBy(unix_date("observation_date"))
        .rangeBetween(-baseline_days, -1)
    )
    avg_temperature = col("avg_temperature")
    day_count = count("*").over(baseline_window)
    mean = when(day_count >= min_days, avg(avg_temperature).over(baseline_window))
    stddev = when(
        day_count >= min_days, stddev_samp(avg_temperature).over(baseline_window)
    )
    return gold_daily.select(
        *DAY_KEYS,
        avg_temperature,
        day_count.alias("baseline_days"),
        mean.alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
    ).withColumn(
        "z_score", try_divide(avg_temperature - col("baseline_mean"), "baseline_stddev")
    )


def compute_degree_days(
    gold_daily: DataFrame, base: int = DEGREE_DAY_BASE
) -> DataFrame:
    """Compute monthly precipitation, plus monthly and cumulative heating and cooling degree days."""
    excess = col("avg_temperature") - base
    monthly_df = gold_daily.groupBy(
        "location", trunc("observation_date", "month").alias("month_start")
    ).agg(
        count("*").alias("days"),
        denoised_sum(greatest(-excess, lit(0))).alias("heating_degree_days"),
        denoised_sum(greatest(excess, lit(0))).alias("cooling_degree_days"),
        denoised_sum(col("total_precipitation")).alias("precipitation"),
    )
    cumulative_window = Window.partitionBy("location").orderBy("month_start")
    return monthly_df.withColumns(
        {
            "heating_to_date": denoised(
                F.sum("heating_degree_days").over(cumulative_window)
            ),
            "cooling_to_date": denoised(
                F.sum("cooling_degree_days").over(cumulative_window)
            ),
        }
    )


def find_record_days(gold_daily: DataFrame, min_history: int = 14) -> DataFrame:
    """Find days that broke a heat, cold or rain record, given at least ``min_history`` prior days."""
    history_window = (
        Window.partitionBy("location")
        .orderBy("observation_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_record_candidate(kind: str) -> Column:
        measure, direction = RECORD_MEASURES[kind]
        value = col(measure)
        previous = F.max(col(measure) * direction).over(history_window) * direction
        return struct(
            lit(kind).alias("kind"),
            value.alias("value"),
            previous.alias("previous_record"),
            ((value - previous) * direction > 0).alias("is_record"),
        )

    return (
        gold_daily.select(
            *DAY_KEYS,
            count("*").over(history_window).alias("earlier_days"),
            array(*map(build_record_candidate, RECORD_MEASURES)).alias("attempts"),
        )
        .filter(col("earlier_days") >= min_history)
        .select(*DAY_KEYS, inline("attempts"), "earlier_days")
        .filter("is_record")
        .drop("is_record")
    )


def smooth_temperatures(
    gold_daily: DataFrame, level_weight: float = 0.5, trend_weight: float = 0.2
) -> DataFrame:
    """Estimate each location's temperature level and trend using Holt's exponential smoothing.

    Each day depends on the previous day's result, which window functions cannot express, so each
    location's days are collected into an array (bounded by the date range) and folded. Appending
    to an array copies it, so the results are accumulated in small chunks.
    """

    def build_state(
        day: Column, expected: Column, level: Column, trend: Column
    ) -> Column:
        fields = {"expected_temperature": expected, "level": level, "trend": trend}
        fields = {
            name: day[name] for name in ("observation_date", "avg_temperature")
        } | fields
        return struct(*(value.alias(name) for name, value in fields.items()))

    def init_state(day: Column) -> Column:
        return build_state(
            day, lit(None).cast("double"), day["avg_temperature"], lit(0.0)
        )

    def update_state(previous: Column, day: Column) -> Column:
        expected = previous["level"] + previous["trend"]
        level = level_weight * day["avg_temperature"] + (1 - level_weight) * expected
        trend = (
            trend_weight * (level - previous["level"])
            + (1 - trend_weight) * previous["trend"]
        )
        return build_state(day, expected, level, trend)

    def append_state(states: Column, day: Column) -> Column:
        return concat(states, array(update_state(element_at(states, -1), day)))

    days, start = col("days"), col("start")
    sorted_days = sort_array(
        collect_list(struct("observation_date", "avg_temperature"))
    )
    first_state = aggregate(F.slice(days, 2, start), init_state(days[0]), update_state)
    chunk_states = aggregate(
        F.slice(days, start + 2, _DAYS_PER_CHUNK - 1), array(first_state), append_state
    )
    return (
        gold_daily.groupBy("location")
        .agg(sorted_days.alias("days"))
        .withColumn(
            "start", explode(expr(f"sequence(0, size(days) - 1, {_DAYS_PER_CHUNK})"))
        )
        .select("location", inline(chunk_states))
    )
