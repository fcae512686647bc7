"""Anomaly detection for documents that pass range checks but are physically implausible.

Real measurements vary gradually by hour, a document's daily values match its hourly values, and
forecasts for the same day are similar. A few statistics of these properties reveal a faulty feed,
with baselines estimated from the documents themselves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    isnull,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
)

from vanehouse.functions.weather import is_valid_percent, is_valid_temperature
from vanehouse.layers import spans
from vanehouse.layers.series import DAY_KEYS
from vanehouse.operators.joins import prepare_lookup
from vanehouse.session import materialize

# Maps each statistic to the fault it indicates and its minimum spread. The minimum prevents small
# deviations from being flagged when the history has very low variance.
STATISTICS = {
    "flat_hours": ("stuck", 1.0),
    "largest_step": ("spiked", 0.5),
    "mean_step": ("erratic", 0.2),
    "flat_humidity_hours": ("stuck_humidity", 5.0),
    "mean_humidity_step": ("erratic_humidity", 2.0),
    "flat_rain_hours": ("stuck_rain", 3.0),
    "flat_probability_hours": ("stuck_probability", 10.0),
    "wettest_hour": ("deluge", 0.5),
    "current_gap": ("current_disagrees", 3.0),
    "daily_gap": ("daily_disagrees", 2.0),
    "daily_rain_gap": ("daily_rain_disagrees", 0.5),
    "level_gap": ("shifted", 1.5),
}
INSUFFICIENT_DATA = "too_few_values"
# Z-score of the 95th percentile of a normal distribution.
_P95_Z_SCORE = 1.645
# In small samples p95 may itself be an outlier, so the upper quartile also caps the spread.
_QUARTILES_PER_DEVIATION = 5


def compute_document_statistics(bronze: DataFrame) -> DataFrame:
    """Return one row of :data:`STATISTICS` per document, with null where one can't be computed."""
    return _compute_hourly_statistics(bronze).join(
        _compute_daily_statistics(bronze), "source_file", "left"
    )


def flag_anomalies(statistics: DataFrame, threshold: float = 6) -> DataFrame:
    """Add ``score`` (the highest robust z-score), ``is_unusual`` and ``reason`` columns.

    Baselines are estimated from percentiles, which are robust to outliers.
    """
    statistics = materialize(statistics)
    percentiles = (percentile_approx(name, [0.5, 0.75, 0.95]) for name in STATISTICS)
    baselines = statistics.agg(*percentiles).first()

    def score_statistic(name: str, baseline: list[float] | None) -> Column:
        (fault, min_spread), (median, p75, p95) = STATISTICS[name], baseline or (
            0,
            0,
            0,
        )
        spreads = (p95 - median) / _P95_Z_SCORE, (
            p75 - median
        ) * _QUARTILES_PER_DEVIATION
        score = (col(name) - median) / max(min(spreads), min_spread)
        return struct(score.alias("score"), lit(fault).alias("fault"))

    top_fault = greatest(*map(score_statistic, STATISTICS, baselines))
    is_unusual = (col("score") > threshold).eqNullSafe(True)
    reason = when(is_unusual, col("fault")).when(isnull("score"), INSUFFICIENT_DATA)
    return statistics.select("*", inline(array(top_fault))).select(
        *statistics.columns,
        "score",
        is_unusual.alias("is_unusual"),
        reason.alias("reason"),
    )


def _valid_temperature(value: Column | str) -> Column:
    value = col(value) if isinstance(value, str) else value
    return when(is_valid_temperature(value), value)


def _compute_hourly_statistics(bronze: DataFrame) -> DataFrame:
    """Explode and aggregate each document's hourly arrays within one task, ignoring timestamps."""

    def get_adjacent_values(array_col: str) -> list[Column]:
        return [get(array_col, col("pos") + offset) for offset in (-1, 0, 1)]

    def count_flat_hours(
        values: list[Column], exclude: Column | bool = False
    ) -> Column:
        previous, value, following = values
        return F.sum(
            ((previous == value) & (value == following) & ~lit(exclude)).cast("int")
        )

    temperatures = [*map(_valid_temperature, get_adjacent_values("temperature_2m"))]
    humidities = [
        when(is_valid_percent(x), x)
        for x in get_adjacent_values("relative_humidity_2m")
    ]
    rain = get_adjacent_values("precipitation")
    probabilities = get_adjacent_values("precipitation_probability")
    step = F.abs(temperatures[1] - temperatures[0])
    current = col("current")
    array_cols = (
        "temperature_2m",
        "relative_humidity_2m",
        "precipitation",
        "precipitation_probability",
    )
    max_length = greatest(*map(array_size, array_cols), lit(1))
    return (
        bronze.withColumn(
            "current", _valid_temperature("raw_data.current.temperature_2m")
        )
        .select("source_file", "metadata.location", "current", "raw_data.hourly.*")
        .withColumn("pos", explode(sequence(lit(0), max_length - 1)))
        .groupBy("source_file", "location")
        .agg(
            count_flat_hours(temperatures).alias("flat_hours"),
            F.max(step).alias("largest_step"),
            avg(step).alias("mean_step"),
            # 100% humidity and zero precipitation can legitimately stay constant for hours.
            count_flat_hours(humidities, humidities[1] == 100).alias(
                "flat_humidity_hours"
            ),
            avg(F.abs(humidities[1] - humidities[0])).alias("mean_humidity_step"),
            count_flat_hours(rain, rain[1] <= 0).alias("flat_rain_hours"),
            count_flat_hours(probabilities, probabilities[1] <= 0).alias(
                "flat_probability_hours"
            ),
            F.max(rain[1]).alias("wettest_hour"),
            F.min(F.abs(temperatures[1] - current)).alias("current_gap"),
        )
    )


def _compute_daily_statistics(bronze: DataFrame) -> DataFrame:
    """Compare each document's per-day aggregates with its own daily values and other documents."""
    temperature = _valid_temperature("temperature_fahrenheit")
    rain = col("precipitation_inches")
    is_complete_day = count(temperature) == spans.HOURS_PER_DAY
    daily_aggregates = materialize(
        spans.reports(spans.cut(bronze))
        .groupBy("source_file", *DAY_KEYS)
        .agg(
            when(is_complete_day, avg(temperature)).alias("level"),
            when(is_complete_day, F.min(temperature)).alias("low"),
            when(is_complete_day, F.max(temperature)).alias("high"),
            when(count_if(rain >= 0) == spans.HOURS_PER_DAY, F.sum(rain)).alias("rain"),
        )
    )
    # At least three forecasts are needed to tell which one is the outlier.
    median = when(count("level") > 2, percentile_approx("level", 0.5))
    consensus = daily_aggregates.groupBy(*DAY_KEYS).agg(median.alias("usual_level"))
    high, low = (
        _valid_temperature(f"{prefix}_temperature_fahrenheit")
        for prefix in ("max", "min")
    )
    temperature_gap = greatest(
        F.abs(high - col("high")), F.abs(low - col("low")), low - high
    )
    reported_rain = col("total_precipitation_inches")
    rain_gap = when(reported_rain >= 0, F.abs(reported_rain - col("rain")))
    return (
        daily_aggregates.join(prepare_lookup(consensus), DAY_KEYS)
        .join(spans.daily_reports(bronze), ["source_file", *DAY_KEYS], "full")
        .groupBy("source_file")
        .agg(
            F.max(temperature_gap).alias("daily_gap"),
            F.max(rain_gap).alias("daily_rain_gap"),
            avg(F.abs(col("level") - col("usual_level"))).alias("level_gap"),
        )
    )
