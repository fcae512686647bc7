"""Score day-ahead forecasts from a stream of documents and a stream of readings.

A stream-stream join can't retract a match when a higher-ranked report or reading arrives. Instead,
a state table holds the top-ranked of each per hour, and the days affected by a batch are rescored.

A full-day forecast is stored as a single row in that table: its midnight report, with all hourly
temperatures in ``whole_day``. Scoring indexes into that array by the hour of each reading.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    greatest,
    isnotnull,
    lit,
    rank,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from vanehouse.functions.weather import is_valid_temperature
from vanehouse.layers import spans
from vanehouse.layers.observations import (
    build_reading_rank_struct,
    filter_valid_readings,
)
from vanehouse.layers.series import DAY_KEYS, HOURLY
from vanehouse.schemas import DATE, DOUBLE, INT, LONG, STRING, TIMESTAMP, record
from vanehouse.sources.tables import TableLayout, Table, partition_by_week
from vanehouse.streaming.runner import StreamRunner

# Both structs start with their ranking fields, so the greater struct takes precedence.
BEST_PER_HOUR_LAYOUT = TableLayout(
    record(
        location=STRING,
        observation_timestamp=TIMESTAMP,
        forecast=record(
            ingestion_timestamp=STRING,
            load_timestamp=TIMESTAMP,
            source_file=STRING,
            position=INT,
            temperature_fahrenheit=DOUBLE,
        ),
        reading=record(
            earliness=LONG,
            received_at=TIMESTAMP,
            reading_id=LONG,
            temperature_2m=DOUBLE,
        ),
        whole_day=ArrayType(DOUBLE),
    ),
    keys=(*HOURLY.keys, "whole_day"),
    partitioning=partition_by_week("observation_week", HOURLY.time_column),
)
DAILY_SCORES_LAYOUT = TableLayout(
    record(location=STRING, observation_date=DATE, hours=LONG, bias=DOUBLE, mae=DOUBLE),
    keys=tuple(DAY_KEYS),
    partitioning=partition_by_week("observation_week", "observation_date"),
)


def score_forecasts(
    documents: DataFrame,
    readings: DataFrame,
    best: Table,
    scores: Table,
    runner: StreamRunner,
    lead_days: int = 1,
) -> StreamingQuery:
    """Maintain daily bias and mean absolute error per location in ``scores`` for one lead time."""
    forecast = struct(*HOURLY.precedence, "temperature_fahrenheit")
    lead_spans = spans.cut(documents).filter(col("lead_days") == lead_days)
    whole_day = when(col("length") > 1, col("temperature_fahrenheit"))
    first_hour_reports = spans.reports(
        lead_spans.withColumns({"whole_day": whole_day, "length": lit(1)})
    )
    forecasts = first_hour_reports.select(
        *HOURLY.keys, forecast.alias("forecast"), "whole_day"
    )
    observations = filter_valid_readings(readings).select(
        *HOURLY.keys, build_reading_rank_struct("temperature_2m").alias("reading")
    )

    def write_batch(batch_df: DataFrame) -> None:
        updates = _select_best_per_hour(batch_df)
        if best.partitions():
            merge = best.merge(updates)
            affected_weeks = merge.stage()
            merge.combine(
                lambda existing, incoming: _deduplicate_by_rank(
                    existing.union(incoming)
                )
            )
        else:
            best.overwrite(_deduplicate_by_rank(updates))
            affected_weeks = best.partitions()
        scores.replace(
            _compute_daily_scores(
                _match_observations_to_forecasts(best.read(affected_weeks))
            ),
            affected_weeks,
        )

    return runner.start(
        forecasts.unionByName(observations, allowMissingColumns=True), write_batch
    )


def _select_best_per_hour(df: DataFrame) -> DataFrame:
    """Select each hour's top-ranked report and reading, plus one row per distinct ``whole_day``."""
    return df.groupBy(*HOURLY.keys, "whole_day").agg(
        F.max("forecast").alias("forecast"), F.max("reading").alias("reading")
    )


def _deduplicate_by_rank(df: DataFrame) -> DataFrame:
    """Deduplicate to one hourly row per hour and one full-day row per day for each location.

    Full-day forecasts of equal rank are merged by taking the maximum temperature for each hour.
    """
    day_precedence = when(
        col("is_day"), col("forecast").dropFields("temperature_fahrenheit")
    )
    rank_window = Window.partitionBy(*HOURLY.keys, "is_day").orderBy(
        day_precedence.desc()
    )
    hourly_maxima = array(
        *(F.max(get("whole_day", hour)) for hour in range(spans.HOURS_PER_DAY))
    )
    # The grouping keys match the window's partition keys, so both share one shuffle and one sort.
    return (
        df.withColumn("is_day", isnotnull("whole_day"))
        .withColumn("place", rank().over(rank_window))
        .filter("place = 1")
        .groupBy(*HOURLY.keys, "is_day")
        .agg(
            F.max("forecast").alias("forecast"),
            F.max("reading").alias("reading"),
            when(col("is_day"), hourly_maxima).alias("whole_day"),
        )
    )


def _match_observations_to_forecasts(best: DataFrame) -> DataFrame:
    """Match each ``observed`` temperature to its hour's top-ranked hourly or full-day forecast."""
    day_struct = when(isnotnull("whole_day"), struct("forecast", "whole_day"))
    hour = F.hour(HOURLY.time_column)
    forecast_from_day = (
        col("day.forecast")
        .withField("position", col("day.forecast.position") + hour)
        .withField("temperature_fahrenheit", get("day.whole_day", hour))
    )
    return (
        best.withColumn("observation_date", to_date(HOURLY.time_column))
        .withColumn("observed", col("reading.temperature_2m"))
        .withColumn("day", F.max(day_struct).over(Window.partitionBy(*DAY_KEYS)))
        .filter("observed IS NOT NULL")
        .select(
            *DAY_KEYS,
            "observed",
            greatest("forecast", forecast_from_day).alias("forecast")
        )
    )


def _compute_daily_scores(matched_df: DataFrame) -> DataFrame:
    forecast = col("forecast.temperature_fahrenheit")
    error = forecast - col("observed")
    return (
        matched_df.filter(is_valid_temperature(forecast) & error.isNotNull())
        .groupBy(*DAY_KEYS)
        .agg(
            count("*").alias("hours"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
        )
    )
