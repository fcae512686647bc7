"""Streaming jobs over polled readings, which may be late or duplicated.

The queries are stateless. Processed readings are stored in tables partitioned by event time, so a
micro-batch reads and rewrites only nearby partitions and late data is never dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_trunc,
    explode,
    lit,
    timestamp_micros,
    trunc,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from vanehouse.functions.times import hours_interval
from vanehouse.functions.weather import is_hot
from vanehouse.layers.observations import filter_valid_readings
from vanehouse.operators.joins import prepare_lookup
from vanehouse.operators.ordering import with_run_number
from vanehouse.schemas import DOUBLE, LONG, STRING, TIMESTAMP, record
from vanehouse.session import materialize
from vanehouse.sources.tables import (
    TableLayout,
    Table,
    partition_by_day,
    partition_by_week,
)
from vanehouse.streaming.runner import StreamRunner

SEEN_READINGS_LAYOUT = TableLayout(
    record(
        reading_id=LONG,
        location=STRING,
        observed_at=TIMESTAMP,
        temperature_2m=DOUBLE,
        wind_speed_10m=DOUBLE,
    ),
    keys=("reading_id",),
    partitioning=partition_by_day("observed_date", "observed_at"),
)
WINDOWS_LAYOUT = TableLayout(
    record(
        location=STRING,
        window_start=TIMESTAMP,
        readings=LONG,
        avg_temperature=DOUBLE,
        min_temperature=DOUBLE,
        max_temperature=DOUBLE,
        max_wind_speed=DOUBLE,
    ),
    keys=("location", "window_start"),
    partitioning=partition_by_week("window_week", "window_start"),
)
HOT_READINGS_LAYOUT = TableLayout(
    record(
        reading_id=LONG, location=STRING, observed_at=TIMESTAMP, temperature_2m=DOUBLE
    ),
    keys=("reading_id",),
    partitioning=partition_by_week("observed_week", "observed_at"),
)
HEAT_EPISODES_LAYOUT = TableLayout(
    record(
        location=STRING,
        start_time=TIMESTAMP,
        end_time=TIMESTAMP,
        readings=LONG,
        peak_temperature=DOUBLE,
    ),
    keys=("location", "start_time"),
    partitioning=partition_by_week("start_week", "start_time"),
)

MAX_GAP_HOURS = 6


def summarise_windows(
    readings: DataFrame, seen: Table, windows: Table, runner: StreamRunner
) -> StreamingQuery:
    """Maintain 24-hour aggregates per location in ``windows``, sliding every six hours."""
    keys = list(WINDOWS_LAYOUT.keys)

    def assign_windows(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "window_start", window("observed_at", "24 hours", "6 hours").start
        )

    def process_batch(batch_df: DataFrame) -> None:
        batch_merge = seen.merge(batch_df.distinct())
        batch_merge.stage()
        batch_merge.insert_new()
        shifted = array(
            *(col("observed_at") + hours_interval(hours) for hours in (-24, 0, 24))
        )
        dates = seen.partitions_of(
            batch_merge.source.select(explode(shifted).alias("observed_at"))
        )
        summaries = (
            assign_windows(seen.read(dates))
            .join(
                prepare_lookup(
                    assign_windows(batch_merge.source).select(*keys).distinct()
                ),
                keys,
                "left_semi",
            )
            .groupBy(*keys)
            .agg(
                count("*").alias("readings"),
                avg("temperature_2m").alias("avg_temperature"),
                F.min("temperature_2m").alias("min_temperature"),
                F.max("temperature_2m").alias("max_temperature"),
                F.max("wind_speed_10m").alias("max_wind_speed"),
            )
        )
        windows.merge(summaries).upsert()

    return runner.start(
        filter_valid_readings(readings).select(*SEEN_READINGS_LAYOUT.schema.names),
        process_batch,
    )


def watch_heat(
    readings: DataFrame, hot_readings: Table, episodes: Table, runner: StreamRunner
) -> StreamingQuery:
    """Maintain one row per heat episode in ``episodes``, storing the readings in ``hot_readings``.

    A late reading can move an episode's start or merge two episodes, so each micro-batch recomputes
    the episodes for its locations, from the first to the last one that could be affected.
    """

    def process_batch(batch_df: DataFrame) -> None:
        batch_merge = hot_readings.merge(batch_df.distinct())
        if not batch_merge.stage():
            return
        batch_merge.insert_new()
        affected_episodes, ranges = _find_affected_episodes(
            batch_merge.source, episodes.rows()
        )
        week_bounds = (
            trunc(ts, "week").cast("string") for ts in (F.min("since"), F.max("until"))
        )
        first, last = ranges.agg(*week_bounds).first()
        affected_readings = (
            hot_readings.read(
                {week for week in hot_readings.partitions() if first <= week <= last}
            )
            .join(ranges, "location")
            .filter("observed_at BETWEEN since AND until")
        )
        episodes.amend(affected_episodes, build_heat_episodes(affected_readings))

    hot_stream = filter_valid_readings(readings).filter(is_hot(col("temperature_2m")))
    return runner.start(
        hot_stream.select(*HOT_READINGS_LAYOUT.schema.names), process_batch
    )


def _find_affected_episodes(
    batch_df: DataFrame, episodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the episodes a batch may affect and the time range to recompute per location."""
    range_aggs = F.min("since").alias("since"), F.max("until").alias("until")
    batch_times = batch_df.selectExpr(
        "location", "observed_at AS since", "observed_at AS until"
    )

    def is_within_gap(since: Column, until: Column) -> Column:
        gap = hours_interval(MAX_GAP_HOURS)
        return (col("end_time") >= since - gap) & (col("start_time") <= until + gap)

    # Push the batch's overall time range down to the scan so that it skips unrelated files.
    batch_bounds = batch_times.agg(*map(unix_micros, range_aggs)).first()
    affected_episodes = materialize(
        episodes.filter(
            is_within_gap(*(timestamp_micros(lit(bound)) for bound in batch_bounds))
        )
        .join(
            prepare_lookup(batch_times.groupBy("location").agg(*range_aggs)), "location"
        )
        .filter(is_within_gap(col("since"), col("until")))
    )
    intervals = batch_times.union(
        affected_episodes.select("location", "start_time", "end_time")
    )
    return affected_episodes, prepare_lookup(
        intervals.groupBy("location").agg(*range_aggs)
    )


def build_heat_episodes(hot_readings: DataFrame) -> DataFrame:
    """Sessionize deduplicated hot readings into episodes with gaps of at most six hours.

    Readings in the same clock hour always share an episode, so they are pre-aggregated by hour to
    avoid skew from frequently polled locations.
    """
    hourly = hot_readings.groupBy("location", date_trunc("hour", "observed_at")).agg(
        F.min("observed_at").alias("start_time"),
        F.max("observed_at").alias("end_time"),
        count("*").alias("readings"),
        F.max("temperature_2m").alias("peak_temperature"),
    )
    return (
        with_run_number(
            hourly,
            ["location"],
            "start_time",
            hours_interval(MAX_GAP_HOURS),
            end="end_time",
        )
        .groupBy("location", "run")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("readings").alias("readings"),
            F.max("peak_temperature").alias("peak_temperature"),
        )
        .drop("run")
    )
