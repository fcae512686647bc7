"""Replay a data directory's input tables through each streaming job, with a restart halfway."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vanehouse.data_folder import open_folder
from vanehouse.layers.series import DAILY, HOURLY, Series
from vanehouse.plans import bronze
from vanehouse.plans.warehouse import create_scratch_warehouse
from vanehouse.schemas import (
    GOLD_DAILY_SCHEMA,
    SILVER_DAILY_SCHEMA,
    SILVER_HOURLY_SCHEMA,
)
from vanehouse.sources.tables import create_work_table
from vanehouse.streaming import collectors, layers, readings, scores
from vanehouse.streaming.replay import ReplayInput, replay, replay_landing


def stream_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landing file once into an existing bronze table and return a table summary.

    The result matches the batch load except for the load timestamps.
    """
    data = open_folder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data.bronze)
    previous_load_time = bronze.get_latest_load_time(warehouse)
    job = partial(layers.landing_to_bronze, warehouse=warehouse)
    replay_landing(job, data.landing_files)
    return bronze.summarise_documents(warehouse, new_after=previous_load_time)


def stream_silver_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the hourly silver table from a stream of bronze documents.

    The result matches the batch job regardless of arrival order.
    """
    return _stream_silver(spark, data_dir, HOURLY).select(*SILVER_HOURLY_SCHEMA.names)


def stream_silver_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily silver table from a stream of bronze documents.

    Precedence is based on a document's stored load timestamp, not its processing time.
    """
    return _stream_silver(spark, data_dir, DAILY).select(*SILVER_DAILY_SCHEMA.names)


def _stream_silver(spark: SparkSession, data_dir: str, series: Series) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    job = partial(layers.bronze_to_silver, warehouse=warehouse, series=[series])
    replay(job, ReplayInput(open_folder(spark, data_dir).bronze, "load_timestamp"))
    return warehouse.silver(series).read()


def stream_landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landing files through all layers and return the daily gold table.

    A late-arriving day also corrects the numbering and deltas of subsequent days.
    """
    warehouse = create_scratch_warehouse(spark)
    job = partial(layers.landing_to_gold, warehouse=warehouse)
    replay_landing(job, open_folder(spark, data_dir).landing_files)
    return warehouse.gold_daily.read().select(*GOLD_DAILY_SCHEMA.names)


def stream_ingestion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit log and flag collectors on days when most fetches fail.

    Returns one row per collector and day. Malformed and duplicate lines are dropped.
    """
    status = create_work_table(spark, collectors.COLLECTOR_STATUS_LAYOUT)
    seen = create_work_table(spark, collectors.SEEN_ENTRIES_LAYOUT)
    job = partial(collectors.watch_failures, seen=seen, status=status)
    replay(job, ReplayInput(open_folder(spark, data_dir).audit_lines, "line_no"))
    return status.rows()


def stream_reading_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of readings into 24-hour sliding windows per location.

    Windows slide every six hours. Readings are deduplicated and late data is always included.
    """
    windows = create_work_table(spark, readings.WINDOWS_LAYOUT)
    seen = create_work_table(spark, readings.SEEN_READINGS_LAYOUT)
    job = partial(readings.summarise_windows, seen=seen, windows=windows)
    replay(job, ReplayInput(open_folder(spark, data_dir).readings, "received_at"))
    return windows.rows()


def stream_heat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a stream of readings into heat episodes, so that each episode raises one alert.

    An episode is a run of readings of at least 95 degrees Fahrenheit, at most six hours apart.
    """
    hot_readings = create_work_table(spark, readings.HOT_READINGS_LAYOUT)
    episodes = create_work_table(spark, readings.HEAT_EPISODES_LAYOUT)
    job = partial(readings.watch_heat, hot_readings=hot_readings, episodes=episodes)
    replay(job, ReplayInput(open_folder(spark, data_dir).readings, "received_at"))
    return episodes.rows()


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score day-ahead temperature forecasts from the document and reading streams.

    Returns one row per location and day, updated when a better report or reading arrives.
    """
    data = open_folder(spark, data_dir)
    best_per_hour = create_work_table(spark, scores.BEST_PER_HOUR_LAYOUT)
    daily_scores = create_work_table(spark, scores.DAILY_SCORES_LAYOUT)
    job = partial(scores.score_forecasts, best=best_per_hour, scores=daily_scores)
    replay(
        job,
        ReplayInput(data.bronze, "load_timestamp"),
        ReplayInput(data.readings, "received_at"),
    )
    return daily_scores.rows()
