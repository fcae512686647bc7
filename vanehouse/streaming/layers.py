"""Streaming jobs that incrementally update the bronze, silver and gold layers.

Landing files come from :func:`vanehouse.sources.landing.stream_folder` or as a stream of rows with
file content. Both are checked against the existing tables, so replays are idempotent.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from vanehouse.layers.bronze import get_min_load_timestamp, get_max_load_timestamp
from vanehouse.layers.series import DAILY, HOURLY, Series
from vanehouse.plans import bronze, gold, pipeline, silver
from vanehouse.plans.warehouse import Warehouse
from vanehouse.session import materialize
from vanehouse.streaming.runner import StreamRunner


def landing_to_bronze(
    landed: DataFrame, warehouse: Warehouse, runner: StreamRunner
) -> StreamingQuery:
    """Ingest each new file into bronze once, with its micro-batch's load timestamp."""

    def process_batch(batch_df: DataFrame) -> None:
        new_files = _find_new_files(warehouse, batch_df)
        load_time = bronze.next_load_time(warehouse)
        warehouse.bronze.append(
            bronze.parse_and_quarantine(warehouse, new_files, load_time)
        )

    return runner.start(landed, process_batch)


def bronze_to_silver(
    documents: DataFrame,
    warehouse: Warehouse,
    runner: StreamRunner,
    series: Sequence[Series] = (HOURLY, DAILY),
) -> StreamingQuery:
    """Merge incoming bronze documents into the silver tables of the given series."""

    def process_batch(batch_df: DataFrame) -> None:
        for target_series in series:
            silver.SilverUpdate(warehouse, target_series, batch_df).apply()

    return runner.start(documents, process_batch)


def landing_to_gold(
    landed: DataFrame, warehouse: Warehouse, runner: StreamRunner
) -> StreamingQuery:
    """Incrementally update all layers from each micro-batch of landing files.

    Each file's arrival time is used as its load timestamp, so results don't depend on batching.
    """

    @cache
    def process_pending_loads_once() -> None:
        pipeline.refresh(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        process_pending_loads_once()
        new_files = _find_new_files(warehouse, batch_df)
        documents = bronze.parse_and_quarantine(
            warehouse, new_files, col("modified_at")
        )
        # Full documents are slow to re-read, and three steps need only these two columns.
        loads = materialize(documents.select("metadata.location", "load_timestamp"))
        if (min_load_time := get_min_load_timestamp(loads)) is None:
            return
        with _track_load_progress(
            warehouse, min_load_time, get_max_load_timestamp(loads)
        ):
            warehouse.bronze.append(documents, is_clustered=True)
            hourly_update = silver.SilverUpdate(warehouse, HOURLY, documents)
            hourly_update.apply()
            silver.SilverUpdate(warehouse, DAILY, documents).apply()
            gold.amend(warehouse, hourly_update.partitions, loads.select("location"))

    return runner.start(landed, process_batch)


def _find_new_files(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    if "content" in batch_df.columns:
        return bronze.filter_new_files(warehouse, batch_df)
    return bronze.read_new_files(warehouse, *batch_df.first())


@contextmanager
def _track_load_progress(
    warehouse: Warehouse, first: datetime, last: datetime
) -> Iterator[None]:
    """Rewind stage high-water marks to before ``first``; on success, advance to at least ``last``.

    After a failure, the next refresh or stream then treats those loads as pending, however old.
    """
    rewind_time = first - timedelta(microseconds=1)
    progress = {
        stage: warehouse.progress(stage) or rewind_time
        for stage in pipeline.LAYER_STAGES
    }
    for stage, high_water_mark in progress.items():
        warehouse.record(stage, min(high_water_mark, rewind_time))
    yield
    for stage, high_water_mark in progress.items():
        warehouse.record(stage, max(high_water_mark, last))
