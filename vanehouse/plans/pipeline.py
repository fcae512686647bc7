"""Orchestrate the pipeline stages: ingestion, bronze, hourly silver, daily silver and gold.

Every stage derives its pending work from the stored tables alone, so a failed or stopped run can
always be recovered by rerunning the pipeline.
"""

import logging
import time
from collections.abc import Callable, Collection
from datetime import UTC, date, datetime
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame

from vanehouse.layers.series import DAILY, HOURLY, Series
from vanehouse.plans import bronze, gold, ingestion, silver
from vanehouse.plans.warehouse import Folders, TableNames, Warehouse
from vanehouse.sources import audit_log, service
from vanehouse.sources.tables import Table

_LOGGER = logging.getLogger(__name__)

LAYER_STAGES = (silver.stage_name(HOURLY), silver.stage_name(DAILY), gold.STAGE)
REFRESH_STAGES = ("bronze", *LAYER_STAGES)

Stages = dict[str, Callable[[], object]]
StageHook = Callable[[str], None]
"""Callback invoked with each stage's name before it starts. Raise an exception to stop the run."""


class StageFailedError(RuntimeError):
    """Raised when a stage fails and its downstream stages are skipped."""

    def __init__(self, stage: str, skipped: list[str]):
        super().__init__(
            f"Stage {stage} failed; skipped: {', '.join(skipped) or 'nothing'}"
        )
        self.stage = stage
        self.skipped = skipped


class RunStopped(Exception):
    """Raised by a :data:`StageHook` to stop the run intentionally."""


class RunReport(NamedTuple):
    """The result of a daily run: the updated warehouse and the request outcomes."""

    warehouse: Warehouse
    outcomes: ingestion.Outcomes


def stop_before(stage: str) -> StageHook:
    """Return a hook that stops the run before ``stage`` starts."""

    def hook(next_stage: str) -> None:
        if next_stage == stage:
            raise RunStopped(f"Stopped before stage {stage}")

    return hook


def run(
    responses: DataFrame,
    folders: Folders,
    table_names: TableNames = TableNames(),
    run_time: datetime | None = None,
    service_url: str = service.SERVICE_URL,
    on_stage: StageHook | None = None,
) -> RunReport:
    """Run the daily pipeline end to end, from API responses to the gold tables.

    The run continues even if every ingestion attempt fails, since files from other collectors may
    still need loading.
    """
    spark = responses.sparkSession
    run_time = run_time or datetime.now(UTC)
    warehouse = Warehouse(spark, folders.warehouse, table_names)
    audit_table = Table(spark, folders.audit_log, audit_log.AUDIT_LOG_LAYOUT)
    stages = {
        "setup": warehouse.create,
        "ingestion": lambda: ingestion.ingest(
            responses, folders.landing, audit_table, service_url
        ),
        "bronze": lambda: bronze.load_folder(warehouse, folders.landing, run_time),
    }
    results = _run_stages(stages | _build_layer_stages(warehouse, run_time), on_stage)
    return RunReport(warehouse, ingestion.Outcomes.of(results["ingestion"]))


def refresh(
    warehouse: Warehouse,
    source: str | DataFrame | None = None,
    run_time: datetime | None = None,
    *,
    on_stage: StageHook | None = None,
    only: Collection[str] = REFRESH_STAGES,
    full: bool = False,
    since: date | None = None,
) -> None:
    """Load new files from ``source`` (a folder or a DataFrame of files) and update every layer.

    ``only`` selects the stages to run, for schedulers that use one task per stage. With ``full``,
    silver and gold reprocess all of bronze instead of just the new loads. ``since`` limits the
    folder scan, as in :func:`vanehouse.plans.bronze.load_folder`.
    """
    run_time = run_time or datetime.now(UTC)

    def load_bronze() -> None:
        if isinstance(source, str):
            bronze.load_folder(warehouse, source, run_time, since=since)
        elif source is not None:
            bronze.load_files(
                warehouse, source, bronze.next_load_time(warehouse, run_time)
            )

    if full:
        # Reset the watermarks up front so a regular refresh can finish an interrupted full one.
        for stage in set(LAYER_STAGES) & set(only):
            warehouse.record(stage, None)
    stages = {"bronze": load_bronze} | _build_layer_stages(warehouse, run_time)
    _run_stages(
        {name: stage for name, stage in stages.items() if name in only}, on_stage
    )


def backfill(warehouse: Warehouse, first: date, last: date) -> None:
    """Rebuild a date range in hourly silver from bronze and propagate the changes to gold."""
    with warehouse.revising(gold.STAGE):
        gold.revise(
            warehouse, silver.backfill(warehouse, warehouse.documents(), first, last)
        )


def _build_layer_stages(warehouse: Warehouse, run_time: datetime) -> Stages:
    # Evaluated lazily after the bronze stage, and cached so both silver tables share one lookup.
    get_loaded_through = cache(warehouse.loaded_through)

    def update_silver(series: Series) -> None:
        silver.merge_pending(
            warehouse, series, warehouse.documents(), run_time, get_loaded_through()
        )

    return {
        silver.stage_name(HOURLY): lambda: update_silver(HOURLY),
        silver.stage_name(DAILY): lambda: update_silver(DAILY),
        gold.STAGE: lambda: gold.refresh_incrementally(warehouse, run_time),
    }


def _run_stages(stages: Stages, on_stage: StageHook | None) -> dict[str, object]:
    stage_names, results = list(stages), {}
    for index, name in enumerate(stage_names):
        if on_stage:
            on_stage(name)
        _LOGGER.info("Starting stage %s", name)
        start_time = time.monotonic()
        try:
            results[name] = stages[name]()
        except Exception as exc:
            raise StageFailedError(name, skipped=stage_names[index + 1 :]) from exc
        _LOGGER.info("Finished stage %s in %.1f s", name, time.monotonic() - start_time)
    return results
