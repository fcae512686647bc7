"""Silver jobs that keep the hourly and daily tables in sync with bronze."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    isnull,
    lit,
    sequence,
    size,
    struct,
)

from vanehouse.functions.times import timestamp_literal
from vanehouse.layers import spans
from vanehouse.layers.bronze import (
    filter_by_series_dates,
    get_max_load_timestamp,
    filter_by_load_time,
)
from vanehouse.layers.series import HOURLY, Series
from vanehouse.layers.silver import (
    get_latest_reports,
    get_best_and_rejected_spans,
    unpack_best_spans,
)
from vanehouse.operators.merge import compute_task_count
from vanehouse.operators.reach import BatchFootprint
from vanehouse.plans.warehouse import GOLD_STAGE, Warehouse
from vanehouse.session import materialize_with

_LOGGER = logging.getLogger(__name__)

PROCESSING_TIMESTAMP_COLUMN = "silver_processing_timestamp"


def stage_name(series: Series) -> str:
    """Return the stage name used to run a silver table's job and store its watermark."""
    return f"silver_{series.name}"


def with_processing_timestamp(
    df: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Add the run time as the silver processing timestamp column."""
    return df.withColumn(PROCESSING_TIMESTAMP_COLUMN, timestamp_literal(run_time))


class SilverUpdate:
    """A merge of bronze documents into one silver table. They are read once, on construction.

    Duplicate and out-of-order documents are safe: a stored row is only replaced by a report with
    higher precedence. With ``restate``, a report also overwrites its own stored row, so that rule
    changes take effect. ``partitions`` holds the affected partitions, and ``reach`` narrows the
    candidate rows within them, except for a restatement, which affects nearly every row.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        series: Series,
        documents: DataFrame,
        run_time: datetime | None = None,
        restate: bool = False,
    ):
        self._warehouse = warehouse
        self._series = series
        self._precedence = (
            (*series.precedence, PROCESSING_TIMESTAMP_COLUMN)
            if restate
            else series.precedence
        )
        table = warehouse.silver(series)
        rejects_table = warehouse.rejects
        spans_df, stats = materialize_with(
            get_best_and_rejected_spans(documents, series).withColumn(
                series.time_column, col("start")
            ),
            struct(
                table.layout.partitioning.values().alias("partitions"),
                rejects_table.layout.partitioning.values(isnull("start")).alias(
                    "reject_partitions"
                ),
                F.sum("length").alias("reports"),
                size(collect_set("observation_date")).alias("dates"),
            ),
        )
        self.partitions = set(stats.partitions)
        best_spans = spans.filter_usable(spans_df)
        # A span never crosses a date boundary, so its start can represent all of its reports.
        self.reach = (
            None if restate else BatchFootprint(best_spans, *series.keys, stats.dates)
        )
        # Range-partition by date for the write before the spans are exploded into reports.
        num_tasks = compute_task_count(stats.reports or 0)
        spans_by_date = best_spans.repartitionByRange(
            num_tasks, "observation_date", "location"
        )
        updates_df = with_processing_timestamp(
            unpack_best_spans(spans_by_date, series), run_time
        )
        self._rows = table.merge(updates_df, self.partitions, stats.reports, self.reach)
        self._rejects = rejects_table.merge(
            spans.get_rejected_rows(spans_df, series), set(stats.reject_partitions)
        )

    def actions(self) -> DataFrame:
        """Return the planned merge action for each key: ``inserted``, ``updated`` or ``stale``."""
        return self._rows.actions(self._precedence)

    def apply(self) -> None:
        """Write invalid records to the rejects table and merge the valid ones into silver."""
        _LOGGER.info(
            "Merging into %d %s partitions", len(self.partitions), self._series.name
        )
        self._rejects.insert_new()
        self._rows.keep_newest(self._precedence)

    def commit(self, loaded_through: datetime) -> None:
        """:meth:`apply` the update and advance the table's watermark to ``loaded_through``."""
        with self._warehouse.advancing(stage_name(self._series), loaded_through):
            self.apply()


def get_pending_documents(
    warehouse: Warehouse, series: Series, bronze_df: DataFrame
) -> DataFrame:
    """Return the documents loaded after a silver table's watermark."""
    return filter_by_load_time(bronze_df, after=warehouse.progress(stage_name(series)))


def merge_pending(
    warehouse: Warehouse,
    series: Series,
    bronze_df: DataFrame,
    run_time: datetime | None = None,
    loaded_through: datetime | None = None,
) -> bool:
    """Merge the documents from :func:`get_pending_documents` and return whether there were any.

    A table without a watermark reprocesses all documents and restates its rows. Gold can't detect
    which hourly rows that changes, so it needs a full refresh too. If the latest load time in
    ``bronze_df`` is known, pass it as ``loaded_through`` to avoid an extra scan.
    """
    documents = get_pending_documents(warehouse, series, bronze_df)
    watermark = warehouse.progress(stage_name(series))
    loaded_through = loaded_through or get_max_load_timestamp(documents)
    if loaded_through is None or (watermark and watermark >= loaded_through):
        return False
    is_full_refresh = watermark is None
    if is_full_refresh and series is HOURLY:
        warehouse.record(GOLD_STAGE, None)
    SilverUpdate(
        warehouse, series, documents, run_time, restate=is_full_refresh
    ).commit(loaded_through)
    return True


def backfill(
    warehouse: Warehouse,
    bronze_df: DataFrame,
    first: date,
    last: date,
    run_time: datetime | None = None,
) -> set[str]:
    """Rebuild hourly silver from ``first`` to ``last`` inclusive, leaving other dates unchanged.

    Returns the partitions that were rewritten, for :func:`vanehouse.plans.gold.revise`.
    """
    if first > last:
        raise ValueError(f"The range starts on {first}, after its end on {last}")
    table = warehouse.silver_hourly
    dates = explode(sequence(lit(first), lit(last)))
    partitions = table.partitions_of(
        table.spark.range(1).select(dates.alias("observation_date"))
    )
    in_range = col("observation_date").between(first, last)
    unchanged_df = table.rows(partitions).filter(~in_range)
    rebuilt_df = with_processing_timestamp(
        get_latest_between(bronze_df, HOURLY, first, last), run_time
    )
    with warehouse.revising(stage_name(HOURLY)):
        table.replace(
            unchanged_df.union(rebuilt_df.select(*unchanged_df.columns)), partitions
        )
    return partitions


def get_latest_between(
    bronze_df: DataFrame, series: Series, first: date, last: date
) -> DataFrame:
    """Return the silver rows for a date range, unpacking only the documents that overlap it."""
    latest_df = get_latest_reports(
        filter_by_series_dates(bronze_df, series, first, last), series
    )
    return latest_df.filter(col("observation_date").between(first, last))
