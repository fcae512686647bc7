"""Bronze job that loads each landed file once.

A path already in bronze or its archive is never read again, even if the file was overwritten.
Unreadable files are quarantined and do not count as loaded, so a repaired version can still load.
"""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, greatest, lit, octet_length

from vanehouse.functions.paths import fetch_day_of
from vanehouse.functions.times import timestamp_literal
from vanehouse.layers.bronze import get_max_load_timestamp, with_lineage
from vanehouse.operators.joins import prepare_lookup
from vanehouse.operators.merge import anti_join
from vanehouse.operators.versions import get_latest_per_key
from vanehouse.plans.warehouse import GOLD_STAGE, Warehouse
from vanehouse.session import materialize_with
from vanehouse.sources import files, landing


def load_folder(
    warehouse: Warehouse,
    landing_root: str,
    run_time: datetime | None = None,
    suffix: str = landing.SUFFIX,
    since: date | None = None,
) -> None:
    """Load new files from a landing folder without opening any other files.

    ``since`` limits the listing to folders on or after that date, so the cost of a daily load does
    not grow with history. Late-arriving files in older folders need a load without ``since``.
    """
    new_files = read_new_files(warehouse, landing_root, suffix, since)
    documents = parse_and_quarantine(
        warehouse, new_files, next_load_time(warehouse, run_time)
    )
    # No shuffle is needed: a load writes to one partition and its tasks are already sized.
    warehouse.bronze.append(documents, is_clustered=True)


def load_files(
    warehouse: Warehouse, landed_files: DataFrame, load_time: Column
) -> None:
    """Load new files from a DataFrame of landed files, such as the contents of a bundle."""
    documents = parse_and_quarantine(
        warehouse, filter_new_files(warehouse, landed_files), load_time
    )
    warehouse.bronze.append(documents, is_clustered=True)


def read_new_files(
    warehouse: Warehouse, landing_root: str, suffix: str, since: date | None = None
) -> DataFrame:
    """Read files that are not yet loaded, skipping quarantined files that have not changed."""
    pending_files = landing.list_folder(warehouse.spark, landing_root, suffix, since)
    if warehouse.bronze.partitions() or warehouse.archive.partitions():
        listing, fetch_days = materialize_with(pending_files, _collect_fetch_days())
        pending_files = anti_join(
            listing, _read_loaded_paths(warehouse, fetch_days), ["file_path"]
        )
    if warehouse.quarantine.partitions():
        quarantined = warehouse.quarantine.read().withColumn(
            "size", octet_length("content")
        )
        pending_files = anti_join(
            pending_files, quarantined, ["file_path", "modified_at", "size"]
        )
    return files.read_files(pending_files, landing_root)


def filter_new_files(warehouse: Warehouse, landed_files: DataFrame) -> DataFrame:
    """Return files that are not yet loaded, keeping the most recently modified row per path."""
    # Semi-join on the batch's paths first, so a small batch does not shuffle every bronze path.
    batch_paths = prepare_lookup(landed_files.select("file_path"))
    loaded_paths = _read_loaded_paths(
        warehouse, batch_paths.agg(_collect_fetch_days()).first()[0]
    )
    latest_files = get_latest_per_key(landed_files, ["file_path"], ["modified_at"])
    return anti_join(
        latest_files,
        loaded_paths.join(batch_paths, "file_path", "left_semi"),
        ["file_path"],
    )


def parse_and_quarantine(
    warehouse: Warehouse, landed_files: DataFrame, load_time: Column
) -> DataFrame:
    """Parse files into bronze rows and quarantine unreadable ones, reading each file once."""
    return with_lineage(landing.scan(landed_files, warehouse.quarantine), load_time)


def get_latest_load_time(warehouse: Warehouse) -> datetime | None:
    """Return the latest load time, scanning only the newest partition; None if bronze is empty."""
    partitions = warehouse.bronze.partitions()
    return (
        get_max_load_timestamp(warehouse.bronze.read([max(partitions)]))
        if partitions
        else None
    )


def next_load_time(warehouse: Warehouse, run_time: datetime | None = None) -> Column:
    """Return the run time, advanced past the previous load time if necessary.

    Downstream stages use this timestamp to detect new rows.
    """
    # The last load's documents may have been archived or withdrawn since gold processed them.
    watermark = max(
        filter(None, [get_latest_load_time(warehouse), warehouse.progress(GOLD_STAGE)]),
        default=None,
    )
    if watermark is None:
        return timestamp_literal(run_time)
    return greatest(
        timestamp_literal(run_time),
        timestamp_literal(watermark + timedelta(microseconds=1)),
    )


def summarise_documents(warehouse: Warehouse, new_after: datetime | None) -> DataFrame:
    """Summarise each bronze document, flagging those loaded after ``new_after`` as new."""
    is_new = (
        lit(True)
        if new_after is None
        else col("load_timestamp") > timestamp_literal(new_after)
    )
    return warehouse.bronze.read().select(
        "source_file",
        is_new.alias("is_new"),
        *landing.build_summary_columns(),
        "load_timestamp",
        "bronze_version",
    )


def _collect_fetch_days() -> Column:
    return collect_set(fetch_day_of(col("file_path")))


def _read_loaded_paths(warehouse: Warehouse, fetch_days: Collection[str]) -> DataFrame:
    """Return loaded paths that are undated or in ``fetch_days``, which limits the files scanned."""
    path_day = col("path_day")
    documents = warehouse.documents().filter(
        path_day.isin(list(fetch_days)) | path_day.isNull()
    )
    return documents.select(col("source_file").alias("file_path"))
