"""Bronze maintenance jobs: archive superseded documents and roll back bad loads.

Both jobs copy data before deleting it and derive their pending work from the stored tables, so an
interrupted job can be rerun without data loss or duplicates.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, to_date

from vanehouse.layers.bronze import filter_by_load_time
from vanehouse.layers.series import DAILY, HOURLY, Series
from vanehouse.operators.joins import iter_lookup_partitions
from vanehouse.operators.merge import anti_join
from vanehouse.plans import gold, silver
from vanehouse.plans.pipeline import LAYER_STAGES, refresh
from vanehouse.plans.warehouse import Warehouse


def archive_superseded(warehouse: Warehouse) -> None:
    """Move the documents that no silver row references to the archive, with their full content.

    Documents not yet processed by both silver tables stay in bronze. Archived paths still count as
    loaded, and their documents remain available for time travel.
    """
    watermarks = [
        warehouse.progress(silver.stage_name(series)) for series in (HOURLY, DAILY)
    ]
    if None in watermarks:
        return
    hourly_files, daily_files = (
        warehouse.silver(series).read().select("source_file")
        for series in (HOURLY, DAILY)
    )
    processed_df = filter_by_load_time(warehouse.bronze.read(), through=min(watermarks))
    processed_files = processed_df.select("load_week", "source_file")
    superseded_files = anti_join(
        processed_files, hourly_files.union(daily_files).distinct(), ["source_file"]
    )
    # Rows either keep their read partitioning or belong to one week, so they are already clustered.
    is_clustered = True
    for weeks, files_to_archive in iter_lookup_partitions(
        superseded_files, "load_week"
    ):
        bronze_df = warehouse.bronze.read(weeks)
        to_copy_df = bronze_df.join(files_to_archive, "source_file", "left_semi")
        has_archived_weeks = not warehouse.archive.partitions().isdisjoint(weeks)
        if has_archived_weeks:
            to_copy_df = anti_join(
                to_copy_df, warehouse.archive.read(weeks), ["source_file"]
            )
        warehouse.archive.append(to_copy_df, is_clustered and not has_archived_weeks)
        retained_df = bronze_df.join(files_to_archive, "source_file", "left_anti")
        warehouse.bronze.replace(retained_df, weeks, is_clustered)


def retract_loads(
    warehouse: Warehouse, first: date, last: date, run_time: datetime | None = None
) -> None:
    """Roll back the loads dated ``first`` to ``last`` inclusive, keeping all others.

    Their documents move to the withdrawn table, and silver and gold are recomputed as if they had
    never been loaded. Any of these files still in the landing folder will therefore be reloaded.
    """
    if first > last:
        raise ValueError(f"The range starts on {first}, after its end on {last}")
    is_withdrawn = was_loaded_on(first, last)
    # Modify bronze last. Until then, a regular refresh would restore the downstream layers.
    with warehouse.revising(*LAYER_STAGES):
        gold.revise(
            warehouse,
            _replace_withdrawn_rows(warehouse, HOURLY, is_withdrawn, run_time),
            run_time,
        )
        _replace_withdrawn_rows(warehouse, DAILY, is_withdrawn, run_time)
        for table in (warehouse.rejects, warehouse.archive, warehouse.bronze):
            if partitions := table.partitions_of(table.read().filter(is_withdrawn)):
                existing_df = table.read(partitions)
                if table is not warehouse.rejects:
                    warehouse.withdrawn.merge(
                        existing_df.filter(is_withdrawn), partitions
                    ).insert_new()
                table.replace(
                    existing_df.filter(~is_withdrawn), partitions, is_clustered=True
                )
    # This is a no-op unless an earlier attempt was interrupted.
    refresh(warehouse, run_time=run_time)


def was_loaded_on(first: date, last: date) -> Column:
    """Return a predicate matching rows with a load date from ``first`` to ``last`` inclusive."""
    load_timestamp = col("load_timestamp")
    return (load_timestamp >= lit(first)) & (load_timestamp < date_add(lit(last), 1))


def _replace_withdrawn_rows(
    warehouse: Warehouse,
    series: Series,
    is_withdrawn: Column,
    run_time: datetime | None,
) -> set[str]:
    """Replace each withdrawn silver row with the latest remaining report, or delete it if none."""
    table = warehouse.silver(series)
    forecast_date = to_date(series.time_column)
    agg_exprs = (
        table.layout.partitioning.values(),
        F.min(forecast_date),
        F.max(forecast_date),
    )
    partitions, first, last = table.rows().filter(is_withdrawn).agg(*agg_exprs).first()
    if partitions:
        existing_df = table.rows(partitions)
        remaining_documents = warehouse.documents().filter(~is_withdrawn)
        withdrawn_keys = (
            existing_df.filter(is_withdrawn).select(*series.keys).hint("merge")
        )
        latest_df = silver.get_latest_between(remaining_documents, series, first, last)
        replacements_df = silver.with_processing_timestamp(
            latest_df.join(withdrawn_keys, series.keys, "left_semi"), run_time
        )
        repartitioned_df = replacements_df[existing_df.columns].repartitionByRange(
            forecast_date, "location"
        )
        table.replace(
            existing_df.filter(~is_withdrawn).union(repartitioned_df),
            partitions,
            is_clustered=True,
        )
    return set(partitions)
