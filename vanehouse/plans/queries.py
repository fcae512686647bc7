"""Batch jobs that read a folder of input tables and write to their own scratch warehouse.

The input folder is never modified. Use these to try out a job or a different date before
:mod:`vanehouse.cli` runs the same code against a real deployment.
"""

import logging
import uuid
from contextlib import suppress
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_trunc,
    lit,
    to_date,
    when,
    year,
)

from vanehouse.data_folder import open_folder
from vanehouse.layers import spans
from vanehouse.layers.bronze import (
    get_max_load_timestamp,
    filter_by_load_time,
    split_by_load_time,
)
from vanehouse.layers.series import DAILY, DAY_KEYS, HOURLY, Series
from vanehouse.layers.silver import (
    get_latest_reports,
    get_latest_reports_by_date,
    rejects,
)
from vanehouse.monitoring.coverage import count_rows_per_location
from vanehouse.operators.merge import with_actions
from vanehouse.operators.reach import BatchFootprint
from vanehouse.plans import adopted, bronze, gold, ingestion, pipeline, silver, upkeep
from vanehouse.plans.warehouse import (
    Folders,
    TableNames,
    Warehouse,
    create_scratch_warehouse,
)
from vanehouse.schemas import (
    GOLD_DAILY_SCHEMA,
    GOLD_WEEKLY_SCHEMA,
    REJECTS_SCHEMA,
    SILVER_DAILY_SCHEMA,
    SILVER_HOURLY_SCHEMA,
)
from vanehouse.session import materialize, new_work_dir
from vanehouse.sources import audit_log, drift, landing, service
from vanehouse.sources.tables import Table

_LOGGER = logging.getLogger(__name__)

LAST_MERGE = datetime(2025, 3, 10, tzinfo=UTC)
SNAPSHOT_MOMENT = datetime(2025, 2, 1, tzinfo=UTC)
BACKFILL_FIRST = date(2025, 1, 25)
BACKFILL_LAST = date(2025, 2, 3)
BAD_LOADS_FIRST = date(2025, 3, 10)
BAD_LOADS_LAST = date(2025, 3, 12)
FIRST_RECORDED_RUN = date(2025, 3, 27)


def ingest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the responses, land the valid ones, log all attempts and return the audit log.

    The log has one row per attempt, naming the document on success or the reason on failure.
    """
    folders = Folders.under(new_work_dir(spark, "ingestion"))
    audit_table = Table(spark, folders.audit_log, audit_log.AUDIT_LOG_LAYOUT)
    ingestion.ingest(
        open_folder(spark, data_dir).responses, folders.landing, audit_table
    )
    return audit_table.read().drop("collector", "log_date")


def scheduled_ingestion(
    spark: SparkSession, data_dir: str, first: date = FIRST_RECORDED_RUN
) -> DataFrame:
    """Replay three daily runs from recorded responses and return the outcomes a scheduler sees.

    The first run requests 16 days, the second has an unwritable landing folder, and the third runs
    normally. Returns one row per run and request, with its outcome and the run's counts.
    """
    inputs = open_folder(spark, data_dir)
    folders = Folders.under(new_work_dir(spark, "ingestion"))
    audit_table = Table(spark, folders.audit_log, audit_log.AUDIT_LOG_LAYOUT)

    def run_ingestion(
        run_date: date, landing_dir: str, forecast_days: int = service.FORECAST_DAYS
    ) -> DataFrame:
        responses = ingestion.collect_responses(
            service.with_recorded_responses(
                inputs.locations, inputs.responses, run_date
            ),
            collector="scheduled",
            run_time=datetime.combine(run_date, time(6)),
            transport=service.recorded_transport,
            days=forecast_days,
        )
        attempts = ingestion.ingest(responses, landing_dir, audit_table)
        outcomes = ingestion.Outcomes.of(attempts)
        try:
            outcomes.require_success()
        except ingestion.NoDocumentsLandedError as exc:
            _LOGGER.warning("The run of %s failed. %s", run_date, exc)
        is_fetch_failure = ingestion.classify_outcome() == "fetch_failed"
        return attempts.join(responses.select("location", "url"), "location").select(
            lit(run_date).alias("run_date"),
            "location",
            "url",
            ingestion.classify_outcome().alias("outcome"),
            when(is_fetch_failure, col("error_message")).alias("fetch_error"),
            lit(outcomes.landed).cast("bigint").alias("run_landed"),
            lit(outcomes.failures).cast("bigint").alias("run_failures"),
            lit(outcomes.succeeded).alias("run_succeeded"),
        )

    # This name exceeds the length limit of any file system or object store.
    unwritable_dir = f"{folders.landing}/{'x' * 1025}"
    runs = [
        run_ingestion(first, folders.landing, forecast_days=16),
        run_ingestion(first + timedelta(days=1), unwritable_dir),
        run_ingestion(first + timedelta(days=2), folders.landing),
    ]
    return reduce(DataFrame.union, runs)


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new landing files into bronze and return a summary of the table.

    Returns one row per stored document, with ``is_new`` marking those added by this load.
    """
    inputs = open_folder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, inputs.bronze)
    previous_load_time = _load_from_folder(warehouse, inputs.landing_files)
    _LOGGER.info("Bronze holds %d documents", warehouse.bronze.read().count())
    return bronze.summarise_documents(warehouse, new_after=previous_load_time)


def bronze_undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files and extract their undeclared fields (schema drift) from bronze.

    Bronze stores each raw document in full, so new API fields remain available without the landing
    folder. Returns one row per new document and value, with a path such as
    ``raw_data.daily.sun_hours[2]``.
    """
    inputs = open_folder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, inputs.bronze)
    previous_load_time = _load_from_folder(warehouse, inputs.landing_files)
    return drift.extract_undeclared_values(
        filter_by_load_time(warehouse.bronze.read(), after=previous_load_time)
    )


def archive_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive documents that silver doesn't reference, load again, and summarise both tables.

    Archived files are not reloaded. Each document's status is ``archived``, ``kept`` or ``new``.
    """
    inputs = open_folder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, inputs.bronze)
    pipeline.refresh(
        warehouse, only=[silver.stage_name(HOURLY), silver.stage_name(DAILY)]
    )
    upkeep.archive_superseded(warehouse)
    previous_load_time = _load_from_folder(warehouse, inputs.landing_files)
    archived_df = warehouse.archive.read().select(
        "source_file", lit("archived").alias("status"), *landing.build_summary_columns()
    )
    status = when(col("is_new"), "new").otherwise("kept")
    current_df = bronze.summarise_documents(
        warehouse, new_after=previous_load_time
    ).withColumn("status", status)
    return archived_df.union(current_df.select(*archived_df.columns))


def _load_from_folder(
    warehouse: Warehouse, landing_files: DataFrame
) -> datetime | None:
    """Write the files to a new landing folder, load it, and return the previous load time."""
    landing_dir = new_work_dir(warehouse.spark, "landing")
    previous_load_time = bronze.get_latest_load_time(warehouse)
    landing.restore_files(landing_files, landing_dir)
    bronze.load_folder(warehouse, landing_dir, suffix="")
    return previous_load_time


def silver_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest forecast per location and hour, with flags, and return the stored table.

    Each hour is forecast on up to seven days. The latest fetch takes precedence because it is based
    on the most recent information.
    """
    silver_df = _build_silver(spark, data_dir, HOURLY)
    return silver_df.select(
        *SILVER_HOURLY_SCHEMA.names, silver.PROCESSING_TIMESTAMP_COLUMN
    )


def silver_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last loaded forecast per location and day, and return the stored table.

    These daily values come directly from the API. Unlike hourly rows, they are deduplicated by load
    time rather than fetch time.
    """
    silver_df = _build_silver(spark, data_dir, DAILY)
    return silver_df.select(
        *SILVER_DAILY_SCHEMA.names, silver.PROCESSING_TIMESTAMP_COLUMN
    )


def _build_silver(spark: SparkSession, data_dir: str, series: Series) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    silver.SilverUpdate(warehouse, series, open_folder(spark, data_dir).bronze).apply()
    return warehouse.silver(series).read()


def gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by location and day, with trends, bands and flags, and return the stored table.

    Only hours with a valid temperature are included, so a day without any has no row.
    """
    warehouse = create_scratch_warehouse(spark)
    gold.store_daily(warehouse, open_folder(spark, data_dir).gold_daily)
    return warehouse.gold_daily.read().select(
        *GOLD_DAILY_SCHEMA.names, "gold_processing_timestamp"
    )


def gold_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the daily summaries up to weeks, and return the stored table.

    Weeks start on Monday and are split at year boundaries so that they add up to calendar years.
    """
    warehouse = create_scratch_warehouse(spark)
    gold.store_weekly(warehouse, open_folder(spark, data_dir).gold_daily)
    return warehouse.gold_weekly.read().select(*GOLD_WEEKLY_SCHEMA.names)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end on a new deployment and return daily gold.

    The run creates its own folders, catalog schema and tables.
    """
    warehouse, _ = pipeline.run(
        open_folder(spark, data_dir).responses,
        Folders.under(new_work_dir(spark, "installation")),
        TableNames(namespace=f"vanehouse_{uuid.uuid4().hex}"),
    )
    return warehouse.gold_daily.read().select(*GOLD_DAILY_SCHEMA.names)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh an existing warehouse from the landing files and return daily gold.

    The refresh reads only the new documents but produces the same result as a full rebuild.
    """
    inputs = open_folder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, inputs.bronze)
    pipeline.refresh(warehouse)
    pipeline.refresh(warehouse, inputs.landing_files)
    return warehouse.gold_daily.read().select(*GOLD_DAILY_SCHEMA.names)


def resume_failed_run(
    spark: SparkSession, data_dir: str, stop: str = "silver_daily"
) -> DataFrame:
    """Stop a refresh before a stage, rerun it, and return row counts per location and layer.

    This checks recovery: wherever the run stops, the counts must match an uninterrupted run.
    """
    inputs = open_folder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, inputs.bronze)
    pipeline.refresh(warehouse)
    with suppress(pipeline.RunStopped):
        pipeline.refresh(
            warehouse, inputs.landing_files, on_stage=pipeline.stop_before(stop)
        )
    reopened_warehouse = Warehouse(spark, warehouse.root)
    pipeline.refresh(reopened_warehouse, inputs.landing_files)
    return count_rows_per_location(reopened_warehouse)


def retract_loads(
    spark: SparkSession,
    data_dir: str,
    first: date = BAD_LOADS_FIRST,
    last: date = BAD_LOADS_LAST,
) -> DataFrame:
    """Roll back a date range of loads in a populated warehouse and return the repaired days.

    Returns one row per location and day that was in silver, counting the hours replaced by an
    earlier or later report and those deleted without a replacement. Deleted days have null values.
    """
    warehouse = create_scratch_warehouse(spark, open_folder(spark, data_dir).bronze)
    pipeline.refresh(warehouse)
    forecast_date = to_date(DAILY.time_column).alias("observation_date")
    counts_before = materialize(
        warehouse.silver_hourly.read()
        .select(*DAY_KEYS, upkeep.was_loaded_on(first, last).alias("is_withdrawn"))
        .union(
            warehouse.silver_daily.read().select("location", forecast_date, lit(None))
        )
        .groupBy(*DAY_KEYS)
        .agg(
            count("is_withdrawn").alias("hours"),
            count_if("is_withdrawn").alias("withdrawn"),
        )
    )
    upkeep.retract_loads(warehouse, first, last)

    max_temp_column = "max_temperature_fahrenheit"
    deleted_hours = col("hours") - coalesce("count", lit(0))
    return (
        counts_before.join(
            warehouse.silver_hourly.read().groupBy(*DAY_KEYS).count(), DAY_KEYS, "left"
        )
        .join(
            warehouse.silver_daily.read().select(
                "location", forecast_date, max_temp_column
            ),
            DAY_KEYS,
            "left",
        )
        .join(warehouse.gold_daily.read(), DAY_KEYS, "left")
        .select(
            *DAY_KEYS,
            (col("withdrawn") - deleted_hours).alias("replaced_hours"),
            deleted_hours.alias("deleted_hours"),
            max_temp_column,
            "day_number",
            "avg_temperature",
            "temp_change_from_prev_day",
            "total_precipitation",
            "num_observations",
        )
    )


def catalog_refresh(
    spark: SparkSession, data_dir: str, since: datetime = LAST_MERGE
) -> DataFrame:
    """Refresh layers that exist only as catalog tables, by name, and return weekly gold.

    The loads are split at ``since``: later ones seed bronze and earlier ones seed silver. Each week
    includes its row counts in both silver tables, to show that the history was preserved.
    """
    history_df, batch_df = split_by_load_time(
        open_folder(spark, data_dir).bronze, since
    )
    schema_args = {
        "name": f"vanehouse_{uuid.uuid4().hex}",
        "path": new_work_dir(spark, "catalog"),
    }
    spark.sql("CREATE SCHEMA IDENTIFIER(:name) LOCATION :path", schema_args)
    table_names = adopted.qualify_table_names(TableNames(schema_args["name"]))
    batch_df.write.saveAsTable(table_names.bronze)
    silver_tables = {table_names.silver_hourly: HOURLY, table_names.silver_daily: DAILY}
    for (name, series), schema in zip(
        silver_tables.items(), (SILVER_HOURLY_SCHEMA, SILVER_DAILY_SCHEMA)
    ):
        silver.with_processing_timestamp(
            get_latest_reports(history_df, series).select(*schema.names)
        ).write.saveAsTable(name)

    adopted.refresh(spark, table_names)
    weekly_df = spark.table(table_names.gold_weekly)
    join_keys = ["location", "year", "week_start_date"]
    for name, series in silver_tables.items():
        time_column = series.time_column
        count_column = f"silver_{series.name}_rows"
        grouped = spark.table(name).groupBy(
            "location", year(time_column), date_trunc("week", time_column)
        )
        joined_df = weekly_df.join(
            grouped.count().toDF(*join_keys, count_column), join_keys, "left"
        )
        weekly_df = joined_df.select(
            *weekly_df.columns, coalesce(count_column, lit(0)).alias(count_column)
        )
    return weekly_df


def hourly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full revision history of hourly forecasts, with lead times.

    There is one row per document and position. ``lead_days`` is the number of days from the fetch
    date to the date being forecast.
    """
    return spans.reports(open_folder(spark, data_dir).spans).select(
        "source_file",
        "position",
        *HOURLY.keys,
        "lead_days",
        *HOURLY.measures.values(),
        "ingestion_timestamp",
        "load_timestamp",
    )


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every series and position that fails silver validation, and return them.

    Rejects and valid reports together account for all of bronze, so nothing is silently dropped.
    """
    documents = open_folder(spark, data_dir).bronze
    table = create_scratch_warehouse(spark).rejects
    table.merge(
        rejects(documents, HOURLY).union(rejects(documents, DAILY))
    ).insert_new()
    return table.read().select(*REJECTS_SCHEMA.names)


def merge_upsert_hourly(
    spark: SparkSession, data_dir: str, since: datetime = LAST_MERGE
) -> DataFrame:
    """Unconditionally upsert hourly rows loaded since a cutoff and label the merge actions.

    The batch overwrites stored rows even if its fetch is older, which suits deliberate corrections.
    Each stored row is labelled ``inserted``, ``updated`` or ``untouched``.
    """
    return _upsert_since(spark, data_dir, HOURLY, since).select(
        *SILVER_HOURLY_SCHEMA.names, "action"
    )


def merge_upsert_daily(
    spark: SparkSession, data_dir: str, since: datetime = LAST_MERGE
) -> DataFrame:
    """Unconditionally upsert daily rows loaded since a cutoff and label the merge actions.

    Each stored row is labelled ``inserted``, ``updated`` or ``untouched``.
    """
    return _upsert_since(spark, data_dir, DAILY, since).select(
        *SILVER_DAILY_SCHEMA.names, "action"
    )


def _upsert_since(
    spark: SparkSession, data_dir: str, series: Series, since: datetime
) -> DataFrame:
    history_df, batch_df = split_by_load_time(
        open_folder(spark, data_dir).bronze, since
    )
    table = create_scratch_warehouse(spark).silver(series)
    table.replace(
        silver.with_processing_timestamp(
            get_latest_reports_by_date(history_df, series)
        ),
        is_clustered=True,
    )
    merge = table.merge(
        silver.with_processing_timestamp(get_latest_reports(batch_df, series))
    )
    actions = merge.actions()
    merge.upsert()
    return _label_merge_actions(table, actions, merge.stage())


def merge_hourly_guarded(
    spark: SparkSession, data_dir: str, since: datetime = LAST_MERGE
) -> DataFrame:
    """Merge pending loads into hourly silver, skipping late-arriving outdated forecasts.

    This is the merge used by the daily run. A row left unchanged because the batch had only an
    older fetch is labelled ``stale``. The rest are ``inserted``, ``updated`` or ``untouched``.
    """
    documents = open_folder(spark, data_dir).bronze
    warehouse = create_scratch_warehouse(spark)
    silver.merge_pending(warehouse, HOURLY, split_by_load_time(documents, since)[0])
    batch_df = silver.get_pending_documents(warehouse, HOURLY, documents)
    update = silver.SilverUpdate(warehouse, HOURLY, batch_df)
    actions = update.actions()
    if loaded_through := get_max_load_timestamp(batch_df):
        update.commit(loaded_through)
    merged_df = _label_merge_actions(
        warehouse.silver_hourly, actions, update.partitions, update.reach
    )
    return merged_df.select(*SILVER_HOURLY_SCHEMA.names, "action")


def _label_merge_actions(
    table: Table,
    actions: DataFrame,
    affected_partitions: set[str],
    footprint: BatchFootprint | None = None,
) -> DataFrame:
    """Return all stored rows with their ``action``, joining only those the merge could affect."""
    candidate_df = table.read(affected_partitions)
    unaffected_df = table.read(table.partitions() - affected_partitions)
    if footprint:
        candidate_df, unaffected_df = footprint.inside(
            candidate_df
        ), unaffected_df.union(footprint.outside(candidate_df))
    untouched_df = unaffected_df.withColumn("action", lit("untouched"))
    return with_actions(candidate_df, actions, table.layout.keys).unionByName(
        untouched_df
    )


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = BACKFILL_FIRST,
    last: date = BACKFILL_LAST,
    built_at: datetime = SNAPSHOT_MOMENT,
) -> DataFrame:
    """Backfill a date range in a previously built hourly table, leaving other dates unchanged.

    Returns the whole table, with ``is_backfilled`` marking the rows inside the range.
    """
    documents = open_folder(spark, data_dir).bronze
    warehouse = create_scratch_warehouse(spark)
    history_df, _ = split_by_load_time(documents, built_at)
    warehouse.silver_hourly.replace(
        silver.with_processing_timestamp(get_latest_reports(history_df, HOURLY))
    )
    silver.backfill(warehouse, documents, first, last)
    is_backfilled = col("observation_date").between(first, last).alias("is_backfilled")
    return warehouse.silver_hourly.read().select(
        *SILVER_HOURLY_SCHEMA.names, is_backfilled
    )


def snapshot_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = SNAPSHOT_MOMENT
) -> DataFrame:
    """Return a point-in-time snapshot of hourly silver, for auditing previously published figures.

    The cutoff applies to load time: a file fetched before ``moment`` but loaded later is excluded.
    """
    return (
        open_folder(spark, data_dir)
        .as_of(moment)
        .silver_hourly.select(*SILVER_HOURLY_SCHEMA.names)
    )
