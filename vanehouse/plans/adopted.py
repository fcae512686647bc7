"""Refresh layers stored as ordinary catalog tables owned by another application.

These tables have no lineage for ranking reports and no progress tracking, and bronze may have been
truncated. All of bronze is therefore upserted, and silver retains rows that are no longer in
bronze. Only table and SQL APIs are used, with no paths, checkpoints or SparkContext.
"""

from dataclasses import astuple
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from vanehouse.functions.times import timestamp_literal
from vanehouse.layers.gold import build_daily_summaries, build_weekly_summaries
from vanehouse.layers.series import DAILY, HOURLY
from vanehouse.layers.silver import get_latest_reports
from vanehouse.operators.merge import compute_task_count, upsert
from vanehouse.plans.silver import with_processing_timestamp
from vanehouse.plans.warehouse import TableNames
from vanehouse.session import set_utc_timezone


def qualify_table_names(names: TableNames) -> TableNames:
    """Return the table names qualified with the namespace, if one is set."""
    namespace, *tables = astuple(names)
    return TableNames(
        None, *(f"{namespace}.{name}" if namespace else name for name in tables)
    )


def refresh(
    spark: SparkSession, names: TableNames, run_time: datetime | None = None
) -> None:
    """Upsert both silver tables from bronze, and create or replace both gold tables."""
    set_utc_timezone(spark)
    names = qualify_table_names(names)
    run_time = run_time or datetime.now(UTC)
    for name, series in ((names.silver_hourly, HOURLY), (names.silver_daily, DAILY)):
        target = spark.table(name)
        source = with_processing_timestamp(
            get_latest_reports(spark.table(names.bronze), series), run_time
        )
        merged = upsert(
            target,
            source[target.columns],
            series.keys,
            compute_task_count(target.count()),
        )
        _rewrite(name, merged[target.columns])

    hourly_df = spark.table(names.silver_hourly)
    daily_df = build_daily_summaries(
        hourly_df.withColumn("observation_date", to_date(HOURLY.time_column))
    )
    daily_df = daily_df.withColumn(
        "gold_processing_timestamp", timestamp_literal(run_time)
    )
    daily_df.write.saveAsTable(names.gold_daily, mode="overwrite")
    weekly_df = build_weekly_summaries(spark.table(names.gold_daily))
    weekly_df.write.saveAsTable(names.gold_weekly, mode="overwrite")


def _rewrite(name: str, rows: DataFrame) -> None:
    """Overwrite a table with rows derived from it, preserving its format and properties.

    Rows are first written to a staging table, which survives a failure as the only complete copy.
    """
    spark = rows.sparkSession
    staging = f"{name}_staged"
    if spark.catalog.tableExists(staging):
        raise RuntimeError(
            f"An earlier refresh was cut off. Overwrite {name} with the rows of {staging}, "
            f"drop {staging}, and run again."
        )
    rows.write.saveAsTable(staging)
    spark.table(staging).write.insertInto(name, overwrite=True)
    spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": staging})
