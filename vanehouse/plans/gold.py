"""Gold job that refreshes the daily and weekly summaries."""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import trunc

from vanehouse.functions.times import timestamp_literal
from vanehouse.layers.bronze import filter_by_load_time
from vanehouse.layers.gold import (
    aggregate_daily_measures,
    build_daily_summaries,
    label_days,
    build_weekly_summaries,
)
from vanehouse.layers.series import HOURLY
from vanehouse.operators.joins import prepare_lookup
from vanehouse.plans import silver
from vanehouse.plans.warehouse import GOLD_STAGE, Warehouse

STAGE = GOLD_STAGE


def store_daily(
    warehouse: Warehouse, days: DataFrame, run_time: datetime | None = None
) -> None:
    """Create or overwrite the daily table."""
    warehouse.gold_daily.replace(
        days.withColumn("gold_processing_timestamp", timestamp_literal(run_time))
    )


def store_weekly(warehouse: Warehouse, days: DataFrame) -> None:
    """Create or overwrite the weekly table from the full set of daily summaries."""
    warehouse.gold_weekly.replace(build_weekly_summaries(days))


def rebuild(warehouse: Warehouse, run_time: datetime | None = None) -> None:
    """Rebuild both gold tables from the full hourly silver table."""
    store_daily(
        warehouse, build_daily_summaries(warehouse.silver_hourly.read()), run_time
    )
    store_weekly(warehouse, warehouse.gold_daily.read())


def revise(
    warehouse: Warehouse, partitions: Collection[str], run_time: datetime | None = None
) -> None:
    """Overwrite both gold tables, re-aggregating only the changed hourly silver ``partitions``.

    Other days reuse their stored measures, so their hourly rows are not read. Trends depend on a
    location's full history and are recomputed, so the result matches :func:`rebuild`.
    """
    existing_df = warehouse.gold_daily.read()
    hourly_df = warehouse.silver_hourly.read(partitions)
    store_daily(
        warehouse,
        _recompute_daily_summaries(warehouse, existing_df, hourly_df, partitions),
        run_time,
    )
    store_weekly(warehouse, warehouse.gold_daily.read())


def amend(
    warehouse: Warehouse, partitions: Collection[str], locations: DataFrame
) -> None:
    """Like :func:`revise`, but limited to the given ``locations``, e.g. for streaming micro-batches.

    Rows for other locations are not shuffled, and only partitions with changed rows are rewritten.
    """
    if not partitions:
        return
    location_lookup = prepare_lookup(locations.distinct())

    def filter_locations(df: DataFrame) -> DataFrame:
        return df.join(location_lookup, "location", "left_semi")

    daily_table = warehouse.gold_daily
    weekly_table = warehouse.gold_weekly
    existing_df = filter_locations(daily_table.rows())
    hourly_df = filter_locations(warehouse.silver_hourly.read(partitions))
    updated_df = _recompute_daily_summaries(
        warehouse, existing_df, hourly_df, partitions
    )
    daily_table.amend(
        existing_df, updated_df, gold_processing_timestamp=timestamp_literal()
    )

    week_starts = {
        day - timedelta(day.weekday()) for day in map(date.fromisoformat, partitions)
    }
    weeks = set(map(str, week_starts))
    months = {
        str((start + timedelta(offset)).replace(day=1))
        for start in week_starts
        for offset in (0, 6)
    }
    weekly_table.amend(
        filter_locations(weekly_table.rows(months)).filter(
            _in_weeks("week_start_date", weeks)
        ),
        build_weekly_summaries(
            filter_locations(daily_table.rows(months)).filter(
                _in_weeks("observation_date", weeks)
            )
        ),
    )


def _recompute_daily_summaries(
    warehouse: Warehouse, days: DataFrame, hours: DataFrame, partitions: Collection[str]
) -> DataFrame:
    measures = aggregate_daily_measures(hours)
    partition = warehouse.silver_hourly.layout.partitioning.value().cast("string")
    unchanged = days.filter(~partition.isin(list(partitions))).select(*measures.columns)
    return label_days(unchanged.union(measures))


def _in_weeks(day: str, weeks: Collection[str]) -> Column:
    return trunc(day, "week").cast("string").isin(list(weeks))


def refresh_incrementally(
    warehouse: Warehouse, run_time: datetime | None = None
) -> bool:
    """Refresh gold up to the hourly silver watermark and return whether a refresh was needed.

    Only partitions with hourly rows inserted or updated by the new loads are re-aggregated.
    """
    gold_watermark = warehouse.progress(STAGE)
    silver_watermark = warehouse.progress(silver.stage_name(HOURLY))
    if silver_watermark is None or gold_watermark == silver_watermark:
        return False
    hourly_table = warehouse.silver_hourly
    with warehouse.advancing(STAGE, silver_watermark):
        if gold_watermark is None:
            rebuild(warehouse, run_time)
        else:
            revise(
                warehouse,
                hourly_table.partitions_of(
                    filter_by_load_time(hourly_table.read(), gold_watermark)
                ),
                run_time,
            )
    return True
