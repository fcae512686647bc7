"""Test that merges skip target rows a batch cannot match. All test data is synthetic."""

from pathlib import Path

import pytest

from tests.builders import (
    bronze,
    make_document,
    forecast,
    make_hourly_block,
    make_hour_range,
    write_tables,
)
from tests.comparison import assert_matches_definition, get_physical_plan, rows
from vanehouse.layers.series import HOURLY
from vanehouse.operators import merge, reach
from vanehouse.plans import queries, silver
from vanehouse.plans.warehouse import create_scratch_warehouse

LOCATION_NAMES = ["Alder", "Birch", "Cedar"]
WEEK_FORECASTS = [forecast("2025-03-03", location) for location in LOCATION_NAMES]


def make_late_document(fetched_at, location, times):
    return make_document(
        fetched_at, location, "2025-03-11T06:00", hourly=make_hourly_block(times, 70.0)
    )


def test_guarded_merge_shuffles_only_target_days_overlapping_batch(
    spark, tmp_path, monkeypatch
):
    target_counts = {}

    def spy_on_target_count(module, name):
        original = getattr(module, name)

        def spy(target_df, *args):
            target_counts[name] = target_df.count()
            return original(target_df, *args)

        monkeypatch.setattr(module, name, spy)

    spy_on_target_count(merge, "merge_actions")
    spy_on_target_count(merge, "keep_newest")
    spy_on_target_count(queries, "with_actions")
    revision = make_late_document(
        "2025-03-04T06:00:00", "Birch", make_hour_range("2025-03-05")
    )
    data_dir = write_tables(tmp_path, bronze_forecasts=[*WEEK_FORECASTS, revision])
    merged_df = queries.merge_hourly_guarded(spark, data_dir)
    counts_df = merged_df.groupBy("action", "temperature_fahrenheit").count()
    assert rows(counts_df) == [("untouched", 50.0, 20 * 24), ("updated", 70.0, 24)]
    assert target_counts == {"merge_actions": 24, "keep_newest": 24, "with_actions": 24}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("cells", [1, reach.MAX_CELLS])
def test_merge_of_malformed_and_duplicate_documents_is_independent_of_cell_limit(
    spark, tmp_path, monkeypatch, cells
):
    monkeypatch.setattr(reach, "MAX_CELLS", cells)
    batch = [
        *[
            make_late_document(
                "2025-03-04T06:00:00", "Alder", make_hour_range("2025-03-09", 2)
            )
        ]
        * 2,
        make_late_document(None, "Birch", make_hour_range("2025-03-04")),
        make_late_document("2025-03-04T06:00:00", None, make_hour_range("2025-03-05")),
        make_late_document("2025-03-04T06:00:00", "", make_hour_range("2025-03-05")),
        make_late_document(
            "2025-03-04T06:00:00",
            "Cedar",
            ["2025-03-06T23:00", "2025-03-06T23:59", "?", None],
        ),
        make_late_document("2025-03-05T06:00:00", "Cedar", []),
    ]
    data_dir = write_tables(
        tmp_path, bronze_forecasts=[*WEEK_FORECASTS, *WEEK_FORECASTS, *batch]
    )
    merged_df = queries.merge_hourly_guarded(spark, data_dir)
    counts = dict(rows(merged_df.groupBy("action").count()))
    assert counts == {
        "inserted": 49,
        "stale": 24,
        "updated": 25,
        "untouched": 21 * 24 - 49,
    }
    assert_matches_definition(merged_df, "merge_hourly_guarded", data_dir)


@pytest.mark.parametrize(
    "batch", [[], [make_late_document("2025-03-04T06:00:00", None, ["?"])]]
)
def test_batch_without_valid_hours_leaves_all_rows_untouched(spark, tmp_path, batch):
    data_dir = write_tables(tmp_path, bronze_forecasts=[*WEEK_FORECASTS, *batch])
    merged_df = queries.merge_hourly_guarded(spark, data_dir)
    assert rows(merged_df.groupBy("action").count()) == [("untouched", 21 * 24)]


def test_large_batch_uses_coarser_cells_to_stay_within_limit(spark, monkeypatch):
    monkeypatch.setattr(reach, "MAX_CELLS", 40)
    target_df = spark.range(10_000).selectExpr(
        "nullif(id, 0) AS place", "date_add(DATE'2025-03-01', int(id % 10)) AS day"
    )
    batch_df = target_df.filter("day < DATE'2025-03-05'")
    footprint = reach.BatchFootprint(batch_df, "place", "day", dates=4)
    assert footprint.cells.count() == 40
    assert rows(footprint.inside(target_df)) == rows(batch_df)
    assert rows(footprint.outside(target_df)) == rows(target_df.exceptAll(batch_df))
    assert "hashpartitioning" not in get_physical_plan(
        footprint.inside(target_df).union(footprint.outside(target_df))
    )


def test_repeated_merges_do_not_accumulate_small_files(spark):
    warehouse = create_scratch_warehouse(spark)
    for location in "abcde":
        silver.SilverUpdate(
            warehouse, HOURLY, bronze(spark, forecast("2025-03-03", location))
        ).apply()
    assert warehouse.silver_hourly.read().count() == 5 * 7 * 24
    assert len(list(Path(warehouse.silver_hourly.path).glob("*=*/*.parquet"))) in (1, 2)
