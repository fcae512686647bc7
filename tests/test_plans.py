"""Test physical plan properties that matter at scale but have no visible effect on small data."""

import re
from datetime import date

import pytest

from tests.builders import bronze, forecast, parse_utc
from tests.comparison import get_physical_plan
from vanehouse.catalog import QUERIES
from vanehouse.data_folder import DataFolder
from vanehouse.layers.bronze import filter_by_load_time
from vanehouse.layers.series import HOURLY
from vanehouse.plans.silver import get_latest_between
from vanehouse.plans.warehouse import create_scratch_warehouse

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def data(spark, sample_dir) -> DataFolder:
    return DataFolder(spark, sample_dir)


def test_each_silver_table_reads_only_its_own_series(data):
    for silver_df, required_field, pruned_field in [
        (data.silver_hourly, "hourly:", "daily:"),
        (data.silver_daily, "daily:", "hourly:"),
    ]:
        (read_schema,) = re.findall("ReadSchema: (.*)", get_physical_plan(silver_df))
        assert required_field in read_schema
        assert pruned_field not in read_schema and "current:" not in read_schema


def test_superseded_days_are_dropped_before_first_shuffle(data):
    *_, first_stage = get_physical_plan(data.silver_hourly).split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", first_stage)


def test_gold_aggregates_hours_before_shuffle_and_avoids_python_udfs(data):
    plan = get_physical_plan(data.gold_weekly)
    assert plan.count("Exchange") == 3
    (explode_stage,) = (
        stage
        for stage in plan.split("Exchange")
        if re.search(r"Generate .*\[offset", stage)
    )
    assert (
        len(
            re.findall(
                r"HashAggregate\(keys=\[location\S+ observation_date", explode_stage
            )
        )
        == 2
    )
    assert not re.search("Python|Arrow|SinglePartition", plan)


def test_top_n_report_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(QUERIES["hottest_days"](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_snapshot_timestamp_filter_is_pushed_down(spark, sample_dir):
    plan = get_physical_plan(QUERIES["snapshot_as_of"](spark, sample_dir))
    assert "LessThanOrEqual(load_timestamp" in plan


def test_load_time_filter_prunes_older_partitions(spark):
    warehouse = create_scratch_warehouse(
        spark, bronze(spark, forecast("2025-01-01"), forecast("2025-03-05"))
    )
    plan = get_physical_plan(
        filter_by_load_time(warehouse.bronze.read(), after=parse_utc("2025-03-04"))
    )
    assert re.search(r"PartitionFilters: [^]]*load_week#\d+ >= 2025-03-03", plan)


def test_backfill_skips_files_and_documents_before_explode(spark):
    warehouse = create_scratch_warehouse(spark, bronze(spark, forecast("2025-01-01")))
    days_df = get_latest_between(
        warehouse.bronze.read(), HOURLY, date(2025, 1, 25), date(2025, 2, 3)
    )
    *_, pre_explode_plan = get_physical_plan(days_df).split("Generate")
    assert "exists(" in pre_explode_plan
    assert "GreaterThanOrEqual(last_hour,2025-01-25)" in pre_explode_plan
    assert "content" not in pre_explode_plan


def test_schema_inference_deduplicates_before_udf_and_smoothing_avoids_udfs(
    spark, sample_dir
):
    inference_plan = get_physical_plan(
        QUERIES["infer_landing_schema"](spark, sample_dir)
    )
    assert "partial_count" in inference_plan.split("MapInArrow")[1]
    smoothing_plan = get_physical_plan(
        QUERIES["smoothed_temperature"](spark, sample_dir)
    )
    assert not re.search("Python|Arrow", smoothing_plan)
