"""Tests for the jobs' shuffles, sorts, broadcasts and memory usage. All data is synthetic."""

import re
import tracemalloc
from datetime import date
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests import builders
from tests.builders import bronze, forecast
from tests.comparison import assert_layers_match_rebuild, get_physical_plan, rows
from vanehouse.analytics import neighbours
from vanehouse.data_folder import DataFolder
from vanehouse.layers import bronze as bronze_layer
from vanehouse.operators import merge
from vanehouse.operators.joins import BROADCAST_LIMIT_SETTING
from vanehouse.plans import adopted, pipeline, queries, upkeep
from vanehouse.plans.warehouse import create_scratch_warehouse
from vanehouse.schemas import LANDING_FILES_SCHEMA
from vanehouse.session import overridden
from vanehouse.sources import files
from vanehouse.streaming.queries import stream_landing_to_gold


class Write(NamedTuple):
    path: str
    plan: str
    sorts: bool


@pytest.fixture
def writes(spark, monkeypatch):
    """Return a function listing a table's writes, each with its plan and whether the writer sorts."""
    original_save = DataFrameWriter.save
    recorded_writes = []

    def save_spy(writer, path):
        max_writers = writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        recorded_writes.append(
            Write(path, get_physical_plan(writer._df), sorts=max_writers == "0")
        )
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    return lambda table: [
        write for write in recorded_writes if re.search(f"/{table}(/|$)", write.path)
    ]


@pytest.fixture
def loads_dir(spark, tmp_path):
    """Return a directory with three weekly forecasts: one old, and two that overlap by two days."""
    bronze_df = bronze(
        spark, *map(forecast, ["2025-01-06", "2025-03-05", "2025-03-10"])
    )
    bronze_df.write.parquet(str(tmp_path / "bronze_forecasts.parquet"))
    return str(tmp_path)


def assert_only_touched_weeks_are_joined(merged_df):
    counts = dict(rows(merged_df.groupBy("action").count()))
    assert counts == {"inserted": 5 * 24, "updated": 2 * 24, "untouched": 12 * 24}
    assert re.search(r"untouched AS action.*\n.*FileScan", get_physical_plan(merged_df))


def test_gap_fill_iterations_do_not_broadcast_edges(spark, monkeypatch):
    original_materialize = neighbours.materialize_with
    plans = []

    def materialize_spy(frontier_df, aggregate):
        plans.append(get_physical_plan(frontier_df))
        return original_materialize(frontier_df, aggregate)

    monkeypatch.setattr(neighbours, "materialize_with", materialize_spy)
    location_chain = [(name, 0.4 * index, 0.0) for index, name in enumerate("abc")]
    locations_df = builders.table(
        spark, "location string, latitude double, longitude double", location_chain
    )
    daily_df = spark.sql(
        "SELECT 'a' location, DATE'2025-01-01' observation_date, 7D avg_temperature"
    )
    filled_df = neighbours.fill_from_neighbours(daily_df, locations_df)
    assert rows(filled_df, "location", "fill_round") == [("a", 0), ("b", 1), ("c", 2)]
    assert rows(filled_df, "avg_temperature") == [(pytest.approx(7),)] * 3
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans[1:])


@pytest.mark.parametrize(("limit", "parts"), [(10_000, 1), (80, 2), (0, 2)])
def test_archiving_avoids_shuffle_when_weekly_paths_fit_broadcast_limit(
    spark, writes, limit, parts
):
    days = ["2025-01-01", "2025-03-05"]
    documents = [
        forecast(day, name=f"{prefix}_{day}.json") for prefix in "ab" for day in days
    ]
    warehouse = create_scratch_warehouse(spark, bronze(spark, *documents))
    pipeline.refresh(warehouse, only=["silver_hourly", "silver_daily"])
    with overridden(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        upkeep.archive_superseded(warehouse)
    assert rows(warehouse.archive.read(), "source_file") == [
        (f"a_{day}.json",) for day in days
    ]
    assert rows(warehouse.bronze.read(), "source_file") == [
        (f"b_{day}.json",) for day in days
    ]
    archival_writes = writes("archived_forecasts") + writes("bronze_forecasts")[1:]
    assert len(archival_writes) == 2 * parts
    for write in archival_writes:
        assert not write.sorts
        assert ("hashpartitioning" in write.plan) == (limit == 0)


def test_write_files_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    ids_df = spark.newSession().range(200, numPartitions=1)
    original_map_in_arrow = type(ids_df).mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 5 * 2**20:
            raise MemoryError(f"A batch of {batch.nbytes} bytes")
        return batch

    def map_with_size_check(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(ids_df), "mapInArrow", map_with_size_check)
    landing_df = ids_df.selectExpr(
        "string(id) AS file_path", "repeat('x', 100000) AS content"
    )
    assert (
        rows(files.write_files(landing_df, str(tmp_path)), "write_error")
        == [(None,)] * 200
    )
    assert [path.stat().st_size for path in tmp_path.iterdir()] == [100_000] * 200


def test_retraction_does_not_shuffle_or_sort_retained_rows(spark, writes):
    warehouse = create_scratch_warehouse(
        spark, bronze(spark, forecast("2025-03-10"), forecast("2025-03-11"))
    )
    pipeline.refresh(warehouse)
    upkeep.retract_loads(warehouse, date(2025, 3, 11), date(2025, 3, 11))
    assert warehouse.bronze.read().count() == 1
    assert_layers_match_rebuild(warehouse)
    for table in ("silver_hourly", "silver_daily", "bronze_forecasts"):
        last_write = writes(table)[-1]
        assert not last_write.sorts
        assert "FileScan" in last_write.plan.split("Exchange")[0]


def test_guarded_merge_scales_partitions_with_row_count(
    spark, loads_dir, writes, monkeypatch
):
    monkeypatch.setattr(merge, "ROWS_PER_TASK", 24, raising=False)
    assert_only_touched_weeks_are_joined(queries.merge_hourly_guarded(spark, loads_dir))
    assert re.search(
        r"rangepartitioning\(observation_week.*, 9\)", writes("silver_hourly")[1].plan
    )


def test_forecasts_use_small_input_splits_unless_overridden(spark, loads_dir):
    session = spark.newSession()
    config_key = "spark.sql.files.maxPartitionBytes"
    assert DataFolder(session, loads_dir).silver_hourly.count() == 19 * 24
    assert session.conf.get(config_key) == "16m"
    session.conf.set(config_key, "64m")
    assert DataFolder(session, loads_dir).silver_daily.count() == 19
    assert session.conf.get(config_key) == "64m"


def test_hourly_rows_are_exploded_in_bounded_partitions_without_sort(
    spark, loads_dir, writes, monkeypatch
):
    monkeypatch.setattr(merge, "ROWS_PER_TASK", 72, raising=False)
    assert queries.silver_hourly(spark, loads_dir).count() == 19 * 24
    (write,) = writes("silver_hourly")
    assert not write.sorts and "Sort" not in write.plan.split("Generate")[0]
    assert re.search(r"rangepartitioning\(observation_date.*, 7\)", write.plan)


def test_initial_load_writes_unordered_documents_without_shuffle(spark, writes):
    mondays = builders.make_date_range("2024-01-01", 280)[::7]
    bronze_df = bronze(spark, *map(forecast, mondays[::2] + mondays[1::2])).coalesce(1)
    bronze_table = create_scratch_warehouse(spark, bronze_df).bronze
    assert bronze_table.partitions() == set(mondays)
    assert rows(bronze_table.read(), "source_file") == rows(bronze_df, "source_file")
    (write,) = writes("bronze_forecasts")
    assert "Exchange" not in write.plan


def test_refresh_writes_parsed_files_without_extra_shuffle(spark, writes):
    warehouse = create_scratch_warehouse(spark)
    landing_df = spark.createDataFrame(
        [builders.landed(forecast("2025-03-10"))], LANDING_FILES_SCHEMA
    )
    pipeline.refresh(warehouse, landing_df, only=["bronze"])
    assert rows(warehouse.bronze.read(), "source_file") == rows(landing_df, "file_path")
    (write,) = writes("bronze_forecasts")
    assert not write.sorts and "Exchange" not in write.plan


@pytest.mark.parametrize(("size", "counts"), [(10, [256, 2]), (2**20, [4] * 64 + [2])])
def test_chunks_hold_fewer_files_when_files_are_large(size, counts):
    listing = [{"file_path": str(index), "size": size} for index in range(258)]
    chunks = list(files._chunk_by_size(listing))
    assert [len(chunk) for chunk in chunks] == counts
    assert [file for chunk in chunks for file in chunk] == listing


def test_iter_records_does_not_copy_entire_batch():
    batch = pa.record_batch({"content": [b"x" * 4000] * 5000})
    tracemalloc.start()
    try:
        assert (
            sum(len(record["content"]) for record in files._iter_records([batch]))
            == 20_000_000
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < batch.nbytes / 5


def test_upsert_does_not_shuffle_hourly_rows_in_untouched_weeks(
    spark, loads_dir, writes
):
    assert_only_touched_weeks_are_joined(queries.merge_upsert_hourly(spark, loads_dir))
    target_write = writes("silver_hourly")[0]
    assert (
        not target_write.sorts
        and "Exchange" not in target_write.plan.split("Generate")[0]
    )


def test_stream_to_gold_writes_bronze_without_shuffle_or_sort(spark, tmp_path, writes):
    landing_df = spark.createDataFrame(
        [builders.landed(forecast("2025-03-10"))], LANDING_FILES_SCHEMA
    )
    landing_df.write.parquet(str(tmp_path / "landing_files.parquet"))
    assert stream_landing_to_gold(spark, str(tmp_path)).count() == 7
    (write,) = writes("bronze_forecasts")
    assert not write.sorts and "Exchange" not in write.plan


def test_catalog_upsert_scales_partitions_with_table_size(
    spark, loads_dir, monkeypatch
):
    original_rewrite, plans = adopted._rewrite, []

    def rewrite_spy(name, merged_df):
        plans.append(get_physical_plan(merged_df))
        original_rewrite(name, merged_df)

    monkeypatch.setattr(adopted, "_rewrite", rewrite_spy)
    monkeypatch.setattr(merge, "ROWS_PER_TASK", 48, raising=False)
    weekly_df = queries.catalog_refresh(spark, loads_dir)
    assert rows(weekly_df, "silver_hourly_rows") == [(120,), (168,), (168,)]
    _, join_inputs = plans[0].split("SortMergeJoin")
    assert re.findall(
        r"hashpartitioning\(\S+ observation_timestamp\S+ (\d+)", join_inputs
    ) == ["7", "7"]


def test_refresh_finds_latest_load_with_one_scan_of_latest_week(spark, monkeypatch):
    original_lookup = bronze_layer._moment
    scanned_row_counts = []

    def lookup_spy(df, aggregate):
        scanned_row_counts.append(df.count())
        return original_lookup(df, aggregate)

    monkeypatch.setattr(bronze_layer, "_moment", lookup_spy)
    bronze_df = bronze(
        spark, *map(forecast, ["2025-01-06", "2025-03-05", "2025-03-10"])
    )
    warehouse = create_scratch_warehouse(spark, bronze_df)
    stages = ["silver_hourly", "silver_daily"]
    pipeline.refresh(warehouse, only=stages)
    assert [warehouse.progress(stage) for stage in stages] == [
        builders.parse_utc("2025-03-10T06:00")
    ] * 2
    assert scanned_row_counts == [1]


def test_watermark_handles_archived_duplicate_and_null_timestamp_loads(spark, writes):
    warehouse = create_scratch_warehouse(spark)
    stage = "silver_daily"
    pipeline.refresh(warehouse, only=[stage])
    warehouse.bronze.append(
        bronze(spark, forecast("2025-04-01") | {"load_timestamp": None})
    )
    pipeline.refresh(warehouse, only=[stage])
    assert warehouse.progress(stage) is None
    warehouse.bronze.append(bronze(spark, forecast("2025-01-06")))
    warehouse.archive.append(bronze(spark, *[forecast("2025-03-10")] * 2))
    for _ in range(2):
        pipeline.refresh(warehouse, only=[stage])
        assert warehouse.progress(stage) == builders.parse_utc("2025-03-10T06:00")
    assert warehouse.silver_daily.read().count() == 3 * 7
    assert len(writes(stage)) == 1
