"""Pipeline integration tests: reruns, late-arriving files and failure recovery."""

import shutil
from datetime import date
from pathlib import Path
from random import Random

import pytest

from tests import odd_tables
from tests.builders import make_date_range, forecast, make_df, landed, parse_utc
from tests.comparison import assert_layers_match_rebuild, rows
from vanehouse import schemas
from vanehouse.layers.series import DAILY, HOURLY
from vanehouse.monitoring.integrity import count_discrepancies
from vanehouse.plans import bronze, gold, pipeline, silver, upkeep
from vanehouse.plans.warehouse import HOURLY_GRAIN_SETTING, Warehouse
from vanehouse.session import overridden
from vanehouse.sources.drift import extract_undeclared_values
from vanehouse.sources.tables import Merge, Table

FIRST_FILES = [
    landed(forecast("2025-01-06", temperature=10.0)),
    landed(forecast("2025-03-03", temperature=30.0)),
]
LATER_FILES = [
    landed(forecast("2025-03-01", temperature=20.0)),
    landed(forecast("2025-03-08", temperature=999.0)),
    landed(forecast("2025-03-08", "Birch", temperature=40.0)),
]


def refresh(warehouse: Warehouse, files: list[dict], **options) -> None:
    pipeline.refresh(
        warehouse,
        make_df(warehouse.spark, schemas.LANDING_FILES_SCHEMA, files),
        **options,
    )


def load_and_count_documents(warehouse: Warehouse, landing_dir: Path, **options) -> int:
    bronze.load_folder(warehouse, str(landing_dir), **options)
    return warehouse.bronze.read().count()


def die(*_) -> None:
    raise OSError("the machine was lost")


def list_data_files(warehouse: Warehouse, dir_glob: str = "*/*") -> set[Path]:
    return set(Path(warehouse.root).glob(f"{dir_glob}/*.parquet"))


@pytest.fixture(scope="module")
def built_once(spark, tmp_path_factory) -> str:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    refresh(warehouse, FIRST_FILES, run_time=parse_utc("2025-03-04"))
    return warehouse.root


@pytest.fixture
def warehouse(spark, built_once, tmp_path) -> Warehouse:
    """A per-test copy of the warehouse preloaded with FIRST_FILES."""
    return Warehouse(spark, str(shutil.copytree(built_once, tmp_path / "warehouse")))


def test_incremental_refresh_matches_rebuild_and_skips_unaffected_weeks(warehouse):
    january_files = list_data_files(warehouse, "silver_hourly/*=2025-01-06")
    refresh(warehouse, LATER_FILES)
    assert_layers_match_rebuild(warehouse)
    assert warehouse.bronze.read().count() == 5
    assert january_files and january_files <= list_data_files(warehouse)


def test_edge_case_documents_in_random_batches_match_single_load(warehouse):
    rng = Random(8)
    files = [
        landed(doc)
        for doc in odd_tables.generate_documents(make_date_range("2025-03-01", 5), rng)
    ]
    rng.shuffle(files)
    for start in range(3):
        refresh(warehouse, files[start::3] + files[:5])
    assert warehouse.bronze.read().count() == len(FIRST_FILES) + len(files)
    assert_layers_match_rebuild(warehouse)


def test_rerun_writes_nothing_even_if_source_file_changed(warehouse):
    files_before = list_data_files(warehouse)
    refresh(
        warehouse, [FIRST_FILES[0], landed(forecast("2025-03-03", temperature=77.0))]
    )
    assert list_data_files(warehouse) == files_before


def test_new_load_is_detected_after_clock_moves_backwards(warehouse):
    refresh(warehouse, LATER_FILES, run_time=parse_utc("2020-01-01"), only=["bronze"])
    assert silver.get_pending_documents(
        warehouse, HOURLY, warehouse.bronze.read()
    ).count() == len(LATER_FILES)


def test_malformed_file_is_quarantined_and_loaded_once_repaired(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    content = LATER_FILES[0]["content"]
    landing_dir.mkdir()
    # Deliberately truncate the JSON so that it fails to parse.
    (landing_dir / "late.json").write_text(content[:50])
    assert [load_and_count_documents(warehouse, landing_dir) for _ in range(2)] == [
        2,
        2,
    ]
    quarantined = rows(warehouse.quarantine.read(), "file_path", "content")
    assert quarantined == [("late.json", content[:50])]
    (landing_dir / "late.json").write_text(content)
    assert load_and_count_documents(warehouse, landing_dir) == 3


def test_load_since_date_defers_earlier_partitions_to_later_load(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    for folder in [
        "north/year=2025/month=02/day=28",
        "year=2025/month=03/day=01",
        "undated",
    ]:
        (landing_dir / folder).mkdir(parents=True)
        (landing_dir / folder / "forecast.json").write_text("{}")
    counts = [
        load_and_count_documents(warehouse, landing_dir, since=date(2025, 3, 1))
        for _ in range(2)
    ]
    assert counts == [4, 4]
    assert load_and_count_documents(warehouse, landing_dir) == 5


@pytest.mark.parametrize("stage", ["silver_hourly", "gold"])
def test_stopped_run_resumes_from_stored_tables_only(spark, warehouse, stage):
    gold_files_before = list_data_files(warehouse, "gold_*/*")
    with pytest.raises(pipeline.RunStopped):
        refresh(warehouse, LATER_FILES, on_stage=pipeline.stop_before(stage))
    assert list_data_files(warehouse, "gold_*/*") == gold_files_before
    pipeline.refresh(Warehouse(spark, warehouse.root))
    assert warehouse.bronze.read().count() == 5
    assert_layers_match_rebuild(warehouse)


def test_refresh_recovers_from_interrupted_partition_swap(warehouse, monkeypatch):
    def fail_during_partition_swap(*_):
        shutil.rmtree(f"{warehouse.silver_hourly.path}/observation_week=2025-03-03")
        raise OSError("the machine was lost")

    with monkeypatch.context() as patch, pytest.raises(
        pipeline.StageFailedError
    ) as exc_info:
        patch.setattr(Merge, "keep_newest", fail_during_partition_swap)
        refresh(warehouse, LATER_FILES)
    assert exc_info.value.stage == "silver_hourly"
    assert exc_info.value.skipped == ["silver_daily", "gold"]
    pipeline.refresh(warehouse)
    assert_layers_match_rebuild(warehouse)


def test_missing_partitions_are_detected_and_full_refresh_restores_them(warehouse):
    shutil.rmtree(f"{warehouse.silver_hourly.path}/observation_week=2025-01-06")
    shutil.rmtree(warehouse.gold_daily.path)
    assert rows(count_discrepancies(warehouse)) == [
        ("gold_daily", 7, 0),
        ("gold_weekly", 0, 2),
        ("silver_daily", 0, 0),
        ("silver_hourly", 168, 0),
    ]
    pipeline.refresh(warehouse, full=True)
    assert_layers_match_rebuild(warehouse)


def test_full_refresh_applies_changed_validation_rule_to_existing_rows(
    warehouse, monkeypatch
):
    monkeypatch.setattr("vanehouse.functions.weather.TEMPERATURE_RANGE", (20, 130))
    pipeline.refresh(warehouse, full=True)
    assert set(rows(warehouse.gold_weekly.read(), "weekly_avg_temperature")) == {
        (30.0,)
    }


def test_incremental_refresh_completes_interrupted_full_refresh(warehouse, monkeypatch):
    monkeypatch.setattr("vanehouse.functions.weather.TEMPERATURE_RANGE", (20, 130))
    with monkeypatch.context() as patch, pytest.raises(pipeline.StageFailedError):
        patch.setattr(Merge, "keep_newest", die)
        pipeline.refresh(warehouse, full=True)
    pipeline.refresh(warehouse)
    assert set(rows(warehouse.gold_weekly.read(), "weekly_avg_temperature")) == {
        (30.0,)
    }


def test_refresh_recovers_from_interrupted_backfill(warehouse, monkeypatch):
    monkeypatch.setattr("vanehouse.functions.weather.TEMPERATURE_RANGE", (20, 130))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(gold, "revise", die)
        pipeline.backfill(warehouse, date(2025, 1, 1), date(2025, 1, 31))
    pipeline.refresh(warehouse)
    assert_layers_match_rebuild(warehouse)


def test_archiving_recovers_from_failure_and_skips_documents_pending_for_silver(
    warehouse, monkeypatch
):
    outdated = landed(
        forecast("2025-03-03", name="outdated.json") | {"raw_data": {"new": 1}}
    )
    refresh(warehouse, [outdated])
    refresh(warehouse, LATER_FILES, only=["bronze"])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace", die)
        upkeep.archive_superseded(warehouse)
    upkeep.archive_superseded(warehouse)
    refresh(warehouse, [outdated])
    archived = rows(warehouse.archive.read(), "source_file", "content")
    assert archived == [("outdated.json", outdated["content"])]
    assert warehouse.bronze.read().count() == 5
    assert_layers_match_rebuild(warehouse)


def test_retracting_load_rolls_back_all_layers(warehouse):
    refresh(warehouse, LATER_FILES[:2], run_time=parse_utc("2025-03-08T23:59:59"))
    refresh(warehouse, LATER_FILES[2:], run_time=parse_utc("2025-03-09"))
    for _ in range(2):
        upkeep.retract_loads(warehouse, date(2025, 3, 5), date(2025, 3, 8))
        assert (
            warehouse.bronze.read().count(),
            warehouse.withdrawn.read().count(),
        ) == (3, 2)
    assert_layers_match_rebuild(warehouse)
    assert set(rows(warehouse.gold_daily.read(), "avg_temperature")) == {
        (10.0,),
        (30.0,),
        (40.0,),
    }


def test_retracting_revision_restores_archived_version(warehouse):
    revision = landed(forecast("2025-01-06", temperature=77.0, name="revision.json"))
    refresh(warehouse, [revision], run_time=parse_utc("2025-03-08"))
    upkeep.archive_superseded(warehouse)
    upkeep.retract_loads(warehouse, date(2025, 3, 8), date(2025, 3, 8))
    assert warehouse.bronze.read().count() == warehouse.archive.read().count() == 1
    assert set(rows(warehouse.gold_daily.read(), "avg_temperature")) == {
        (10.0,),
        (30.0,),
    }


def test_undeclared_fields_can_be_read_back_from_bronze(warehouse):
    content = """{
        "Metadata": {"location": "a\\u00e9\\n"}, "twice": 1, "twice": 1, "none": [{}, [], null],
        "raw_data": {"daily": {"time": ["2025-03-01", {"odd": true}], "sun": [null, [1.5], "2"]}}
    }"""
    refresh(warehouse, [LATER_FILES[0] | {"content": content}], only=["bronze"])
    assert rows(
        extract_undeclared_values(warehouse.bronze.read()).drop("source_file")
    ) == [
        ("Metadata.location", "string", "aé\n", None, None),
        ("raw_data.daily.sun[1][0]", "number", None, 1.5, None),
        ("raw_data.daily.sun[2]", "string", "2", None, None),
        ("raw_data.daily.time[1].odd", "boolean", None, None, True),
        ("twice", "number", None, 1.0, None),
    ]


def test_backfill_updates_only_requested_dates_within_weekly_partitions(warehouse):
    refresh(warehouse, LATER_FILES, only=["bronze"])
    silver.backfill(
        warehouse, warehouse.bronze.read(), date(2025, 3, 2), date(2025, 3, 8)
    )
    alder_df = warehouse.silver_hourly.read().filter("location = 'Alder'")
    march_df = alder_df.filter("month(observation_date) = 3")
    temperature_by_date = dict(
        rows(march_df, "observation_date", "temperature_fahrenheit")
    )
    assert {day.day: value for day, value in temperature_by_date.items()} == {
        2: 20.0,
        **dict.fromkeys([3, 4, 5, 6, 7, 9], 30.0),
        8: 999.0,
    }
    with pytest.raises(ValueError, match="after its end"):
        silver.backfill(
            warehouse, warehouse.bronze.read(), date(2025, 3, 2), date(2025, 3, 1)
        )


def test_daily_partitioning_persists_and_load_rewrites_only_affected_days(
    spark, tmp_path
):
    with overridden(spark, {HOURLY_GRAIN_SETTING: "day"}):
        refresh(Warehouse(spark, str(tmp_path)), FIRST_FILES[1:])
    reopened = Warehouse(spark, str(tmp_path))
    friday_partition = "silver_hourly/observation_day=2025-03-07"
    (untouched_file,) = list_data_files(reopened, friday_partition)

    documents_df = make_df(
        spark, schemas.BRONZE_SCHEMA, [forecast("2025-03-08", temperature=40.0)]
    )
    reopened.bronze.append(documents_df)
    update = silver.SilverUpdate(reopened, HOURLY, documents_df)
    update.apply()
    silver.SilverUpdate(reopened, DAILY, documents_df).apply()
    gold.amend(reopened, update.partitions, documents_df.select("metadata.location"))
    assert update.partitions == set(make_date_range("2025-03-08", 7))
    assert_layers_match_rebuild(reopened)

    pipeline.backfill(reopened, date(2025, 3, 9), date(2025, 3, 10))
    assert list_data_files(reopened, friday_partition) == {untouched_file}
    assert_layers_match_rebuild(reopened)


def test_grain_setting_preserves_existing_partitioning_and_rejects_unknown_values(
    spark, built_once
):
    with overridden(spark, {HOURLY_GRAIN_SETTING: "day"}):
        hourly_table = Warehouse(spark, built_once).silver_hourly
    assert hourly_table.partitions() == {"2025-01-06", "2025-03-03"}
    with overridden(spark, {HOURLY_GRAIN_SETTING: "hour"}), pytest.raises(ValueError):
        Warehouse(spark, built_once)
