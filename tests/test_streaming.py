"""Streaming job tests for out-of-order data, duplicates, and batch replay after a crash."""

import time
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_document,
    forecast,
    make_df,
    make_hourly_block,
    make_hour_range,
    landed,
    make_log_line,
    make_reading,
    parse_utc,
)
from tests.comparison import assert_layers_match_rebuild, parse_row_timestamp, rows
from vanehouse import schemas
from vanehouse.layers.series import HOURLY
from vanehouse.plans import bronze, gold, pipeline
from vanehouse.plans.warehouse import create_scratch_warehouse
from vanehouse.sources import landing
from vanehouse.sources.tables import Table, create_work_table
from vanehouse.streaming import collectors, layers, readings, scores
from vanehouse.streaming.runner import StreamRunner

DAY = "2025-03-02"


class StreamingJobRunner:
    """Run a streaming job, restarting it from its checkpoint for each input batch."""

    def __init__(self, spark, folder: Path, job, *input_schemas):
        self.spark, self.job = spark, job
        self.checkpoint = folder / "checkpoint"
        self.inboxes = {
            str(folder / f"inbox-{i}"): schema for i, schema in enumerate(input_schemas)
        }

    def deliver(self, *batches: list[dict]) -> None:
        for (input_dir, schema), records in zip(self.inboxes.items(), batches):
            make_df(self.spark, schema, records).write.mode("append").parquet(input_dir)
        self._run()

    def replay_last_batch(self) -> None:
        """Simulate a crash between the last batch's write and checkpoint commit, then restart."""
        last_commit = max(path.name for path in self.checkpoint.glob("commits/[0-9]*"))
        for path in self.checkpoint.glob(f"commits/*{last_commit}*"):
            path.unlink()
        self._run()

    def _run(self) -> None:
        streams = (
            self.spark.readStream.schema(schema).parquet(input_dir)
            for input_dir, schema in self.inboxes.items()
        )
        self.job(*streams, runner=StreamRunner(str(self.checkpoint))).awaitTermination()
        assert not (self.checkpoint / "state").exists()


def list_partition_files(table: Table, partition_glob: str = "*") -> set[Path]:
    files = set(Path(table.path).glob(f"*={partition_glob}/*.parquet"))
    assert files
    return files


@pytest.fixture
def feed_of(spark, tmp_path):
    return partial(StreamingJobRunner, spark, tmp_path)


def test_file_is_written_to_bronze_or_quarantine_exactly_once(spark, feed_of):
    warehouse = create_scratch_warehouse(spark)
    runner = feed_of(
        partial(layers.landing_to_bronze, warehouse=warehouse),
        schemas.LANDING_FILES_SCHEMA,
    )
    runner.deliver([landed(forecast(DAY, temperature=10.0))])
    empty_file = landed(forecast(DAY, "Cedar")) | {"content": ""}
    runner.deliver(
        [
            landed(forecast(DAY, temperature=20.0)),
            landed(forecast(DAY, "Birch")),
            empty_file,
        ]
    )
    runner.replay_last_batch()
    bronze_rows = rows(
        warehouse.bronze.read(), "metadata.location", "raw_data.current.temperature_2m"
    )
    assert bronze_rows == [("Alder", 10.0), ("Birch", 50.0)]
    assert rows(warehouse.quarantine.read(), "file_path") == [
        (empty_file["file_path"],)
    ]


def test_stream_with_trigger_interval_keeps_ingesting_files(spark, tmp_path):
    warehouse = create_scratch_warehouse(spark)
    root = tmp_path / "landing"
    runner = StreamRunner(str(tmp_path / "checkpoint"), interval="100 milliseconds")
    query = layers.landing_to_bronze(
        landing.stream_folder(spark, str(root)), warehouse, runner
    )
    try:
        for expected_count, location in enumerate(["Alder", "Birch"], start=1):
            file = landed(forecast(DAY, location, name=f"{location}.json"))
            landing.restore_files(
                make_df(spark, schemas.LANDING_FILES_SCHEMA, [file]), str(root)
            )
            deadline = time.monotonic() + 120
            while (
                warehouse.bronze.read().count() < expected_count
                and time.monotonic() < deadline
            ):
                query.awaitTermination(0.2)
            assert warehouse.bronze.read().count() == expected_count
    finally:
        query.stop()


def test_folder_stream_does_not_lose_truncated_empty_or_hidden_files(spark, tmp_path):
    stream_warehouse = create_scratch_warehouse(spark)
    batch_warehouse = create_scratch_warehouse(spark)
    root = tmp_path / "landing"
    content = landed(forecast(DAY))["content"]
    # Truncate the content to simulate a collector that writes files non-atomically.
    initial_files = {
        "a/torn.json": content[:50],
        "a/empty.json": "",
        "_c/.whole.json": content,
    }
    for files in (initial_files, {}, dict.fromkeys(initial_files, content)):
        for name, text in files.items():
            (root / name).parent.mkdir(parents=True, exist_ok=True)
            (root / name).write_text(text)
        runner = StreamRunner(str(tmp_path / "progress"))
        stream_df = landing.stream_folder(spark, str(root))
        layers.landing_to_bronze(stream_df, stream_warehouse, runner).awaitTermination()
        bronze.load_folder(batch_warehouse, str(root))
        columns = "source_file", "raw_data.hourly.time"
        assert rows(stream_warehouse.bronze.read(), *columns) == rows(
            batch_warehouse.bronze.read(), *columns
        )
    assert stream_warehouse.bronze.read().count() == 3
    assert rows(stream_warehouse.quarantine.read(), "file_path") == [
        ("a/empty.json",),
        ("a/torn.json",),
    ]


def test_batch_rewrites_only_changed_gold_partitions(spark, feed_of):
    warehouse = create_scratch_warehouse(spark)
    runner = feed_of(
        partial(layers.landing_to_gold, warehouse=warehouse),
        schemas.LANDING_FILES_SCHEMA,
    )
    runner.deliver(
        [landed(forecast(day)) for day in ("2025-01-06", "2025-03-10", "2025-05-05")]
    )
    unaffected_files = [
        list_partition_files(table, "2025-0[15]-01")
        for table in (warehouse.gold_daily, warehouse.gold_weekly)
    ]
    revision = make_document(
        "2025-03-11T06:00:00", hourly=make_hourly_block(["2025-03-12T00:00"], 74.0)
    )
    runner.deliver([landed(revision), landed(forecast("2025-03-10", "Birch"))])
    assert_layers_match_rebuild(warehouse)
    assert unaffected_files[0] < list_partition_files(warehouse.gold_daily)
    assert unaffected_files[1] < list_partition_files(warehouse.gold_weekly)


@pytest.mark.parametrize("remedy", ["refresh", "restart"])
def test_recovers_from_interrupted_batch_of_late_files(
    spark, feed_of, monkeypatch, remedy
):
    def simulate_crash(*_):
        raise OSError("the machine was lost")

    warehouse = create_scratch_warehouse(spark)
    runner = feed_of(
        partial(layers.landing_to_gold, warehouse=warehouse),
        schemas.LANDING_FILES_SCHEMA,
    )
    runner.deliver([landed(forecast(DAY))])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(gold, "amend", simulate_crash)
        runner.deliver([landed(forecast("2025-01-01"))])
    if remedy == "refresh":
        pipeline.refresh(warehouse)
    else:
        runner.deliver([])
    assert warehouse.gold_daily.read().count() == 14
    assert_layers_match_rebuild(warehouse)


def test_out_of_order_report_does_not_overwrite_newer_report(spark, feed_of):
    warehouse = create_scratch_warehouse(spark)
    job = partial(layers.bronze_to_silver, warehouse=warehouse, series=[HOURLY])
    runner = feed_of(job, schemas.BRONZE_SCHEMA)
    times = [f"{DAY}T00:00", f"{DAY}T01:00", "soon"]
    runner.deliver(
        [make_document(f"{DAY}T06:00:00", hourly=make_hourly_block(times[:1], [None]))]
    )
    runner.deliver(
        [make_document(f"{DAY}T05:00:00", hourly=make_hourly_block(times, 5.0))]
    )
    runner.replay_last_batch()
    silver_rows = rows(
        warehouse.silver_hourly.read(),
        "observation_timestamp",
        "temperature_fahrenheit",
    )
    assert silver_rows == [
        (parse_row_timestamp(times[0]), None),
        (parse_row_timestamp(times[1]), 5.0),
    ]
    assert rows(warehouse.rejects.read(), "time_text") == [("soon",)]


def test_gold_drops_invalidated_days_and_renumbers_after_late_data(spark, feed_of):
    warehouse = create_scratch_warehouse(spark)
    runner = feed_of(
        partial(layers.landing_to_gold, warehouse=warehouse),
        schemas.LANDING_FILES_SCHEMA,
    )
    runner.deliver([landed(forecast("2025-02-26", temperature=30.0))])
    late_forecast = forecast("2025-01-01")
    invalid_forecast = forecast("2025-03-01", temperature=-999.0)
    runner.deliver([landed(late_forecast), landed(invalid_forecast)])
    runner.replay_last_batch()
    assert_layers_match_rebuild(warehouse)
    daily_rows = rows(warehouse.gold_daily.read(), "observation_date", "day_number")
    assert daily_rows[-1] == (date(2025, 2, 28), 10)


def test_log_lines_are_deduplicated_across_batches(spark, feed_of):
    status_table = create_work_table(spark, collectors.COLLECTOR_STATUS_LAYOUT)
    job = partial(
        collectors.watch_failures,
        seen=create_work_table(spark, collectors.SEEN_ENTRIES_LAYOUT),
    )
    runner = feed_of(partial(job, status=status_table), schemas.AUDIT_LINES_SCHEMA)
    runner.deliver([make_log_line(1, f"{DAY}T06:00:00", "Network connection failed")])
    assert rows(status_table.read(), "attempts", "is_failing") == [(1, True)]
    duplicate_line = make_log_line(2, f"{DAY}T06:00:00", "Network connection failed")
    runner.deliver(
        [
            duplicate_line,
            make_log_line(3, f"{DAY}T07:00:00"),
            duplicate_line | {"line_no": 4, "line_text": ""},
        ]
    )
    runner.replay_last_batch()
    assert rows(status_table.rows()) == [
        (
            "north",
            parse_row_timestamp(DAY).date(),
            2,
            1,
            parse_row_timestamp(f"{DAY}T07:00"),
            False,
        )
    ]


def test_very_late_reading_is_counted_once_in_each_of_its_four_windows(spark, feed_of):
    windows_table = create_work_table(spark, readings.WINDOWS_LAYOUT)
    job = partial(
        readings.summarise_windows,
        seen=create_work_table(spark, readings.SEEN_READINGS_LAYOUT),
    )
    runner = feed_of(partial(job, windows=windows_table), schemas.READINGS_SCHEMA)
    first_reading = make_reading(1, f"{DAY}T06:00", 10.0)
    runner.deliver([first_reading, make_reading(2, "2026-01-01T00:00", 0.0)])
    unaffected_files = list_partition_files(windows_table, "2025-12-29")
    runner.deliver([first_reading, make_reading(3, f"{DAY}T05:45", 20.0)])
    runner.replay_last_batch()
    assert unaffected_files < list_partition_files(windows_table)
    summaries = rows(
        windows_table.read(), "window_start", "readings", "avg_temperature"
    )
    assert summaries[0][0] == parse_row_timestamp("2025-03-01T06:00")
    assert [row[1:] for row in summaries[:5]] == [
        (1, 20.0),
        *[(2, 15.0)] * 3,
        (1, 10.0),
    ]


def test_late_reading_merges_episodes_across_week_boundary(spark, feed_of):
    episodes_table = create_work_table(spark, readings.HEAT_EPISODES_LAYOUT)
    hot_readings_table = create_work_table(spark, readings.HOT_READINGS_LAYOUT)
    job = partial(
        readings.watch_heat, hot_readings=hot_readings_table, episodes=episodes_table
    )
    runner = feed_of(job, schemas.READINGS_SCHEMA)
    birch_reading = make_reading(9, "2025-03-03T01:00", 99.0, location="Birch")
    runner.deliver(
        [
            make_reading(1, f"{DAY}T20:00", 95.0),
            make_reading(2, "2025-03-03T08:00", 97.0),
            birch_reading,
        ]
    )
    assert episodes_table.read().count() == 3
    runner.deliver(
        [make_reading(3, "2025-03-03T02:00", 130.0)] * 2 + [make_reading(4, DAY, 94.9)]
    )
    runner.replay_last_batch()
    assert rows(episodes_table.rows()) == [
        (
            "Alder",
            parse_row_timestamp(f"{DAY}T20:00"),
            parse_row_timestamp("2025-03-03T08:00"),
            3,
            130.0,
        ),
        (
            "Birch",
            parse_row_timestamp("2025-03-03T01:00"),
            parse_row_timestamp("2025-03-03T01:00"),
            1,
            99.0,
        ),
    ]


def test_late_hot_reading_does_not_rewrite_other_week_partitions(spark, feed_of):
    episodes_table = create_work_table(spark, readings.HEAT_EPISODES_LAYOUT)
    job = partial(
        readings.watch_heat,
        hot_readings=create_work_table(spark, readings.HOT_READINGS_LAYOUT),
    )
    runner = feed_of(partial(job, episodes=episodes_table), schemas.READINGS_SCHEMA)
    runner.deliver(
        [make_reading(month, f"2025-0{month}-15T12:00", 96.0) for month in (1, 3, 5)]
    )
    unaffected_files = list_partition_files(episodes_table, "2025-0[15]-*")
    runner.deliver([make_reading(9, "2025-03-15T06:00", 99.0)])
    assert rows(episodes_table.read(), "start_time", "readings")[1] == (
        parse_row_timestamp("2025-03-15T06:00"),
        2,
    )
    assert (
        episodes_table.read().count() == 3
        and unaffected_files < list_partition_files(episodes_table)
    )


def test_superseding_report_or_reading_retracts_previous_score(spark, feed_of):
    scores_table = create_work_table(spark, scores.DAILY_SCORES_LAYOUT)
    best_table = create_work_table(spark, scores.BEST_PER_HOUR_LAYOUT)
    job = partial(scores.score_forecasts, best=best_table, scores=scores_table)
    runner = feed_of(job, schemas.BRONZE_SCHEMA, schemas.READINGS_SCHEMA)
    runner.deliver(
        [forecast("2025-03-01"), forecast("2025-03-01", "Birch")],
        [
            make_reading(1, f"{DAY}T10:30", 47.0),
            make_reading(2, f"{DAY}T10:30", 52.0, location="Birch"),
        ],
    )
    assert rows(scores_table.read(), "location", "bias") == [
        ("Alder", 3.0),
        ("Birch", -2.0),
    ]
    invalid_forecast = make_document(
        "2025-03-01T18:00:00",
        "Birch",
        hourly=make_hourly_block([f"{DAY}T10:00"], 200.0),
    )
    runner.deliver([invalid_forecast], [make_reading(3, f"{DAY}T10:00", 54.0)])
    runner.replay_last_batch()
    assert rows(scores_table.rows()) == [
        ("Alder", parse_row_timestamp(DAY).date(), 1, -4.0, 4.0)
    ]


@pytest.fixture
def scoring(spark, feed_of):
    """Return the scoring job's runner, best-per-hour table, and daily scores table."""
    best_table = create_work_table(spark, scores.BEST_PER_HOUR_LAYOUT)
    scores_table = create_work_table(spark, scores.DAILY_SCORES_LAYOUT)
    job = partial(scores.score_forecasts, best=best_table, scores=scores_table)
    return (
        feed_of(job, schemas.BRONZE_SCHEMA, schemas.READINGS_SCHEMA),
        best_table,
        scores_table,
    )


def make_day_ahead_document(fetch_time, temperature, location="Alder", times=None):
    """Build a forecast document fetched the day before DAY, covering all of DAY by default."""
    hourly_block = make_hourly_block(
        make_hour_range(DAY) if times is None else times, temperature
    )
    return make_document(f"2025-03-01T{fetch_time}:00", location, hourly=hourly_block)


def test_scoring_stores_best_full_day_forecast_as_one_row(scoring):
    runner, best_table, scores_table = scoring
    runner.deliver(
        [
            make_day_ahead_document("06:00", 10.0),
            make_day_ahead_document("07:00", 20.0),
        ],
        [],
    )
    assert best_table.read().count() == 1
    revision = make_day_ahead_document("08:00", [50.0 + hour for hour in range(24)])
    observations = [
        make_reading(1, f"{DAY}T00:10", 52.0),
        make_reading(2, f"{DAY}T23:50", 69.0),
    ]
    runner.deliver(
        [revision, revision, make_day_ahead_document("05:00", 30.0)], observations * 2
    )
    runner.replay_last_batch()
    assert best_table.read().count() == 1 + len(observations)
    assert rows(scores_table.rows(), "hours", "bias", "mae") == [(2, 1.0, 3.0)]


def test_irregular_and_duplicate_forecasts_are_resolved_per_hour(scoring):
    runner, _, scores_table = scoring
    first_hours = make_hour_range(DAY)[:2]
    # Each test location is named after the edge case its forecasts cover.
    locations = ["Single", "Short", "Twice", "Tied", "Unnamed", "Empty", None]
    first_batch = [
        make_day_ahead_document("05:00", 90.0, "Single", first_hours[:1]),
        make_day_ahead_document("07:00", 54.0, "Single", first_hours[1:]),
        make_day_ahead_document("07:00", [51.0], "Short"),
        make_day_ahead_document(
            "06:00",
            [90.0] * 25 + [52.0] * 24,
            "Twice",
            [*make_hour_range(DAY), None] * 2,
        ),
        make_day_ahead_document("06:00", [56.0, None], "Tied"),
        make_day_ahead_document("06:00", [56.0, 50.0], "Unnamed")
        | {"source_file": None},
        make_day_ahead_document("06:00", [50.0, 60.0], "Unnamed")
        | {"source_file": None},
    ]
    second_batch = [
        make_day_ahead_document("06:00", 52.0, "Single"),
        make_day_ahead_document("06:00", 90.0, "Short"),
        make_day_ahead_document("06:00", [50.0, 58.0], "Tied"),
        make_day_ahead_document("06:00", 90.0, "Empty", []),
        make_day_ahead_document("06:00", 90.0, None),
    ]
    observations = [
        make_reading(1, hour, 50.0, location=location)
        for location in locations
        for hour in first_hours
    ]
    runner.deliver(first_batch, observations)
    runner.deliver(second_batch, observations)
    assert rows(scores_table.rows(), "location", "hours", "bias") == [
        ("Short", 1, 1.0),
        ("Single", 2, 3.0),
        ("Tied", 2, 7.0),
        ("Twice", 2, 2.0),
        ("Unnamed", 2, 8.0),
    ]


def test_scoring_resumes_from_table_with_only_hourly_rows(spark, scoring):
    runner, best_table, scores_table = scoring
    report = {
        "ingestion_timestamp": "2025-03-01T07:00:00",
        "temperature_fahrenheit": 56.0,
    }
    hourly_row = {
        "location": "Alder",
        "observation_timestamp": parse_utc(f"{DAY}T10:00"),
        "forecast": report,
    }
    existing_df = make_df(spark, best_table.layout.schema, [hourly_row]).drop(
        "whole_day"
    )
    existing_df.write.parquet(f"{best_table.path}/observation_week=2025-02-24")
    observations = [
        make_reading(1, f"{DAY}T10:00", 50.0),
        make_reading(2, f"{DAY}T11:00", 50.0),
    ]
    runner.deliver([make_day_ahead_document("06:00", 52.0)], observations)
    assert rows(scores_table.rows(), "hours", "bias") == [(2, 4.0)]
