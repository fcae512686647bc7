"""Tests for the silver and gold transformations, using small inputs with hand-computed results."""

from datetime import date

import pytest

from tests.builders import (
    bronze,
    make_daily_block,
    make_date_range,
    make_document,
    forecast,
    make_df,
    make_hourly_block,
    make_hour_range,
    make_reading,
    parse_utc,
    write_tables,
)
from tests.comparison import parse_row_timestamp, rows
from vanehouse import schemas
from vanehouse.data_folder import DataFolder
from vanehouse.layers import gold, silver, spans
from vanehouse.layers.observations import observed_hours
from vanehouse.layers.series import DAILY, HOURLY
from vanehouse.monitoring.history import row_counts_by_load

DAY = "2025-03-01"


@pytest.fixture(scope="module")
def new_year(spark):
    """Build gold daily summaries from two documents; the second revises an hour to an invalid value."""
    original_block = make_hourly_block(
        [
            "2024-12-30T00:00",
            "2024-12-30T01:00",
            "2024-12-31T00:00",
            "2024-12-31T01:00",
        ],
        temperature=[50.0, 69.9, 70.0, 72.0],
        humidity=[40, 60, 50, 50],
        rain=[0.05, 0.054, 0.0, 0.0],
    )
    revised_block = make_hourly_block(
        ["2024-12-31T00:00", "2024-12-31T01:00", "2025-01-02T00:00"],
        temperature=[95.0, 131.0, -50.0],
        humidity=[110, 50, None],
        rain=[0.11, 0.5, None],
    )
    bronze_df = bronze(
        spark,
        make_document("2024-12-30T06:00:00", hourly=original_block),
        make_document("2024-12-31T06:00:00", hourly=revised_block),
    )
    return gold.build_daily_summaries(silver.get_latest_reports(bronze_df, HOURLY))


def get_latest_temperatures(bronze_df) -> list:
    latest_df = silver.get_latest_reports(bronze_df, HOURLY)
    return [
        value
        for _, value in rows(
            latest_df, "observation_timestamp", "temperature_fahrenheit"
        )
    ]


def test_daily_summaries_aggregate_valid_hours_and_classify_after_rounding(new_year):
    assert dict(zip(new_year.columns, zip(*rows(new_year)))) == {
        "location": ("Alder",) * 3,
        "observation_date": (date(2024, 12, 30), date(2024, 12, 31), date(2025, 1, 2)),
        "day_number": (1, 2, 3),
        "avg_temperature": (60.0, 95.0, -50.0),
        "min_temperature": (50.0, 95.0, -50.0),
        "max_temperature": (69.9, 95.0, -50.0),
        "temperature_range": (19.9, 0.0, 0.0),
        "temperature_category": ("Mild", "Very Hot", "Cool"),
        "temp_change_from_prev_day": (None, 35.0, -145.0),
        "avg_humidity": (50.0, 110.0, None),
        "min_humidity": (40, 110, None),
        "max_humidity": (60, 110, None),
        "total_precipitation": (0.1, 0.11, None),
        "is_hot_day": (False, True, False),
        "is_rainy_day": (False, True, False),
        "num_observations": (2, 1, 1),
    }


def test_year_boundary_splits_calendar_week_but_not_iso_week(new_year):
    monday = parse_row_timestamp("2024-12-30")
    assert rows(gold.build_weekly_summaries(new_year)) == [
        ("Alder", 2024, 1, monday, 77.5, 50.0, 95.0, 80.0, 0.21, 2),
        ("Alder", 2025, 1, monday, -50.0, -50.0, -50.0, None, None, 1),
    ]
    assert rows(gold.build_iso_weekly_summaries(new_year)) == [
        ("Alder", 2025, 1, monday, 35.0, -50.0, 95.0, 80.0, 0.21, 3)
    ]


def test_each_daily_fetch_adds_one_day_to_the_layers(spark):
    counts_df = row_counts_by_load(
        bronze(spark, *map(forecast, make_date_range(DAY, 30)))
    )
    counts = rows(counts_df, "bronze_rows", "silver_hourly_rows", "gold_daily_rows")
    assert [counts[0], counts[1], counts[-1]] == [
        (1, 168, 7),
        (2, 192, 8),
        (30, 864, 36),
    ]


def test_late_arriving_file_supersedes_daily_but_not_hourly_rows(spark):
    bronze_df = bronze(
        spark,
        forecast("2025-03-01", temperature=10.0, loaded="2025-03-20"),
        forecast("2025-03-02", temperature=20.0),
    )
    assert get_latest_temperatures(bronze_df) == [10.0] * 24 + [20.0] * 168
    daily_rows = rows(
        silver.get_latest_reports(bronze_df, DAILY),
        "forecast_date",
        "max_temperature_fahrenheit",
    )
    assert [max_temperature for _, max_temperature in daily_rows] == [10.0] * 7 + [20.0]


def test_snapshot_filters_by_load_timestamp(spark, tmp_path):
    documents = [
        forecast(DAY, temperature=10.0, loaded="2025-03-05", name="on time"),
        forecast(
            DAY, temperature=20.0, loaded="2025-03-05T00:00:00.000001", name="too late"
        ),
    ]
    data_folder = DataFolder(spark, write_tables(tmp_path, bronze_forecasts=documents))
    assert set(
        rows(data_folder.as_of(parse_utc("2025-03-05")).gold_daily, "avg_temperature")
    ) == {(10.0,)}
    assert set(rows(data_folder.gold_daily, "avg_temperature")) == {(20.0,)}


def test_partial_and_full_days_are_deduplicated_per_hour(spark):
    bronze_df = bronze(
        spark,
        make_document(
            f"{DAY}T01:00:00",
            hourly=make_hourly_block([f"{DAY}T01:00", f"{DAY}T23:30"], 1.0),
        ),
        make_document(
            f"{DAY}T02:00:00", hourly=make_hourly_block(make_hour_range(DAY), 2.0)
        ),
        make_document(
            f"{DAY}T03:00:00",
            hourly=make_hourly_block([f"{DAY}T02:00"] * 2, [3.0, None]),
        ),
    )
    assert get_latest_temperatures(bronze_df) == [2.0, 2.0, None] + [2.0] * 21 + [1.0]


def test_rejects_malformed_timestamps_that_concatenate_to_full_day(spark):
    # Synthetic timestamps, intentionally malformed.
    times = make_hour_range(DAY)
    times[3:5] = [f"{times[3]} {times[4]}", None]
    bronze_df = bronze(spark, make_document(DAY, hourly=make_hourly_block(times)))
    assert len(get_latest_temperatures(bronze_df)) == 22
    assert rows(silver.rejects(bronze_df, HOURLY), "position") == [(3,), (4,)]


def test_pads_short_arrays_and_rejects_invalid_records(spark):
    times = [f"{DAY}T00:00", "soon", f"{DAY}T02:00"]
    bronze_df = bronze(
        spark,
        make_document(
            DAY,
            name="ragged",
            hourly=make_hourly_block(times, [1.0, 2.0], humidity=[1, 2, 3, 4]),
        ),
        make_document(
            DAY,
            name="incomplete",
            hourly=make_hourly_block(make_hour_range(DAY), code=None),
        ),
        make_document(
            DAY,
            name="nameless",
            location=None,
            hourly=make_hourly_block(make_hour_range(DAY), code=None),
        ),
        make_document(DAY, name="empty", hourly=make_hourly_block([])),
        make_document(DAY, name="days only", daily=make_daily_block([DAY])),
    )
    assert get_latest_temperatures(bronze_df) == [1.0, None]
    expected = [
        ("days only", "hourly", -1, "missing_array", None),
        ("incomplete", "hourly", -1, "missing_array", None),
        ("nameless", "hourly", -1, "no_location", None),
        ("ragged", "hourly", 1, "bad_time", "soon"),
        ("ragged", "hourly", 3, "bad_time", None),
    ]
    assert (
        rows(silver.rejects(bronze_df, HOURLY), *schemas.REJECTS_SCHEMA.names)
        == expected
    )
    spans_df = silver.get_best_and_rejected_spans(bronze_df, HOURLY)
    assert (
        rows(spans.get_rejected_rows(spans_df, HOURLY), *schemas.REJECTS_SCHEMA.names)
        == expected
    )


def test_observed_hours_uses_earliest_valid_reading(spark):
    resent_reading = make_reading(
        3, f"{DAY}T10:15", 53.0, received_at=parse_utc("2025-03-09"), precipitation=-1.0
    )
    readings = [
        make_reading(1, f"{DAY}T10:00", 130.1),
        make_reading(4, f"{DAY}T10:15", 54.0),
        make_reading(5, f"{DAY}T10:45", 55.0),
        make_reading(6, f"{DAY}T10:00", 56.0, location=None),
        resent_reading,
        resent_reading,
    ]
    assert rows(observed_hours(make_df(spark, schemas.READINGS_SCHEMA, readings))) == [
        ("Alder", parse_row_timestamp(f"{DAY}T10:00"), 3, 53.0, None, None, 3)
    ]
