"""Tests that compare approximate queries with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.builders import (
    bronze,
    make_document,
    make_hourly_block,
    make_hour_range,
    table,
)
from tests.comparison import rows
from vanehouse.analytics import analogs
from vanehouse.analytics.queries import analog_days, approx_temperature_quantiles
from vanehouse.data_folder import DataFolder
from vanehouse.layers.series import HOURLY
from vanehouse.layers.silver import get_latest_reports
from vanehouse.monitoring import capacity
from vanehouse.monitoring.queries import approx_busiest_locations, approx_distinct_hours
from vanehouse.plans.queries import hourly_reports


def test_approx_distinct_hours_are_within_five_percent(spark, data_dir):
    keys_by_day = defaultdict(list)
    for load_timestamp, *key in rows(
        hourly_reports(spark, data_dir), "load_timestamp", *HOURLY.keys
    ):
        keys_by_day[load_timestamp.date()].append(tuple(key))
    estimates = rows(approx_distinct_hours(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (day, len(keys)) for day, keys in keys_by_day.items()
    ]
    for day, _, day_hours, week_hours in estimates:
        week_keys = {
            key
            for offset in range(7)
            for key in keys_by_day.get(day - timedelta(days=offset), ())
        }
        assert day_hours == pytest.approx(len(set(keys_by_day[day])), rel=0.05)
        assert week_hours == pytest.approx(len(week_keys), rel=0.05)


def test_approx_quantiles_are_input_values_within_one_percent_rank_error(
    spark, data_dir
):
    regions = dict(rows(DataFolder(spark, data_dir).locations, "location", "region"))
    groups = defaultdict(list)
    reports = rows(
        hourly_reports(spark, data_dir), "temperature_fahrenheit", *HOURLY.keys
    )
    for value, location, hour in reports:
        if value is not None and -50 <= value <= 130:
            groups[
                regions.get(location) or "unknown", hour.date().replace(day=1)
            ].append(value)
    estimates = rows(approx_temperature_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(group) for key, group in groups.items()
    }
    for region, month, count, *values in estimates:
        sorted_values = groups[region, month]
        tolerance = 0.01 * count + 1
        for quantile, value in zip((0.05, 0.5, 0.95), values):
            min_rank = bisect_left(sorted_values, value) + 1
            max_rank = bisect_right(sorted_values, value)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def assert_finds_heavy_hitters(result_df, locations_df) -> None:
    counts = Counter(
        name for (name,) in rows(locations_df, "location") if name is not None
    )
    total, estimates = counts.total(), rows(result_df)
    assert {name for name, count in counts.items() if count >= 0.02 * total} <= {
        name for name, _, _ in estimates
    }
    for name, estimate, total_rows in estimates:
        assert total_rows == total
        assert counts[name] >= 0.01 * total
        assert estimate == pytest.approx(counts[name], abs=0.005 * total)


def test_approx_busiest_locations_finds_heavy_hitters(spark, data_dir):
    result_df = approx_busiest_locations(spark, data_dir)
    assert_finds_heavy_hitters(result_df, DataFolder(spark, data_dir).readings)


def test_finds_heavy_hitters_when_cardinality_exceeds_counter_capacity(spark):
    location_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 30 = 1 THEN 'warm' ELSE string(id) END"
    readings_df = spark.range(60_000, numPartitions=4).select(
        expr(location_expr).alias("location")
    )
    assert_finds_heavy_hitters(
        capacity.find_frequent_locations(readings_df), readings_df
    )


def assert_close_to_brute_force(result_df, days: list[tuple]) -> None:
    curves = {(location, day): np.array(curve) for location, day, curve in days}
    matches = defaultdict(list)
    for location, day, *match in rows(result_df):
        matches[location, day].append(match)
    is_close = []
    for target in dict(sorted(curves)).items():
        distances = {
            candidate: np.linalg.norm(curve - curves[target])
            for candidate, curve in curves.items()
            if candidate[1] < target[1]
        }
        nearest_distances, target_matches = sorted(distances.values())[:5], matches.pop(
            target, []
        )
        assert [rank for rank, *_ in target_matches] == list(
            range(1, len(nearest_distances) + 1)
        )
        assert [row[-1] for row in target_matches] == sorted(
            row[-1] for row in target_matches
        )
        for (_, location, day, distance), optimal_distance in zip(
            target_matches, nearest_distances
        ):
            assert distance == pytest.approx(distances.pop((location, day)))
            is_close.append(distance <= 1.1 * optimal_distance + 1e-9)
    assert not matches
    assert np.mean(is_close) >= 0.97


def test_analog_days_are_close_to_exact_nearest_neighbours(spark, data_dir):
    days = rows(analogs.get_complete_days(DataFolder(spark, data_dir).silver_hourly))
    assert_close_to_brute_force(analog_days(spark, data_dir), days)


@pytest.mark.parametrize("noise", [0.5, 20])
def test_find_analogs_handles_duplicate_curves_and_short_histories(
    spark, monkeypatch, noise
):
    monkeypatch.setattr(analogs, "_TILE_ROWS", 100)
    rng = np.random.default_rng(5)
    diurnal_cycle = np.sin(np.arange(24) * np.pi / 12)

    def make_curve() -> list[float]:
        if rng.random() < 1 / 3:
            return [71.3] * 24
        base_curve = rng.normal(60, 15) + rng.normal(8, 3) * diurnal_cycle
        return list(np.round(base_curve + rng.normal(0, noise, 24), 1))

    days = [
        (
            f"place {location_id}",
            date(2025, 1, 1) + timedelta(days=offset),
            make_curve(),
        )
        for location_id in range(100)
        for offset in range(rng.choice([1, 2, 3, 60, 60, 60]))
    ]
    input_df = table(
        spark, "location string, observation_date date, curve array<double>", days
    )
    assert_close_to_brute_force(analogs.find_analogs(input_df), days)


def test_complete_day_requires_24_valid_on_the_hour_values(spark):
    times = make_hour_range("2025-03-01", 3)
    values = [float(hour) for hour in range(72)]
    values[30], times[60] = 131.0, times[60].replace(":00", ":30")
    bronze_df = bronze(
        spark,
        make_document(
            "2025-03-01", hourly=make_hourly_block(times[::-1], values[::-1])
        ),
    )
    complete_days_df = analogs.get_complete_days(get_latest_reports(bronze_df, HOURLY))
    assert rows(complete_days_df) == [("Alder", date(2025, 3, 1), values[:24])]
