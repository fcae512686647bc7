"""Test timelines partitioned across many tasks against plain Python reference implementations."""

import random
from collections.abc import Iterator
from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from tests.builders import make_daily_block, make_document, table, write_tables
from tests.comparison import parse_row_timestamp, get_physical_plan, rows
from vanehouse.catalog import QUERIES
from vanehouse.operators import timelines
from vanehouse.operators.versions import as_of_join
from vanehouse.session import overridden


@pytest.fixture(autouse=True)
def many_tasks(spark, as_if_large, monkeypatch) -> Iterator[None]:
    monkeypatch.setattr(timelines, "ROWS_PER_TASK", 20)
    with overridden(spark, {"spark.sql.shuffle.partitions": "12"}):
        yield


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_is_split_into_small_window_partitions(spark, hot_key):
    events = [(hot_key if i % 2 else i, i) for i in range(1200)]
    bucketed_df = timelines.cut(
        table(spark, "key int, at int", events), ["key"], ["at"]
    )
    assert (
        bucketed_df.groupBy("key", timelines.TIME_BUCKET)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 150
    )


def test_short_timelines_use_one_shuffle_and_no_join(spark):
    versions_df = table(
        spark, "key int, at int, version int", [(i, 1, i) for i in range(50)]
    )
    plan = get_physical_plan(
        as_of_join(versions_df.drop("version"), versions_df, ["key"], "at", "version")
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_as_of_join_propagates_max_version_across_tasks(spark):
    rng = random.Random(1)
    versions = [
        (rng.choice([1, 2, 2]), rng.randrange(9), rng.randrange(99)) for _ in range(12)
    ]
    lookups = [
        (rng.choice([1, 2, 2, 3]), rng.choice([0, 4, 4, 4, 8]), row_id)
        for row_id in range(300)
    ]

    def get_expected_version(key: int, as_of: int) -> int | None:
        candidates = (
            version
            for version_key, valid_from, version in versions
            if version_key == key and valid_from <= as_of
        )
        return max(candidates, default=None)

    lookups_df = table(spark, "key int, at int, id int", lookups)
    versions_df = table(spark, "key int, at int, version int", versions)
    joined_df = as_of_join(lookups_df, versions_df, ["key"], "at", "version")
    assert rows(joined_df, "id", "version") == [
        (row_id, get_expected_version(key, as_of)) for key, as_of, row_id in lookups
    ]
    empty_dfs = lookups_df.limit(0), versions_df.limit(0)
    assert as_of_join(*empty_dfs, ["key"], "at", "version").isEmpty()


def test_revision_intervals_and_rain_flips_span_task_boundaries(spark, tmp_path):
    rng = random.Random(2)
    rain_amounts = [rng.choice([0.0, 0.05, 0.5, None]) for _ in range(60)]
    rain_amounts[20:20] = [0.7] * 40
    forecasts = [
        (parse_row_timestamp("2025-03-01") + timedelta(seconds=i), rain)
        for i, rain in enumerate(rain_amounts)
    ]
    documents = [
        make_document(
            f"{ingested_at}", daily=make_daily_block(["2025-03-02"], rain=[rain])
        )
        for ingested_at, rain in forecasts
    ]
    data_dir = write_tables(tmp_path, bronze_forecasts=documents)

    interval_starts = [
        next(group)[0] for _, group in groupby(forecasts, lambda forecast: forecast[1])
    ]
    actual = rows(
        QUERIES["revision_intervals"](spark, data_dir),
        "version",
        "valid_from",
        "valid_to",
    )
    assert actual == [
        (version, *interval)
        for version, interval in enumerate(pairwise([*interval_starts, None]), 1)
    ]

    rain_states = [
        (ingested_at, rain > 0.1) for ingested_at, rain in forecasts if rain is not None
    ]
    flips = [
        current
        for previous, current in pairwise(rain_states)
        if previous[1] != current[1]
    ]
    actual = rows(
        QUERIES["rain_flip_flops"](spark, data_dir),
        "flips",
        "last_flip_at",
        "ends_rainy",
    )
    assert actual == [(len(flips), *flips[-1])]
