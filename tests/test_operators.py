"""Test the generic operators against plain Python, using hot keys wherever skew could matter."""

import math
from collections import Counter
from itertools import accumulate, product
from random import Random

import pytest
from pyspark.sql.functions import col, desc, floor, spark_partition_id

from tests.builders import table
from tests.comparison import get_physical_plan, rows
from vanehouse.operators import histograms, merge, ordering, versions
from vanehouse.operators.components import connected_components
from vanehouse.operators.grid import find_adjacent_pairs
from vanehouse.operators.joins import BROADCAST_LIMIT_SETTING, prepare_lookup
from vanehouse.operators.tiles import salt_join_keys
from vanehouse.session import overridden

VERSIONED_SCHEMA = "key string, version int, value string"


def test_latest_per_key_keeps_entire_row_and_ranks_nulls_lowest(spark):
    input_df = table(
        spark,
        VERSIONED_SCHEMA,
        [("a", 1, "old"), ("a", 2, None), ("a", None, "x"), ("b", None, "only")],
    )
    latest_df = versions.get_latest_per_key(input_df, ["key"], ["version"])
    assert rows(latest_df) == [("a", 2, None), ("b", None, "only")]


def test_version_history_ignores_late_arriving_older_versions(spark):
    input_df = table(
        spark, "key int, version int, arrival int", [(1, 1, 1), (1, 3, 2), (1, 2, 3)]
    )
    history_df = versions.build_version_history(
        input_df, ["key"], ["version"], "arrival"
    )
    assert rows(history_df, "version", "superseded_at") == [(1, 2), (3, None)]


def test_as_of_join_selects_highest_version_so_far_not_last_arrival(spark):
    versions_df = table(
        spark, "key int, at int, version int", [(1, 1, 10), (1, 3, 30), (1, 5, 20)]
    )
    probe_df = table(spark, "key int, at int", [(1, 0), (1, 2), (1, 3), (1, 9), (2, 9)])
    joined_df = versions.as_of_join(probe_df, versions_df, ["key"], "at", "version")
    assert [version for *_, version in rows(joined_df)] == [None, 10, 30, 30, None]


def test_upsert_prefers_source_and_guarded_merge_prefers_newer_version(spark):
    target_df = table(
        spark,
        VERSIONED_SCHEMA,
        [("kept", 1, "t"), ("newer", 1, "t"), ("older", 1, "t")],
    )
    source_df = table(
        spark,
        VERSIONED_SCHEMA,
        [("new", 1, "s"), ("newer", 2, None), ("older", None, "s")],
    )
    common_rows = [("kept", 1, "t"), ("new", 1, "s"), ("newer", 2, None)]
    assert rows(merge.upsert(target_df, source_df, ["key"])) == [
        *common_rows,
        ("older", None, "s"),
    ]
    guarded_df = merge.keep_newest(target_df, source_df, ["key"], ["version"])
    assert rows(guarded_df) == [*common_rows, ("older", 1, "t")]

    actions_df = merge.merge_actions(target_df, source_df, ["key"], ["version"])
    assert dict(
        rows(merge.with_actions(guarded_df, actions_df, ["key"]), "key", "action")
    ) == {
        "kept": "untouched",
        "new": "inserted",
        "newer": "updated",
        "older": "stale",
    }


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHash"), (1_000, "SortMerge")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, limit, join):
    lookup_df = table(spark, "id long, text string", [(1, "x" * 2_000)])
    with overridden(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        assert f"{join}Join" in get_physical_plan(
            spark.range(10).join(prepare_lookup(lookup_df), "id", "left")
        )


@pytest.mark.usefixtures("as_if_large")
def test_rows_are_numbered_across_partitions(spark):
    rng = Random(2)
    values = [(rng.choice([0, 0, rng.randrange(50)]), id_) for id_ in range(600)]
    input_df = table(spark, "score int, id int", values).repartition(4)
    numbered_df = ordering.number_rows(input_df, [desc("score"), "id"], "place")
    sorted_rows = sorted(values, key=lambda row: (-row[0], row[1]))
    assert rows(numbered_df) == [
        (rank, *row) for rank, row in enumerate(sorted_rows, start=1)
    ]
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1


@pytest.mark.usefixtures("as_if_large")
def test_running_total_accumulates_across_periods(spark):
    values = [Random(id_).randrange(5) for id_ in range(100)]
    records = [("hot", *pair) for pair in enumerate(values)] + [("rare", 7, 3)]
    input_df = table(spark, "key string, id int, value int", records)
    summed_df = ordering.with_preceding_sum(
        input_df, ["key"], ["id"], floor(col("id") / 7), col("value"), "before"
    )
    preceding_sums = [total for _, _, total in rows(summed_df, "key", "id", "before")]
    assert preceding_sums == [0, *accumulate(values[:-1]), 0]


def test_run_ends_only_when_max_gap_is_exceeded(spark):
    input_df = table(spark, "key int, at int", [(1, 1), (1, 3), (1, 6), (1, 7), (2, 8)])
    numbered_df = ordering.with_run_number(input_df, ["key"], "at", max_gap=2)
    assert [run for *_, run in rows(numbered_df)] == [1, 1, 2, 2, 1]


@pytest.mark.parametrize(
    ("values", "middle"), [([5, 1, 1], (1, 1)), ([9, 2, 2, 4], (2, 4))]
)
def test_histogram_returns_lower_and_upper_medians(spark, values, middle):
    value_counts = Counter(values).items()
    counts_df = table(
        spark, "value int, count int, key int", [(*pair, 0) for pair in value_counts]
    )
    lower, upper = (
        histograms.nth_smallest("value", pos)
        for pos in histograms.median_positions(col("total"))
    )
    cumulative_df = histograms.with_cumulative_counts(counts_df, ["key"], "value")
    assert rows(cumulative_df.agg(lower.alias("lower"), upper.alias("upper"))) == [
        middle
    ]


def test_salted_join_emits_each_pair_once_and_splits_hot_key(spark):
    left = [("hot", id_) for id_ in range(100)] + [("rare", 100), ("left only", 101)]
    right = [("hot", id_) for id_ in range(200)] + [("rare", 200), ("right only", 201)]
    salted_left_df, salted_right_df = salt_join_keys(
        table(spark, "key string, one int", left),
        table(spark, "key string, other int", right),
        "key",
        size=25,
    )
    pairs = rows(salted_left_df.join(salted_right_df, "tile"), "one", "other", "tile")
    assert [pair[:2] for pair in pairs] == [
        *product(range(100), range(200)),
        (100, 200),
    ]
    assert max(Counter(tile for *_, tile in pairs).values()) < 2 * 25 * 25


def test_adjacent_pairs_include_all_close_pairs_with_few_false_positives(spark):
    rng = Random(3)
    points = [(rng.uniform(-20, 20), rng.uniform(-20, 20)) for _ in range(200)]
    points += [(0.0, 0.0)] * 30 + [(2.0, 0.0), (-2.0, 0.0)]
    points_df = table(
        spark,
        "id int, x double, y double",
        [(n, *point) for n, point in enumerate(points)],
    )
    pairs = rows(
        find_adjacent_pairs(points_df, [col("x"), col("y")], 2.0, tile_rows=8),
        "id",
        "near.id",
    )
    ids = range(len(points))
    close_pairs = {
        (a, b) for a, b in product(ids, ids) if math.dist(points[a], points[b]) <= 2
    }
    assert close_pairs <= set(pairs)
    assert len(set(pairs)) == len(pairs) < 3 * len(close_pairs)


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_handles_long_chain_and_star_graph(spark):
    chain = Random(4).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(1001, 1200))]
    edges += [(2000, 2001), (2001, 2000), (3000, 3000)]
    members = {}
    for node, component in rows(
        connected_components(table(spark, "one long, other long", edges))
    ):
        members.setdefault(component, []).append(node)
    assert sorted(members.values()) == [
        list(range(300)),
        list(range(1000, 1200)),
        [2000, 2001],
    ]
