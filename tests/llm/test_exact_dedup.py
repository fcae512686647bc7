"""Tests for fuse filters, snapshots and exact deduplication."""

import hashlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, format_string, lit, sha2, unhex

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, to_multiset, make_random_text, table
from vanehouse.llm.corpus import filter_kept_documents
from vanehouse.llm.exact_dedup import Snapshot, deduplicate, deduplicate_batch
from vanehouse.llm.fuse_filter import FuseFilter

DOCUMENTS = [
    *(
        (doc_id, make_random_text(doc_id % 7 * (doc_id % 3 > 0), 5))
        for doc_id in range(60)
    ),
    (60, "Straße É"),
    (61, "STRAßE É"),
    (62, "straße é"),
    (63, "Tie"),
    (63, "tie"),
    *EDGE_CASE_DOCUMENTS,
]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 100, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(
        2**64, size=size + 100_000, dtype=np.uint64
    )
    fuse_filter = FuseFilter.build(np.tile(keys[:size], 2))
    assert fuse_filter.may_contain(keys[:size]).all()
    assert fuse_filter.may_contain(keys[size:]).mean() == pytest.approx(
        1 / 256, rel=0.25
    )
    assert fuse_filter.table.nbytes <= 1.2 * size + 200


@pytest.mark.parametrize("batches", [1, 3])
def test_keeps_largest_id_regardless_of_batch_count(spark, as_if_large, batches):
    ids_by_text = {}
    for doc_id, text in DOCUMENTS:
        ids_by_text.setdefault((text or "").encode().lower(), []).append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text).digest()
        expected += [
            (member_id, ids[0], len(ids), rank == 0, digest)
            for rank, member_id in enumerate(ids)
        ]

    docs = table(spark, DOCUMENTS).withColumns({"digest": lit(1), "facts": lit(2)})
    decisions_df = deduplicate(docs, batches)
    assert to_multiset(
        decisions_df["doc_id", "keep_id", "group_size", "kept", "digest"]
    ) == to_multiset(expected)
    deduplicated_df = filter_kept_documents(docs, decisions_df).select(
        "doc_id", "digest", "facts"
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        (ids[0], 1, 2) for ids in ids_by_text.values()
    )


@pytest.fixture(scope="module")
def sealed(spark, tmp_path_factory):
    snapshot_dir = str(tmp_path_factory.mktemp("snapshots") / "it's day 1")
    Snapshot.seal(
        table(spark, [(doc_id, f"Text {doc_id}") for doc_id in range(300)]),
        snapshot_dir,
        2000,
    )
    return snapshot_dir


def test_deduplicates_new_batch_against_reopened_snapshot(spark, sealed):
    batch_df = table(
        spark, [(500, "TEXT 7"), (501, "text 7"), (502, "new"), (503, "NEW")]
    )
    decisions_df = deduplicate_batch(batch_df, [Snapshot.open(spark, sealed)])
    expected = [(500, 7, False), (501, 7, False), (502, 503, False), (503, 503, True)]
    assert to_multiset(decisions_df["doc_id", "keep_id", "kept"]) == to_multiset(
        expected
    )


def test_snapshot_filters_have_no_false_negatives_and_few_false_positives(
    spark, sealed
):
    snapshot = Snapshot.open(spark, sealed)
    digest = unhex(sha2(format_string("text %d", "id"), 256))
    digests_df = spark.range(5000).withColumn("digest", digest)
    candidate_ids = {row.id for row in snapshot.screen(digests_df).collect()}
    assert candidate_ids >= set(range(300)) and len(candidate_ids) < 350


def test_hash_collision_is_not_treated_as_duplicate(spark, sealed):
    snapshot = Snapshot.open(spark, sealed)
    # Deliberately corrupt the stored text to simulate a hash collision.
    corrupted_snapshot = replace(
        snapshot, entries=snapshot.entries.withColumn("text", lit("other"))
    )
    assert (
        deduplicate_batch(table(spark, [(500, "Text 7")]), [corrupted_snapshot])
        .first()
        .kept
    )


def test_snapshot_is_not_shuffled_or_overwritten(spark, as_if_large, sealed):
    candidates_df = table(spark, [(1, "a")]).withColumn(
        "digest", col("text").cast("binary")
    )
    confirmed_df = Snapshot.open(spark, sealed).confirm(candidates_df)
    assert (
        confirmed_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    with pytest.raises(AnalysisException):
        Snapshot.seal(candidates_df, sealed)
