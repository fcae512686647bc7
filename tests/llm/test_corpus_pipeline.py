"""Test that each pipeline stage drops only the expected rows. The toxic text is synthetic."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    apply_random_edits,
    make_random_text,
    table,
    write_tables,
)

QUESTION = make_random_text(1, 15)
DOCUMENTS = [
    (1, f"{make_random_text(2, 40)}. You idiot."),
    (2, make_random_text(3, 40)),
    (3, make_random_text(3, 40).replace("k", "K")),
    (4, make_random_text(4, 200)),
    (5, apply_random_edits(make_random_text(4, 200), 0, 1)),
    (6, f"{make_random_text(5, 40)} {QUESTION}"),
    *EDGE_CASE_DOCUMENTS,
]
DROPPED_IDS_BY_STAGE = {
    "toxicity": [1],
    "exact_dedup": [2, 9001, None, None, 9006],
    "jaccard_join": [3, 5, None, 9006],
    "decontamination": [6],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("corpus"), DOCUMENTS, benchmark=[(1, QUESTION)]
    )


@pytest.mark.parametrize("name", DROPPED_IDS_BY_STAGE)
def test_filter_drops_expected_rows_and_leaves_others_unchanged(spark, folder, name):
    conflicting_columns = [
        "toxicity",
        "n_hit",
        "kept",
        "row",
        "text_hash",
        "computed",
        "facts",
        "own_hash",
    ]
    docs = table(spark, DOCUMENTS).withColumns(
        {column: lit(column) for column in conflicting_columns}
    )
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert filtered_df.dtypes == docs.dtypes
    before = to_multiset(docs)
    after = to_multiset(filtered_df)
    assert not after - before
    assert to_multiset(row[:1] for row in (before - after).elements()) == to_multiset(
        zip(DROPPED_IDS_BY_STAGE[name])
    )


def test_run_tokenizes_documents_that_pass_all_filters(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    expected = [-9009, 3, 4, 9002, 9003, 9004, 9006, 9007, 9007, 9010, 9011, 9012]
    assert sorted(row.doc_id for row in rows) == expected
    assert all(
        row.n_tokens == len(row.piece_ids) == len(row.piece_bounds) - 1 for row in rows
    )
    assert [row.doc_id for row in rows if not row.round_trips] == [9010]


def test_run_returns_no_rows_for_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []
