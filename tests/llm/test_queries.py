"""Test the reports on the sample corpus, edge-case rows and empty tables."""

import hashlib
import os
import zlib

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    make_random_text,
    read_rows,
    write_tables,
)
from vanehouse.definitions import load_definition
from vanehouse.llm import queries

REPORTS = [
    queries.personal_data_spans,
    queries.repeated_lines,
    queries.benchmark_overlap,
    queries.repeated_passages,
    queries.toxicity_scores,
    queries.languages,
    queries.piece_round_trip,
    queries.quality_scores,
    queries.near_copies,
    queries.exact_copies,
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory):
    benchmark = [(1, make_random_text(9006, 12)), (None, "x"), (2, None)]
    return write_tables(
        tmp_path_factory.mktemp("corpus"), EDGE_CASE_DOCUMENTS, benchmark=benchmark
    )


@pytest.mark.parametrize("report", REPORTS)
def test_empty_tables_produce_empty_report(spark, tmp_path, report):
    assert report(spark, write_tables(tmp_path, [])).collect() == []


@pytest.mark.parametrize("report", [queries.benchmark_overlap, queries.exact_copies])
@pytest.mark.parametrize("folder", ["corpus_dir", "odd_corpus_dir"])
def test_report_matches_sql_definition(spark, request, folder, report):
    folder = request.getfixturevalue(folder)
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    expected = conn.sql(load_definition(report.__name__))
    actual_df = report(spark, folder)
    assert actual_df.columns == expected.columns
    assert to_multiset(actual_df) == to_multiset(expected.fetchall())


def test_invalid_utf8_is_read_as_replacement_characters(spark, tmp_path):
    # The first text is deliberately corrupted.
    query = (
        "VALUES (1L, string(X'61ff62')), (1L, 'a\ufffdb') AS documents(doc_id, text)"
    )
    spark.sql(query).write.parquet(str(tmp_path / "documents.parquet"))
    assert list(
        to_multiset(queries.piece_round_trip(spark, str(tmp_path))).values()
    ) == [2]


def test_piece_digests_match_sentencepiece(spark, corpus_dir):
    reference = SentencePieceProcessor(model_file=queries.piece_model_path())
    expected = []
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = reference.encode(text)
        digests = sha256(",".join(map(str, ids))), sha256(reference.decode(ids))
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    assert to_multiset(queries.piece_round_trip(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_spans_are_sorted_by_start_then_kind(spark, tmp_path):
    # The address and the numbers are synthetic.
    folder = write_tables(
        tmp_path, [(1, "😀 192.0.2.1@example.org +1 555 010 0199"), (2, None)]
    )
    spans = "email:2:23,ip:2:11,phone:24:39"
    expected = [
        (1, 1, 1, 0, 1, sha256(spans), spans, 0),
        (2, 0, 0, 0, 0, sha256(""), "", 0),
    ]
    assert to_multiset(queries.personal_data_spans(spark, folder)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("report", "prediction", "table", "truth", "least_accuracy"),
    [
        (queries.toxicity_scores, "predicted", "labels", "toxic", 0.93),
        (queries.quality_scores, "predicted", "labels", "quality", 0.95),
        (queries.languages, "lang_pred", "documents", "lang", 0.98),
    ],
)
def test_models_meet_minimum_held_out_accuracy(
    spark, corpus_dir, report, prediction, table, truth, least_accuracy
):
    rows = report(spark, corpus_dir).collect()
    labels = read_rows(corpus_dir, table, "doc_id", truth)
    assert to_multiset((row.doc_id,) for row in rows) == to_multiset(
        read_rows(corpus_dir, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    predicted = {row.doc_id: row[prediction] for row in rows if row.held_out}
    correct = [
        predicted[doc_id] == label for doc_id, label in labels if doc_id in predicted
    ]
    assert sum(correct) >= least_accuracy * len(correct) > 50


def test_training_labels_exclude_held_out_documents(spark, corpus_dir):
    training_labels = queries.read_training_labels(spark, corpus_dir, "toxic").collect()
    assert training_labels and all(
        zlib.crc32(b"%d" % row.doc_id) % 4 != 2 for row in training_labels
    )
