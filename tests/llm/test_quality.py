"""Test the factorisation machine and evaluate the quality classifier on held-out documents."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_random_text, table
from vanehouse.llm import quality
from vanehouse.llm.arrays import Packed, sigmoid
from vanehouse.llm.factorisation import FactorisationMachine


def held_out_accuracy(spark, rows, metadata=(), **sample_limits):
    indexed_rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    documents_df = spark.createDataFrame(
        indexed_rows, "doc_id long, text string, site string, label int"
    )
    model = quality.train(
        documents_df, documents_df.filter("doc_id >= 100"), metadata, **sample_limits
    )
    scored_rows = model.score(documents_df.filter("doc_id < 100")).collect()
    return np.mean(
        [(row.quality >= quality.THRESHOLD) == row.label for row in scored_rows]
    )


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)) / 2)
    features = np.array([1, 4, 5, 8])
    values = rng.normal(size=4)
    vectors = model.factors[features] * values[:, None]
    pairwise_sum = sum(a @ b for a, b in combinations(vectors, 2))
    score = 0.3 + model.weights[features] @ values + pairwise_sum
    actual = model.chances(Packed(features, np.array([0, 0, 4])), values)
    assert actual == pytest.approx(sigmoid(np.array([0.3, score])))


def test_detects_low_quality_text_with_capped_training_sample(spark):
    # Every other text is deliberately corrupted, in one of three ways.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: f"{text.split()[0]} " * 50,
    ]
    texts = [make_random_text(seed, 20 + seed % 90) for seed in range(500)]
    rows = [
        (text if n % 2 else corruptions[n % 3](text), None, n % 2)
        for n, text in enumerate(texts)
    ]
    assert (
        held_out_accuracy(spark, rows, ["site"], max_documents=300, max_values=8000)
        >= 0.98
    )


def test_learns_interaction_between_word_and_site(spark):
    rows = [
        (("buy", "see")[n % 2], "ab"[n // 2 % 2], (n + n // 2) % 2) for n in range(300)
    ]
    assert held_out_accuracy(spark, rows, ["site"]) == 1


def test_edge_case_documents_and_labels_produce_valid_probabilities(spark):
    documents_df = table(spark, EDGE_CASE_DOCUMENTS).withColumns(
        {"quality": lit("?"), "tags": lit(1)}
    )
    labels = [
        (9001, 0),
        (9006, 1),
        (9006, 0),
        (9011, 1),
        (9012, 0),
        (None, 1),
        (9004, None),
    ]
    labels = spark.createDataFrame(labels, "doc_id bigint, label int")
    scores = [
        row.quality
        for row in quality.train(documents_df, labels).score(documents_df).collect()
    ]
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] < 0.5 < scores[6] == scores[7]
    untrained_model = quality.train(documents_df, labels.limit(0))
    assert {row.quality for row in untrained_model.score(documents_df).collect()} == {
        0.5
    }
