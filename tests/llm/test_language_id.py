"""Test Kneser-Ney models against the textbook recursion, and language ID on synthetic languages."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_random_text, table
from vanehouse.llm import kneser_ney, language_id

LANGUAGES = {
    "aa": ("ka", "lo", "mi", "ne", "su"),
    "bb": ("ak", "lo", "im", "ne", "ust"),
    "cc": ("жа", "ло", "ми", "не", "су"),
}


def reference_probability(text: str, ngram: str) -> float:
    padded = f"  {text} "
    counts_by_order = {
        3: Counter(padded[start : start + 3] for start in range(len(padded) - 2))
    }
    for order in (2, 1):
        counts_by_order[order] = Counter(
            higher_ngram[1:] for higher_ngram in counts_by_order[order + 1]
        )
    probability = 1 / kneser_ney.ALPHABET_SIZE
    for order, counts in sorted(counts_by_order.items()):
        n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        if context_counts := [
            count
            for candidate, count in counts.items()
            if candidate[:-1] == ngram[-order:-1]
        ]:
            discounted_count = max(counts[ngram[-order:]] - discount, 0)
            probability = (
                discounted_count + discount * len(context_counts) * probability
            ) / sum(context_counts)
    return probability


def fit_language_model(spark, text, max_grams):
    counts = kneser_ney.count_ngrams(
        spark.createDataFrame([(text, "aa")], ["text", "lang"]), 3
    )
    return kneser_ney.build_pruned_models(counts, max_grams)["aa"]


def make_examples_df(spark):
    rows = [
        (make_random_text(i, 5 + i, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for i in range(150)
    ]
    rows += [(None, "aa"), ("12 !", "zz"), (make_random_text(1, 20), None)]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def identifier(spark):
    return language_id.train(make_examples_df(spark))


def test_probabilities_match_interpolated_kneser_ney(spark):
    text = make_random_text(0, 60)
    ngrams = ["  k", " ka", "kal", "bék", "zka", "kaz", "zzz", "lo "]
    actual = fit_language_model(spark, text, 10**4).probabilities(
        np.array([[*map(ord, ngram)] for ngram in ngrams])
    )
    assert actual.tolist() == pytest.approx(
        [reference_probability(text, ngram) for ngram in ngrams]
    )


def test_pruned_model_respects_size_limit_and_sums_to_one(spark):
    model = fit_language_model(spark, make_random_text(0, 60), 50)
    ngrams = np.array(
        [
            [ord("k"), ord("a"), code_point]
            for code_point in range(kneser_ney.ALPHABET_SIZE)
        ]
    )
    assert sum(len(level.grams) for level in model.levels.values()) == 50
    assert model.probabilities(ngrams).sum() == pytest.approx(1)


def test_identifies_unseen_texts_with_high_confidence(spark, identifier):
    rows = [
        (make_random_text(900 + i, 12, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for i in range(30)
    ]
    predictions = identifier.identify(
        spark.createDataFrame(rows, ["text", "lang"])
    ).collect()
    assert all(row.language == row.lang and row.confidence > 0.9 for row in predictions)


def test_models_exceeding_task_size_limit_give_same_predictions(
    spark, identifier, as_if_large
):
    texts = [
        make_random_text(900 + i, 12, LANGUAGES[lang])
        for lang in LANGUAGES
        for i in range(5)
    ]
    docs = table(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS]).withColumn(
        "bits", lit("?")
    )
    distributed_identifier = language_id.train(make_examples_df(spark), max_grams=50)
    actual, expected = (
        sorted(model.identify(docs).collect(), key=lambda row: repr(row[:2]))
        for model in (distributed_identifier, identifier)
    )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        expected_approx = [
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        ]
        assert list(actual_row) == expected_approx


def test_unknown_language_is_undetermined(spark, identifier):
    texts = [
        make_random_text(1, 50, ("qu", "wy", "zz", "ox")),
        make_random_text(2, 50, "αβγδε"),
    ]
    for row in identifier.identify(table(spark, enumerate(texts))).collect():
        assert row.language == "und" and row.closest_language in LANGUAGES


def test_closest_language_is_undetermined_only_for_text_without_letters(
    spark, identifier
):
    docs = table(spark, [*EDGE_CASE_DOCUMENTS, (1, "12 ½ ?")]).withColumn(
        "confidence", lit("?")
    )
    for row in identifier.identify(docs).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.closest_language != "und")
            == (row.cross_entropy is not None)
            == has_letter
        )
        assert 0 <= row.confidence <= has_letter
