"""Test the clause grammar and insult lexicon training. All abuse and threats here are synthetic."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_random_text, table
from vanehouse.llm import toxicity
from vanehouse.llm.transducers import Transducer

EXPECTED_SCORES = {
    "You are an IDIOT.": 0.9,
    "An idiot is what you are": 0.9,
    "What an idiot": 0.9 * 0.55,
    "You came. An idiot left": 0.9 * 0.55,
    "You are not an idiot": 0.9 * 0.15,
    "You aren’t stupid": 0.9 * 0.15,
    "No, you idiot": 0.9,
    "She said that you are an idiot": 0.9 * 0.25,
    'The sign read "you idiot" in red': 0.9 * 0.25,
    '"Go home." You idiot': 0.9,
    "I will kill you": 0.9,
    "Kill yourself": 0.9 * 0.6,
    "I will never hurt you": 0.9 * 0.15,
    "We will kill the process": 0.0,
    "Ich werde dich töten": 0.9,
    "You stupid idiot": 0.9,
    "You idiot! You moron!": 1 - 0.1**2,
    "An idiotypic antibody": 0.0,
}


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


@pytest.fixture(scope="module")
def untrained(spark):
    return toxicity.train(
        table(spark, EDGE_CASE_DOCUMENTS),
        make_labels_df(spark, [(None, 1), (9004, None)]),
    )


def test_composition_applies_transducers_in_order():
    def make_rewriter(old, new, weight):
        def get_transitions(state, symbol):
            return (
                [(new, weight, 0), (old, 0.1, 0)]
                if symbol == old
                else [(symbol, 1.0, 0)]
            )

        return Transducer.explore("abc", 0, get_transitions)

    first = make_rewriter("a", "b", 0.5)
    second = make_rewriter("b", "c", 0.25)
    assert first.compose(second).best_path("ac", [1.0, 0.5]) == (0.125, ("c",))
    assert first.compose(second).best_path("ac", [0.5, 0.5]) == (0.1, ())
    assert second.compose(first).best_path("ac", [1.0, 1.0]) == (0.5, ("b",))


def test_clauses_are_weighted_by_target_negation_and_reported_speech(spark, untrained):
    scored_df = untrained.score(table(spark, enumerate(EXPECTED_SCORES)))
    assert dict(scored_df["text", "toxicity"].collect()) == pytest.approx(
        EXPECTED_SCORES
    )


def test_clause_offsets_refer_to_full_original_text(spark, untrained):
    text = f"İ don't. {make_random_text(1, 60_000)}. I will hurt you! Fine."
    (clause,) = untrained.score(table(spark, [(1, text)])).first().toxic_clauses
    assert (clause.kind, text[clause.start : clause.end]) == (
        "threat",
        " I will hurt you!",
    )


def test_edge_case_documents_score_zero(spark, untrained):
    scored_df = untrained.score(
        table(spark, EDGE_CASE_DOCUMENTS).withColumn("toxicity", lit("?"))
    )
    assert [row.toxicity for row in scored_df.collect()] == [0] * len(
        EDGE_CASE_DOCUMENTS
    )


def test_training_learns_words_and_stems_and_overrides_default_vocabulary(spark):
    clean = [f"{make_random_text(seed, 40)} jerk" for seed in range(200)]
    toxic = [f"{make_random_text(300 + seed, 40)} zorblat" for seed in range(12)]
    toxic += [
        f"{make_random_text(400 + seed, 40)} grumf{suffix}"
        for seed, suffix in enumerate("abcdefghij")
    ]
    toxic += [f"{make_random_text(500, 40)} copied zorblat"] * 30
    labels = [
        (doc_id, int(doc_id >= len(clean))) for doc_id in range(len(clean + toxic))
    ]
    model = toxicity.train(
        table(spark, enumerate(clean + toxic)), make_labels_df(spark, labels)
    )

    expected = {
        "a zorblat": True,
        "a grumfy": True,
        "jerk chicken": False,
        "copied": False,
    }
    expected |= {make_random_text(600 + seed, 200): False for seed in range(20)}
    scored_df = model.score(table(spark, enumerate(expected)))
    assert {
        row.text: row.toxicity >= toxicity.THRESHOLD for row in scored_df.collect()
    } == expected


def test_learns_all_insults_regardless_of_vocabulary_size(spark):
    insults = [f"{i:04x}zorb" for i in range(2100)]
    # Append a unique character so that no document is treated as a duplicate.
    toxic = [f"{insult} {chr(0x4E00 + i)}" for i, insult in enumerate(insults * 3)]
    clean = [make_random_text(seed, 20) for seed in range(200)]
    labels = [
        (doc_id, int(doc_id >= len(clean))) for doc_id in range(len(clean + toxic))
    ]
    model = toxicity.train(
        table(spark, enumerate(clean + toxic)), make_labels_df(spark, labels)
    )

    scored_rows = model.score(table(spark, enumerate(insults + clean))).collect()
    assert {
        row.text for row in scored_rows if row.toxicity >= toxicity.THRESHOLD
    } == set(insults)
