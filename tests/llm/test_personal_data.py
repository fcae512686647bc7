"""Test the PII patterns, CRF, network and trained tagger. All personal data here is synthetic."""

import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_random_text, table
from vanehouse.llm import crf, personal_data
from vanehouse.llm.arrays import Packed, to_code_points
from vanehouse.llm.personal_patterns import sort_spans, is_valid, find_pattern_spans
from vanehouse.llm.tagger import HIDDEN, MARGIN, WINDOW, Tagger

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.+- (é",
    "a@b.c",
    "1.2",
    ".3.4",
    "256",
    "0000",
    "+1 555",
    "4111111111111111",
]


def path_score(scores, transitions, path):
    return scores[range(len(path)), path].sum() + sum(
        transitions[pair] for pair in pairwise(path)
    )


def values(text, spans):
    return [(kind, text[start:end]) for kind, start, end in spans]


@pytest.fixture(scope="module")
def tagger(spark):
    corpus_df = table(
        spark,
        [
            (i, f"{make_random_text(i, 9)}, {make_random_text(-i, 30)}.")
            for i in range(400)
        ],
    )
    return personal_data.train(personal_data.bootstrap_examples(corpus_df))


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    valid_spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    assert find_pattern_spans(text) == sort_spans(valid_spans)


def test_drops_invalid_matches_without_retrying():
    text = "é 255.0.0.0001, 256.1.1.1.1, 4111-1111-1111-1111, 4111111111111112"
    text += ", +12345678, +123456789"
    expected = [
        ("ip", "255.0.0.0001"),
        ("card", "4111-1111-1111-1111"),
        ("phone", "+123456789"),
    ]
    assert values(text, find_pattern_spans(text)) == expected
    assert find_pattern_spans("a" * 10**6 + " @ " + "9" * 10**6 + ".1.1.1") == []


@pytest.mark.parametrize("seed", range(20))
def test_decoding_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal([2, 0, 0], 3, (11, 3))
    transitions = rng.normal(size=(3, 3))
    texts = Packed(np.zeros(11), np.array([0, 6, 6, 11]))
    actual = crf.decode_best_paths(scores.T, transitions, texts)
    padding = np.zeros((1, 3))
    for start, end in pairwise(texts.bounds):
        padded = np.vstack([padding, scores[start:end], padding])
        paths = product(range(3), repeat=end - start)
        best_path = max(
            paths, key=lambda path: path_score(padded, transitions, (0, *path, 0))
        )
        assert tuple(actual[start:end]) == best_path


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Tagger.untrained(["kind"])
    for name, weights in network.parameters.items():
        network.parameters[name] = weights + rng.normal(0, 0.2, weights.shape)
    symbols = rng.integers(128, size=(4, 1))
    tags = rng.integers(3, size=(4, 1))

    def compute_loss():
        scores = network.scores(symbols)[..., 0]
        transitions = network.parameters["transitions"]
        path_scores = [
            path_score(scores, transitions, path)
            for path in product(range(3), repeat=4)
        ]
        token_loss = (
            np.logaddexp.reduce(scores, axis=1).sum()
            - scores[range(4), tags[:, 0]].sum()
        )
        return (
            np.logaddexp.reduce(path_scores)
            - path_score(scores, transitions, tags[:, 0])
            + token_loss
        )

    for name, gradient in network.gradients(symbols, tags).items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        loss_before = compute_loss()
        network.parameters[name] += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_inference_matches_training_scores_and_skips_trailing_margins(monkeypatch):
    network = Tagger.untrained(["kind", "other"])
    stride = WINDOW - 2 * MARGIN
    texts = [
        make_random_text(n, 200, ["ka", "lo", "mi", "@"])[:n]
        for n in (stride, 0, 1, 2 * stride + 5)
    ]
    expected = []
    for text in texts:
        padded = np.frombuffer(
            ("\n" * MARGIN + text + "\n" * WINDOW).encode(), np.uint8
        )
        for start in range(0, len(text), stride):
            scores = network.scores(padded[start : start + WINDOW, None])
            expected.append(scores[MARGIN:-MARGIN, :, 0][: len(text) - start])

    original_tanh, activation_counts = np.tanh, []

    def spy_tanh(x, **kwargs):
        activation_counts.append(x.size)
        return original_tanh(x, **kwargs)

    monkeypatch.setattr(np, "tanh", spy_tanh)
    actual = network._stitched_scores(to_code_points(pa.array(texts)))
    assert actual.T == pytest.approx(np.concatenate(expected), abs=1e-5)
    assert sum(activation_counts) == len(expected) * 2 * (WINDOW - MARGIN) * 5 * HIDDEN


def test_tagger_finds_pii_missed_by_patterns_across_window_boundaries(spark, tagger):
    missed = [("email", "jo [at] example [dot] org"), ("phone", "(212) 555-0142")]
    missed += [("card", "4111.1111.1111.1111"), ("ip", "192[.]0[.]2[.]17")]
    boundary = WINDOW - 2 * MARGIN
    cases = list(product(missed, [0, *range(boundary - 20, boundary + 4, 4), 100_000]))
    texts = [
        f"{make_random_text(7, 1 + offset)[:offset]} {entity[1]} sumi kalo jo@example.org"
        for entity, offset in cases
    ]
    rows = personal_data.find_personal_data(
        table(spark, enumerate(texts)), tagger
    ).collect()
    for row in rows:
        assert values(row.text, row.base_spans) == [("email", "jo@example.org")]
        assert values(row.text, row.spans) == [
            cases[row.doc_id][0],
            ("email", "jo@example.org"),
        ]


def test_clean_and_edge_case_documents_are_not_masked(spark, tagger):
    non_pii_text = "On 2024-03-15 at 12:30:05, version 1.2.3 cost $1,250,000.00 (4111111111111112)."
    documents_df = table(spark, [(1, non_pii_text), *EDGE_CASE_DOCUMENTS]).withColumn(
        "spans", lit("?")
    )
    rows = personal_data.mask_personal_data(
        personal_data.find_personal_data(documents_df, tagger)
    ).collect()
    assert [(row.spans, row.masked_text) for row in rows] == [
        ([], row.text or "") for row in rows
    ]


def test_masking_merges_overlapping_spans(spark, tagger):
    documents_df = table(spark, [(1, "Écris à jo@192.0.2.1 ou au +33 1 99 00 12 34.")])
    masked_df = personal_data.mask_personal_data(
        personal_data.find_personal_data(documents_df, tagger)
    )
    assert masked_df.first().masked_text == "Écris à [email] ou au [phone]."


def test_learns_custom_entity_type_from_context(spark):
    def make_example(seed):
        prefix = f"{make_random_text(seed, 5)} Dr. "
        name = make_random_text(-seed, 1)
        spans = [
            ("name", len(prefix), len(prefix + name)),
            ("name", 5, 999),
            (None, 0, 1),
            None,
        ]
        return f"{prefix}{name} {make_random_text(seed + 1, 5)}", spans

    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    examples_df = spark.createDataFrame(
        [*map(make_example, range(200)), (None, None)], schema
    )
    model = personal_data.train(examples_df)
    held_out_df = table(spark, [(1, "kalo Dr. vomi sura")])
    row = personal_data.find_personal_data(held_out_df, model).first()
    assert values(row.text, row.spans) == [("name", "vomi")]
