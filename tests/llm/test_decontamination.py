"""Test benchmark contamination detection against brute-force n-gram matching."""

import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, to_multiset, make_random_text, table
from vanehouse.llm.decontamination import find_benchmark_passages

QUESTION = make_random_text(1, 14)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (2, "Blue, whale!"),
    (2, make_random_text(2, 10)),
    (3, None),
    (4, "?!"),
    (None, "x"),
    (5, make_random_text(9150, 400)[900:1100]),
]
DOCUMENTS = [
    (1, f"é😀 {QUESTION.replace(' ', ', ').replace('k', 'K')} and a BLUE\nwhale"),
    (2, " ".join(QUESTION.split()[:9])),
    (3, "ends in blue"),
    (4, "whale begins, skyblue whale, blue whales"),
    (5, f"{make_random_text(2, 10)} {make_random_text(2, 10)}"),
    *EDGE_CASE_DOCUMENTS,
]


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(text):
    words = split_words(text)
    hit_positions = set()
    hit_item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = split_words(item)
        width = min(10, len(item))
        ngrams = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        }
        for start in range(len(words) - width + 1 if width else 0):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                hit_item_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, hit_item_ids - {None}))


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string")


@pytest.mark.parametrize("limit", [10**6, 250])
def test_hits_match_brute_force_with_single_or_multiple_automata(
    spark, benchmark, limit
):
    docs = table(spark, DOCUMENTS).withColumns({"n_hit": lit("?"), "item_ids": lit(1)})
    actual_df = find_benchmark_passages(docs, benchmark, automaton_characters=limit)
    expected = [(doc_id, *brute_force_overlap(text)) for doc_id, text in DOCUMENTS]
    assert to_multiset(
        actual_df.select("doc_id", "n_words", "n_hit", "item_ids")
    ) == to_multiset(expected)


def test_hit_spans_index_original_text_for_questions_and_answers(spark):
    text = "é😀 so: WHICH  animal? A blue—no, a Blue\n\nwhale."
    benchmark_df = spark.createDataFrame(
        [("a", "which animal", "blue whale")], ["item_id", "q", "answer"]
    )
    row = find_benchmark_passages(
        table(spark, [(1, text)]), benchmark_df, ["q", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in row.hit_spans] == [
        "WHICH  animal",
        "Blue\n\nwhale",
    ]


def test_empty_benchmark_produces_no_hits(spark, benchmark):
    actual_df = find_benchmark_passages(table(spark, DOCUMENTS), benchmark.limit(0))
    assert {row.n_hit for row in actual_df.collect()} == {0}
