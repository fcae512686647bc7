"""Test suffix arrays against naive sorting and passage dedup against brute-force window counts."""

import os
import re
from collections import Counter
from itertools import compress

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    apply_random_edits,
    make_random_text,
    table,
)
from vanehouse.llm.passage_dedup import remove_repeated_passages
from vanehouse.llm.suffix_arrays import compute_permuted_lcp, build_suffix_array

PASSAGE = make_random_text(1, 80, "abcdefgh")
DOCUMENTS = [
    (1, f"<{PASSAGE[:200]}>"),
    (2, f"[{PASSAGE[:200]}]"),
    (3, f"({PASSAGE[:199]})"),
    (4, PASSAGE[:100]),
    (5, PASSAGE[100:200]),
    (6, f"{make_random_text(2, 40)}é and again {make_random_text(2, 40)}è"),
    (7, "b" * 200),
    (8, "c" * 201),
    (9, "xyz" * 68),
    *(
        (
            10 + i,
            f"{make_random_text(10 + i, i)} {make_random_text(3, 35)} {make_random_text(50 + i, 30)}",
        )
        for i in range(40)
    ),
    *(
        (
            50 + i,
            f"{make_random_text(110 + i, 30)} {make_random_text(4, 15)} {make_random_text(150 + i, 30)}",
        )
        for i in range(20)
    ),
    *((70 + i, apply_random_edits(make_random_text(5, 150), i, 4)) for i in range(20)),
    (90, make_random_text(9150, 400)[1000:1700]),
    *EDGE_CASE_DOCUMENTS,
]


def brute_force_passage_dedup(window):
    texts = [(text or "").encode() for _, text in DOCUMENTS]
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(DOCUMENTS, texts):
        keep_mask = bytearray(b"\1" * len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                keep_mask[i : i + window] = bytes(window)
        spans = [run.span() for run in re.finditer(b"\0+", keep_mask)]
        yield doc_id, len(text), keep_mask.count(0), spans, bytes(
            compress(text, keep_mask)
        )


def assert_matches_brute_force(spark, window, shard_bytes):
    documents_df = table(spark, DOCUMENTS).withColumns(
        {"removed_spans": lit(1), "cuts": lit(2)}
    )
    deduped_df = remove_repeated_passages(documents_df, window, shard_bytes)
    actual_df = deduped_df.select(
        "doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes"
    )
    assert to_multiset(actual_df) == to_multiset(brute_force_passage_dedup(window))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.one_of(
        st.binary(), st.lists(st.sampled_from([b"a", b"ab", b"aab"])).map(b"".join)
    )
)
@example(make_random_text(0, 600, "ab").encode())
def test_suffix_array_and_lcp_match_naive_sorting(text):
    symbols = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(symbols)
    suffixes = sorted(text[start:] for start in range(len(text)))
    assert [text[start:] for start in suffix_array] == suffixes
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert (
        compute_permuted_lcp(symbols, suffix_array)[suffix_array].tolist()
        == expected_lcp
    )


def test_removed_bytes_match_brute_force(spark):
    assert_matches_brute_force(spark, window=200, shard_bytes=2**20)


def test_splits_skewed_anchors_without_losing_windows(spark, as_if_large):
    assert_matches_brute_force(spark, window=60, shard_bytes=1000)
