"""Test line deduplication against a brute-force all-pairs comparison."""

from functools import cache
from itertools import combinations
from random import Random

import pytest
import regex
import xxhash
from pyspark.sql.functions import col, lit

from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    find_connected_components,
    apply_random_edits,
    make_random_text,
    table,
)
from vanehouse.llm import line_dedup
from vanehouse.llm.line_dedup import build_block_masks, remove_repeated_lines
from vanehouse.session import ScratchSpace


def make_corpus():
    rng = Random(0)
    words = make_random_text(2, 12).split()
    lines = [
        apply_random_edits(make_random_text(1, 110), seed, 1 + seed % 3)
        for seed in range(60)
    ]
    # Permutations of the same words share a signature, but only some of them are similar.
    for _ in range(12):
        shuffled = rng.sample(words, len(words))
        lines += [" ".join(shuffled), " ".join([*shuffled, shuffled[0]])]
    lines += ["Read more!", "read   MORE", "", "* * *"] * 8
    rng.shuffle(lines)
    return [(i, "\n".join(lines[i::25])) for i in range(25)] + EDGE_CASE_DOCUMENTS


@cache
def positions(line):
    return {
        char: sum(1 << i for i, c in enumerate(line) if c == char) for char in set(line)
    }


@cache
def levenshtein(a, b):
    """Compute the edit distance with the bit-parallel algorithm of Myers (1999)."""
    match_masks = positions(a)
    full_mask = (1 << len(a)) - 1
    v_pos, v_neg = full_mask, 0
    for char in b:
        equal = match_masks.get(char, 0) | v_neg
        diag_zero = ((equal & v_pos) + v_pos ^ v_pos) | equal
        h_pos = (v_neg | full_mask ^ (diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | full_mask ^ (diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
    return len(b) + v_pos.bit_count() - v_neg.bit_count()


def brute_force_line_dedup(documents, percent):
    occurrences = {}
    for doc_id, text in sorted(
        set(documents), key=lambda doc: (doc[0] is None, doc[0])
    ):
        for line_no, line in enumerate((text or "").split("\n")):
            if words := regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()):
                occurrences.setdefault(" ".join(words), []).append(
                    (doc_id, text, line_no)
                )
    lines = list(occurrences)

    def is_similar(a, b):
        return 100 * levenshtein(a, b) <= (100 - percent) * max(len(a), len(b))

    links = (
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if is_similar(lines[a], lines[b])
    )
    retained = {
        occurrences[lines[group]][0]
        for group in find_connected_components(len(lines), links)
    }
    removed = {
        occurrence for matches in occurrences.values() for occurrence in matches
    } - retained
    for doc_id, text in documents:
        doc_lines = dict(enumerate((text or "").split("\n")))
        removed_lines = [
            line_no for line_no in doc_lines if (doc_id, text, line_no) in removed
        ]
        kept_text = "\n".join(
            line for line_no, line in doc_lines.items() if line_no not in removed_lines
        )
        yield doc_id, len(doc_lines), removed_lines, kept_text


def assert_matches_brute_force(spark, max_bits, percent):
    documents_df = table(spark, make_corpus()).withColumns(
        {"kept_text": lit(1), "line": lit(2)}
    )
    deduped_df = remove_repeated_lines(documents_df, max_bits, percent)
    actual_df = deduped_df.select("doc_id", "n_lines", "removed_lines", "kept_text")
    assert to_multiset(actual_df) == to_multiset(
        brute_force_line_dedup(make_corpus(), percent)
    )


def test_keeps_one_occurrence_per_connected_component(spark):
    assert_matches_brute_force(spark, max_bits=3, percent=80)


def test_finds_links_missed_by_pivots(spark, as_if_large):
    assert_matches_brute_force(spark, max_bits=6, percent=97)


def test_links_similar_lines_regardless_of_signature_distance(spark):
    # The misspelt lines are synthetic test data.
    lines = [
        "abcde",
        "abxde",
        "abcdefghij",
        "abcxefgxij",
        "z" * 300,
        "z" * 270 + "y" * 30,
    ]
    lines += ["the quick brown foxes leap off", "the xuickxbrowx foxxs lexp ofx"]
    for seed, n_words in enumerate([3, 5, 8, 12, 20, 40, 80] * 5):
        line = make_random_text(100 + seed, n_words)
        misspelt = "".join("x" if i % 20 == 7 else char for i, char in enumerate(line))
        lines += [line, apply_random_edits(line, seed, 1 + n_words // 8), misspelt]
    documents = list(enumerate(lines))
    deduped_df = remove_repeated_lines(table(spark, documents))
    actual_df = deduped_df.select("doc_id", "n_lines", "removed_lines", "kept_text")
    assert to_multiset(actual_df) == to_multiset(brute_force_line_dedup(documents, 80))


def test_seeds_are_shuffled_in_batches_and_spelling_column_adds_no_shuffle(
    spark, monkeypatch
):
    original_store, plans = ScratchSpace.store, []

    def spy_store(scratch, df):
        plans.append(get_physical_plan(df))
        return original_store(scratch, df)

    monkeypatch.setattr(ScratchSpace, "store", spy_store)
    monkeypatch.setattr(line_dedup, "LINES_PER_PART", 50, raising=False)
    assert_matches_brute_force(spark, max_bits=3, percent=80)
    (spelling_plan,) = (plan for plan in plans if "AS spelling" in plan)
    assert "AS spelling" in spelling_plan.split("Exchange")[0]
    assert sum("Window [count" in plan and "pmod(key" in plan for plan in plans) > 1


def make_spellings_df(spark, lines):
    rows = [(node, line, len(line)) for node, line in enumerate(lines)]
    return spark.createDataFrame(
        rows, "node bigint, spelling string, length bigint"
    ).coalesce(2)


def test_seeds_are_smallest_hashes_even_when_few_are_below_threshold(spark):
    lines = [make_random_text(seed, 30 + seed) for seed in range(100)]
    lines += [make_random_text(seed, 1 + seed) * 50 for seed in range(20)] + [
        "z" * 5000
    ]
    expected = []
    for node, line in enumerate(lines):
        offsets_by_hash = {}
        for i in range(len(line) - 15):
            digest = xxhash.xxh64_digest(line[i : i + 16].encode("utf-32-be"), seed=42)
            offsets_by_hash.setdefault(int.from_bytes(digest, signed=True), []).append(
                2 * i - len(line)
            )
        smallest = sorted(offsets_by_hash.items())[:24]
        expected += [
            (key, len(line), (offsets[0], offsets[-1]), node)
            for key, offsets in smallest
        ]
    with ScratchSpace(spark) as scratch:
        assert to_multiset(
            line_dedup._extract_seeds(
                scratch, make_spellings_df(spark, lines), 80, parts=2
            )
        ) == to_multiset(expected)


def test_edit_lower_bound_rejects_lines_sharing_only_a_quotation(spark):
    lines = [
        f"{make_random_text(seed, 40)} {make_random_text(0, 8)} {make_random_text(50 + seed, 40)}"
        for seed in range(1, 11)
    ]
    rows = [
        (a, b, len(a), len(b), max(len(a), len(b)) // 5)
        for a, b in combinations(lines, 2)
    ]
    schema = "a string, b string, a_length bigint, b_length bigint, allowed bigint"
    bounds_df = line_dedup._with_edit_lower_bound(spark.createDataFrame(rows, schema))
    assert bounds_df.filter("fewest_edits > allowed").count() == len(rows)


def test_strict_edit_bound_resolves_pairs_sharing_a_long_quotation(spark):
    # Synthetic lines of 100 characters, of which the first 20 or 21 differ.
    pairs = [
        [char * edits + make_random_text(0, 60)[edits:100] for char in "01"]
        for edits in (20, 21)
    ]
    rows = [(a, b, 100, 100, 20, levenshtein(a, b)) for a, b in pairs]
    schema = "a string, b string, a_length bigint, b_length bigint, allowed bigint, edits int"
    bounds_df = line_dedup._with_edit_lower_bound(spark.createDataFrame(rows, schema))
    actual_df = bounds_df.filter("fewest_edits <= allowed").select(
        "edits", line_dedup._passes_strict_edit_bound()
    )
    assert to_multiset(actual_df) == to_multiset([(20, True), (21, False)])


def make_keyed_nodes_df(spark, rows):
    schema = "key bigint, length bigint, span struct<first: bigint, last: bigint>, node bigint"
    return spark.createDataFrame(rows, schema).coalesce(2)


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total number of shuffle records written."""

    def count_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_subtree(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        n_written = metric.get().value() if node.nodeName() == "Exchange" else 0
        return n_written + sum(
            count_subtree(children.apply(i)) for i in range(children.size())
        )

    df = df.select("*")
    df.collect()
    return count_subtree(df._jdf.queryExecution().executedPlan())


def test_does_not_shuffle_pairs_sharing_a_seed_at_distant_offsets(spark, monkeypatch):
    original_store = ScratchSpace.store
    shuffle_counts = []
    n_lines = 500

    def spy_store(scratch, df):
        shuffle_counts.append(count_shuffled_rows(df))
        return original_store(scratch, df)

    monkeypatch.setattr(ScratchSpace, "store", spy_store)
    # Synthetic lines, of which only two contain the seed at any given offset.
    lines = [
        (char * i + "b" * 16).ljust(n_lines, char)
        for i in range(n_lines // 2)
        for char in "ac"
    ]
    spans = [(2 * line.index("b") - n_lines,) * 2 for line in lines]
    seeds_df = make_keyed_nodes_df(
        spark, [(7, n_lines, span, node) for node, span in enumerate(spans)]
    )
    variants_df = make_spellings_df(spark, lines).withColumn("signature", col("node"))
    near_pairs_df = spark.createDataFrame([], "low bigint, high bigint")
    with ScratchSpace(spark) as scratch:
        assert line_dedup._group_variants(
            scratch, variants_df, near_pairs_df, [seeds_df], 100
        ).isEmpty()
    assert n_lines <= max(shuffle_counts) <= 20 * n_lines


def test_finds_all_alignable_cross_group_pairs_within_key(spark, as_if_large):
    rng = Random(0)
    groups = {node: node % 3 for node in range(45)}
    offsets_by_key = {
        key: {
            node: rng.randint(-40, 40) for node in sorted(rng.sample(range(60), size))
        }
        for key, size in enumerate([1, 2, 2, 3, 4, 10, 30, 60])
    }
    expected = {
        (left, right, *sorted(group_ids))
        for offsets in offsets_by_key.values()
        for left, right in combinations(offsets, 2)
        if len(group_ids := {groups.get(left, left), groups.get(right, right)}) == 2
        and abs(offsets[left] - offsets[right]) <= 20
    }
    rows = [
        (key, 100, (pos, pos), node)
        for key, offsets in offsets_by_key.items()
        for node, pos in offsets.items()
    ]
    groups_df = spark.createDataFrame(list(groups.items()), "node bigint, group bigint")
    actual_df = line_dedup._find_cross_group_pairs_within_key(
        make_keyed_nodes_df(spark, rows), groups_df, 80
    )
    assert to_multiset(actual_df) == to_multiset(expected)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_pruning_and_batching_preserve_results_near_edit_threshold(
    spark, monkeypatch, percent
):
    # The garbled lines are synthetic test data.
    rng, lines = Random(percent), []
    for alphabet in ["ab ", "abcdefghijklmnopqrstuvwxyz ", "aéĩжщ語言𓀀𓁀 "] * 150:
        line = rng.choices(alphabet, k=rng.choice([1, 2, 5, 12, 40, 150, 300]))
        edited = line.copy()
        edit_ops = rng.choices([(0, 1), (1, 0), (1, 1)], k=2)
        edits = min(
            len(line), max(0, len(line) * (100 - percent) // 100 + rng.randint(-1, 2))
        )
        for pos in sorted(rng.sample(range(len(line)), edits), reverse=True):
            n_deleted, n_inserted = edit_ops[2 * pos // len(line)]
            edited[pos : pos + n_deleted] = "0" * n_inserted
        lines += rng.sample(["".join(line), "".join(edited) or "0"], 2)
    pairs = [(node, node + 1) for node in range(0, len(lines), 2)]

    def is_similar(a, b):
        return 100 * levenshtein(a, b) <= (100 - percent) * max(len(a), len(b))

    monkeypatch.setattr(line_dedup, "PAIRS_PER_PART", 200)
    pairs_df = spark.createDataFrame(pairs, "one bigint, other bigint").coalesce(2)
    with ScratchSpace(spark) as scratch:
        actual = to_multiset(
            line_dedup._find_links(
                scratch, pairs_df, make_spellings_df(spark, lines), percent
            )
        )
    assert actual == to_multiset(
        pair for pair in pairs if is_similar(lines[pair[0]], lines[pair[1]])
    )


def test_skips_full_comparison_for_dissimilar_lines_sharing_a_seed(spark, monkeypatch):
    original_similar = line_dedup._similar
    pair_counts = []

    def spy_similar(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_similar(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_similar", spy_similar)
    monkeypatch.setattr(line_dedup, "PAIRS_TO_SCREEN", 1000, raising=False)
    lines = [
        f"{make_random_text(seed, 40)} {make_random_text(0, 4)} {make_random_text(100 + seed, 40)}"
        for seed in range(1, 61)
    ]
    lines.append(apply_random_edits(lines[30], 0, 3))
    seeds_df = make_keyed_nodes_df(
        spark, [(7, len(line), (0, 0), node) for node, line in enumerate(lines)]
    )
    variants_df = make_spellings_df(spark, lines).withColumn("signature", col("node"))
    near_pairs_df = spark.createDataFrame([], "low bigint, high bigint")
    with ScratchSpace(spark) as scratch:
        groups = dict(
            line_dedup._group_variants(
                scratch, variants_df, near_pairs_df, [seeds_df], 80
            ).collect()
        )
    assert groups == {30: groups[60], 60: groups[30]}
    assert sum(pair_counts) <= 2 * len(lines)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_prefilter_keeps_pairs_at_edit_threshold(spark, monkeypatch, percent):
    # The garbled lines are synthetic test data.
    rng, lines = Random(percent), []
    for alphabet in ["ab ", "abcdefghijklmnopqrstuvwxyz ", "aéĩжщ語言𓀀𓁀 "]:
        for length in [1, 2, 5, 30, 31, 32, 61, 62, 63, 100, 155, 310, 311, 700, 1500]:
            line = "".join(rng.choices(alphabet, k=length))
            max_edits = length * (100 - percent) // 100
            shift = max_edits // 2
            overlap = length - max_edits // 2
            variants = [line[max_edits:], line[: length - max_edits]]
            variants += ["~" * shift + line[:overlap], line[shift:] + "~" * shift]
            for _ in range(10):
                edited = list(line)
                edit_ops = rng.choices([(0, 1), (1, 0), (1, 1)], k=2)
                for pos in sorted(rng.sample(range(length), max_edits), reverse=True):
                    n_deleted, n_inserted = edit_ops[2 * pos // length]
                    edited[pos : pos + n_deleted] = "~" * n_inserted
                variants.append("".join(edited))
            lines += [
                text for variant in variants for text in (line, variant, variant, line)
            ]
    pairs = [(node, node + 1) for node in range(0, len(lines), 2)]
    dissimilar_pair = (len(lines), len(lines) + 1)
    variants_df = make_spellings_df(spark, [*lines, "abc" * 100, "xyz" * 100])

    monkeypatch.setattr(line_dedup, "PAIRS_TO_SCREEN", 1000)
    monkeypatch.setattr(line_dedup, "PAIRS_PER_PART", 500)
    pairs_df = spark.createDataFrame(
        [*pairs, dissimilar_pair], "one bigint, other bigint"
    ).coalesce(2)
    with ScratchSpace(spark) as scratch:
        assert to_multiset(
            line_dedup._prefilter_pairs(scratch, pairs_df, variants_df, percent)
        ) == to_multiset(pairs)


@pytest.mark.parametrize("signatures", [0, 10**6, 10**9, 10**12])
def test_close_signatures_match_on_a_block_mask_at_every_scale(signatures):
    masks = build_block_masks(signatures, 3)
    rng = Random(0)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(63), 3))
        assert any(flipped_bits & mask == 0 for mask in masks)
    assert all(signatures <= 256 * 2 ** mask.bit_count() for mask in masks)
