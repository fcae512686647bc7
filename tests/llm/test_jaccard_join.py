"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations, product
from random import Random

import pyarrow as pa
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    find_connected_components,
    apply_random_edits,
    make_random_text,
    table,
)
from vanehouse.llm.jaccard_join import link_similar_documents
from vanehouse.llm.set_relations import Block, compute_overlaps, probe_posting_lists


def make_corpus():
    shared_prefix, chained_text = make_random_text(1, 90), make_random_text(2, 100)
    texts = [
        apply_random_edits(make_random_text(3, 150), seed, seed % 6)
        for seed in range(90)
    ]
    texts += [
        f"{shared_prefix} {make_random_text(100 + seed, seed)}" for seed in range(40)
    ]
    texts += [
        chained_text := apply_random_edits(chained_text, seed, 1) for seed in range(40)
    ]
    texts += [
        " ".join(make_random_text(4, 14).split()[:num_words])
        for num_words in range(1, 15)
    ]
    texts += [make_random_text(200 + seed, 12, "a") for seed in range(20)]
    texts += ["One\ttwo", "one  TWO\n", "two one", "É", "é"]
    return [*enumerate(texts), *EDGE_CASE_DOCUMENTS]


def brute_force_jaccard_join(documents, width, percent):
    documents = sorted(documents, key=lambda doc: (doc[0] is None, doc[0]))
    shingle_sets = []
    for _, text in documents:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(enumerate(shingle_sets), 2)
        if a & b and 100 * len(a & b) >= percent * len(a | b)
    ]
    components = find_connected_components(len(shingle_sets), edges)
    endpoints = [node for edge in edges for node in edge]
    return [
        (
            documents[node][0],
            len(shingle_sets[node]),
            documents[component][0],
            endpoints.count(node),
            node == component,
        )
        for node, component in enumerate(components)
    ]


def assert_matches_brute_force(spark, width, percent, block_sets):
    docs = table(spark, make_corpus()).withColumns({"size": lit("?"), "set_id": lit(0)})
    linked_df = link_similar_documents(docs, width, percent, block_sets)
    actual_df = linked_df.select(
        "doc_id", "n_shingles", "component_id", "n_links", "kept"
    )
    assert to_multiset(actual_df) == to_multiset(
        brute_force_jaccard_join(make_corpus(), width, percent)
    )


def test_links_and_components_match_brute_force(spark):
    assert_matches_brute_force(spark, width=5, percent=80, block_sets=256)


def test_matches_brute_force_with_small_blocks_and_shuffle_joins(spark, as_if_large):
    assert_matches_brute_force(spark, width=3, percent=70, block_sets=6)


def test_index_probe_returns_exactly_the_pairs_passing_length_and_position_filters():
    rng = Random(0)
    entries = [
        (rng.randint(20, 30), rng.randrange(7), family_id) for family_id in range(80)
    ]
    postings = pa.array(
        [
            [
                dict(zip(("size", "position", "family"), entry))
                for entry in sorted(entries)
            ]
        ]
    )
    expected = {
        (min(a, b), max(a, b))
        for (size, position, a), (other_size, other_position, b) in product(
            entries, entries
        )
        if a != b
        and other_size <= size
        and min(size - position, other_size - other_position) * 180
        >= 80 * (size + other_size)
    }
    candidate_pairs = probe_posting_lists(postings, postings, 80).to_pylist()
    assert {tuple(pair.values()) for pair in candidate_pairs} == expected


def test_overlaps_from_anchor_deltas_match_set_intersections():
    rng = Random(0)

    def make_random_block():
        anchor, *member_sets = (set(rng.sample(range(40), 25)) for _ in range(7))
        metadata = {"set_id": 0, "size": 25, "copies": 1}
        members = [
            {"added": [*member - anchor], "removed": [*anchor - member], **metadata}
            for member in member_sets
        ]
        return member_sets, Block(
            pa.scalar({"number": 0, "anchor": [*anchor], "members": members})
        )

    (left_sets, left_block), (right_sets, right_block) = (
        make_random_block(),
        make_random_block(),
    )
    assert compute_overlaps(left_block, right_block).tolist() == [
        [len(a & b) for b in right_sets] for a in left_sets
    ]
