"""An exact Jaccard self-join on word shingles that shares computation between similar sets.

1. Identical sets are deduplicated, and sets with too many globally unique shingles are pruned.
2. The remaining sets' shingles are sorted by ascending frequency. Near-identical sets are grouped
   into a family and delta-encoded against its anchor set.
3. Each set's prefix is added to an inverted index by family. Probing the index, with size and
   position filters skipping whole blocks, yields candidate family pairs.
4. Candidates are verified by deriving each set's overlaps from those of its anchor.

A family's core holds the sets so close to the anchor that any two are guaranteed to match, so they
are never compared. Cost therefore stays linear even if a third of the corpus is duplicates or
near-duplicates of one text. Long posting lists and large families are split into tiles and blocks
of bounded size, and tasks return link counts and spanning trees instead of pairs. Family assignment
affects only performance.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from vanehouse.llm.arrays import group_into_lists
from vanehouse.llm.corpus import (
    DOCUMENT_KEY,
    annotate,
    join_on_document_key,
    select_key_and_text,
    slice_by_size,
)
from vanehouse.llm.set_relations import (
    Block,
    link_blocks,
    probe_posting_lists,
    build_shingle_sets,
)
from vanehouse.operators.components import connected_components
from vanehouse.operators.joins import prepare_lookup
from vanehouse.session import ScratchSpace, materialize_as_parquet

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BLOCK_SETS = 256

_SET_KEY = ("set_hash", "set_check")
_BANDS, _BAND_HASHES = 4, 3
# When sizing blocks, one set has the same weight as this many added or removed shingles.
_EDITS_PER_SET = 32
_PAIRS_PER_PROBE = 2**21


def link_similar_documents(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    block_size: int = BLOCK_SETS,
) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``component_id``, ``n_links`` and ``kept``.

    Text is ASCII lower-cased and split on ASCII whitespace. Each document becomes a set of
    ``width``-word shingles, compared by 64-bit hash; a shorter document forms a single shingle.
    Two documents are linked if their Jaccard similarity is at least ``percent``. ``n_links`` is a
    row's number of direct matches, and ``component_id`` is the smallest id in its connected
    component. One row with that id is ``kept`` per component; null ids sort last.

    A null or wordless text has an empty set, has no links and is kept. Duplicate rows link to each
    other. Other columns are ignored. ``block_size`` limits the work per task and does not affect
    the result.
    """
    texts = select_key_and_text(documents)
    with ScratchSpace(documents.sparkSession) as scratch:
        rows = scratch.store(_compute_set_metadata(texts, width))
        sets = scratch.store(_deduplicate_sets(rows))
        candidate_sets = _drop_isolated_sets(sets, texts, width, percent)
        shared = _find_shared_shingles(scratch, texts, candidate_sets, width)
        shared = scratch.store(
            shared.filter(size("shared") >= _ceil_percent("size", percent))
        )
        members = scratch.store(_assign_families(shared, percent))

        blocks = scratch.store(_build_blocks(members, shared, block_size))
        candidates = _find_candidate_families(scratch, members, percent, block_size)
        verified = _verify_block_pairs(
            blocks, _build_block_pairs(blocks, candidates), percent
        )
        links = scratch.store(verified.union(_build_core_links(members)))
        return materialize_as_parquet(
            _label_documents(rows, _find_components(scratch, sets, links))
        )


def _ceil_percent(size_col: str, percent: int) -> Column:
    return expr(f"({size_col} * {percent} + 99) DIV 100")


def _hash_sets(sets: pa.Array) -> np.ndarray:
    digests = [
        hashlib.sha256(shingles.values.to_numpy()).digest()[:16] for shingles in sets
    ]
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T


def _compute_set_metadata(texts: DataFrame, width: int) -> DataFrame:
    def compute_metadata(batch: pa.Array) -> list:
        sets = build_shingle_sets(batch, width)
        return [*_hash_sets(sets.to_lists()), sets.lengths]

    metadata = annotate(
        texts, compute_metadata, "set_hash long, set_check long, size long", ["text"]
    )
    return metadata.drop("text").withColumn("serial", monotonically_increasing_id())


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    sort_key = struct(
        col("doc_id").isNull().alias("anonymous"), *DOCUMENT_KEY, "serial"
    )
    return (
        rows.filter("size > 0")
        .groupBy(*_SET_KEY, "size")
        .agg(count("*").alias("copies"), F.min(sort_key).alias("first"))
        .withColumn("set_id", monotonically_increasing_id())
    )


def _drop_isolated_sets(
    sets: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Drop sets with too many provably unique shingles to reach the similarity threshold.

    Only a sampled range of hashes is counted, across all documents. The range is wide enough to
    prune a typical document, and sets that cannot be ruled out are retained.
    """

    def sample_shingles(batch: pa.Array) -> list:
        sets = build_shingle_sets(batch, width)
        indices = np.flatnonzero(sets.values % 100 < 1.6 * (100 - percent))
        samples = group_into_lists(
            sets.owners(indices), len(sets), sets.values[indices]
        )
        return [_hash_sets(sets.to_lists())[0], samples]

    unique_counts = (
        annotate(
            texts.select("text"),
            sample_shingles,
            "set_hash long, counted array<long>",
            ["text"],
        )
        .select("set_hash", explode("counted").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("set_hash").alias("set_hash"), F.max("set_hash").alias("last_holder")
        )
        .filter("set_hash = last_holder")
        .groupBy("set_hash")
        .count()
    )
    max_overlap = col("size") - coalesce("count", lit(0))
    has_hash_collision = count("*").over(Window.partitionBy("set_hash")) > 1
    return (
        sets.join(unique_counts, "set_hash", "left")
        .withColumn(
            "open", (max_overlap >= _ceil_percent("size", percent)) | has_hash_collision
        )
        .filter("open")
        .select("first.doc_id", "first.text_hash", "set_id", "size", "copies")
    )


def _find_shared_shingles(
    scratch: ScratchSpace, texts: DataFrame, sets: DataFrame, width: int
) -> DataFrame:
    """Return each set's shingles that occur in other sets, rarest first, with total frequency."""

    def extract_shingles(batch: pa.Array) -> list:
        return [build_shingle_sets(batch, width).to_lists()]

    shingled = annotate(
        join_on_document_key(texts, sets, "inner"),
        extract_shingles,
        "shingles array<long>",
        ["text"],
    )
    sets = scratch.store(
        shingled.drop("text", *DOCUMENT_KEY).dropDuplicates(["set_id"])
    )
    postings = sets.select("set_id", explode("shingles").alias("shingle"))
    frequencies = scratch.store(postings.groupBy("shingle").count().filter("count > 1"))
    return (
        postings.join(frequencies.hint("merge"), "shingle")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "shared"
            ),
            F.sum("count").alias("holders"),
        )
        .join(sets.drop("shingles"), "set_id")
    )


def _assign_families(shared: DataFrame, percent: int) -> DataFrame:
    """Delta-encode each set against the most representative similar set, or against itself."""

    def min_hash(seed: int) -> Column:
        return array_min(
            transform("shared", lambda shingle: xxhash64(lit(seed), shingle))
        )

    seeds = np.arange(_BANDS * _BAND_HASHES).reshape(_BANDS, -1).tolist()
    bands = shared.select(
        "set_id",
        struct((col("holders") / col("size")).alias("typicality"), "set_id").alias(
            "rank"
        ),
        explode(array(*(xxhash64(*map(min_hash, band)) for band in seeds))).alias(
            "band"
        ),
    )
    band_anchors = bands.groupBy("band").agg(F.max("rank").alias("leader"))
    candidate_anchors = (
        bands.join(prepare_lookup(band_anchors), "band")
        .select("set_id", "leader.typicality", col("leader.set_id").alias("family"))
        .filter("family != set_id")
        .distinct()
    )
    overlap = size("anchor") - size("removed")
    delta = struct(
        "typicality", "family", size("anchor").alias("base"), "added", "removed"
    )
    deltas = (
        candidate_anchors.join(_select_anchors(shared), "family")
        .join(shared, "set_id")
        .withColumn("added", array_except("shared", "anchor"))
        .withColumn("removed", array_except("anchor", "shared"))
        .filter(overlap * 1.5 >= greatest("size", size("anchor")))
        .groupBy("set_id")
        .agg(F.max(delta).alias("relation"))
    )
    empty_array = array().cast("array<long>")
    num_unique = col("size") - size("shared")
    members = shared.join(deltas, "set_id", "left").select(
        "set_id",
        "size",
        "copies",
        coalesce("relation.family", "set_id").alias("family"),
        coalesce("relation.base", size("shared")).cast("long").alias("base"),
        coalesce("relation.added", empty_array).alias("added"),
        coalesce("relation.removed", empty_array).alias("removed"),
        num_unique.alias("prefix_position"),
        F.slice("shared", 1, size("shared") - _ceil_percent("size", percent) + 1).alias(
            "prefix"
        ),
    )
    # Two sets share all anchor shingles that neither removes. Check this set's half of the bound.
    overlap_bound = (col("base") - 2 * size("removed")) * (100 + percent)
    return members.withColumn("core", overlap_bound >= 2 * percent * col("size"))


def _select_anchors(shared: DataFrame) -> DataFrame:
    return shared.select(col("set_id").alias("family"), col("shared").alias("anchor"))


def _build_blocks(members: DataFrame, shared: DataFrame, block_size: int) -> DataFrame:
    weight = 1 + (size("added") + size("removed")) / _EDITS_PER_SET
    block_counts = members.groupBy("family", "core").agg(
        ceil(F.sum(weight) / block_size).alias("parts")
    )
    salt = pmod(xxhash64("set_id"), coalesce("parts", lit(1)))
    member = struct("set_id", "size", "copies", "added", "removed")
    return (
        members.join(
            prepare_lookup(block_counts.filter("parts > 1")), ["family", "core"], "left"
        )
        .groupBy("family", "core", salt.alias("part"))
        .agg(collect_list(member).alias("members"))
        .join(_select_anchors(shared), "family")
        .withColumn("number", monotonically_increasing_id())
    )


def _find_candidate_families(
    scratch: ScratchSpace, members: DataFrame, percent: int, tile_size: int
) -> DataFrame:
    postings = scratch.store(
        members.select("*", posexplode("prefix").alias("place", "shingle"))
        .groupBy("shingle", "size", "family")
        .agg(F.min(col("prefix_position") + col("place")).alias("position"))
    )
    tile_counts = (
        postings.groupBy("shingle")
        .agg(
            count("*").alias("length"),
            (F.min("family") < F.max("family")).alias("mixed"),
        )
        .filter("mixed")
        .select("shingle", ceil(col("length") / tile_size).alias("tiles"))
    )
    tiles = scratch.store(
        postings.join(prepare_lookup(tile_counts), "shingle")
        .groupBy("shingle", pmod(xxhash64("family", "size"), "tiles").alias("tile"))
        .agg(
            sort_array(collect_list(struct("size", "position", "family"))).alias(
                "entries"
            )
        )
    )

    def probe_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for probes, entries in (batch.columns for batch in batches):
            pair_counts = pc.multiply(
                probes.value_lengths().cast("int64"), entries.value_lengths()
            )
            for chunk in slice_by_size(pair_counts.to_numpy(), _PAIRS_PER_PROBE):
                yield from probe_posting_lists(
                    probes[chunk], entries[chunk], percent
                ).to_batches()

    return (
        tiles.join(tiles.toDF("shingle", "probe_tile", "probes"), "shingle")
        .repartition("shingle", "tile", "probe_tile")
        .select("probes", "entries")
        .mapInArrow(probe_tiles, "one long, other long")
        .distinct()
    )


def _build_block_pairs(blocks: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair all blocks across candidate families, and blocks within a family unless both are core."""
    block_ids = blocks.select("family", "core", "number")
    left = block_ids.toDF("one", "core", "left")
    right = block_ids.toDF("other", "fixed", "right")
    cross_family = candidates.join(left, "one").join(right, "other")
    same_family = left.filter("NOT core").join(
        right, expr("one = other AND (fixed OR left <= right)")
    )
    return cross_family.select("left", "right").union(
        same_family.select("left", "right")
    )


def _verify_block_pairs(blocks: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    def compute_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            links = [
                link_blocks(*map(Block, pair), percent) for pair in zip(*batch.columns)
            ]
            yield pa.record_batch(
                list(np.concatenate(links).T), ["set_id", "root", "links"]
            )

    block_data = blocks.select("number", struct("number", "anchor", "members"))
    return (
        pairs.join(block_data.toDF("left", "left_block"), "left")
        .join(block_data.toDF("right", "right_block"), "right")
        .select("left_block", "right_block")
        .mapInArrow(compute_links, "set_id long, root long, links long")
    )


def _build_core_links(members: DataFrame) -> DataFrame:
    core = members.filter("core")
    totals = core.groupBy("family").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("all")
    )
    linked = core.join(prepare_lookup(totals), "family")
    return linked.select("set_id", "root", col("all") - col("copies"))


def _find_components(
    scratch: ScratchSpace, sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``n_links`` and the component's ``first`` row for each linked or duplicated set."""
    edges = links.select(col("set_id").alias("one"), col("root").alias("other"))
    labels = connected_components(edges).toDF("set_id", "component")
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("partners"))
    linked = scratch.store(
        sets.join(labels, "set_id", "left")
        .join(link_counts, "set_id", "left")
        .withColumn("component", coalesce("component", "set_id"))
        .withColumn("n_links", coalesce("partners", lit(0)) + col("copies") - 1)
        .filter("n_links > 0")
    )
    canonical = linked.groupBy("component").agg(F.min("first").alias("first"))
    return linked.select(*_SET_KEY, "component", "n_links").join(
        prepare_lookup(canonical), "component"
    )


def _label_documents(rows: DataFrame, components: DataFrame) -> DataFrame:
    is_isolated = col("first").isNull()
    return rows.join(prepare_lookup(components), list(_SET_KEY), "left").select(
        *DOCUMENT_KEY,
        col("size").alias("n_shingles"),
        when(is_isolated, col("doc_id"))
        .otherwise(col("first.doc_id"))
        .alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (is_isolated | (col("first.serial") == col("serial"))).alias("kept"),
    )
