"""Remove exact and near-duplicate lines across a corpus. No Python runs on the executors.

Candidate pairs come from two sources. Lightly edited lines have close 63-bit SimHash signatures.
These match on all but a few bit blocks, so an equi-join on combinations of blocks finds them
(Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007). Heavier edits flip
too many bits but leave substrings intact, so lines are also joined on seeds: their character
n-grams with the smallest hashes.

Identical lines are deduplicated first, then identical signatures. Each line is compared with its
pivot lines, and only lines that remain in different groups are compared with each other. A cluster
of near duplicates thus takes linear work, with the same groups as comparing all candidate pairs.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_position,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat_ws,
    decode,
    element_at,
    encode,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from vanehouse.llm.corpus import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_key_and_text,
    whole_text,
)
from vanehouse.llm.edit_screen import filter_candidate_pairs, pack_bit_planes
from vanehouse.operators.components import connected_components
from vanehouse.operators.joins import prepare_lookup
from vanehouse.session import ScratchSpace, overridden

MAX_HAMMING_DISTANCE = 3
SIMILARITY_PERCENT = 80
# Shuffled seeds are larger than their texts, so batch them to limit peak shuffle disk usage.
LINES_PER_PART, MOST_PARTS = 100_000, 8
# Candidate pairs are batched too, because each is shuffled with the text of a line.
PAIRS_PER_PART = 1_000_000
# Below this many pairs, comparing them is faster than planning and compiling the prefilter.
PAIRS_TO_SCREEN = 100_000

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_LINE_KEY = ["signature", "line_hash"]
# Weight words by length to downweight short common ones, with a cap so no word dominates a line.
_MAX_WORD_WEIGHT = 8
# A bigint packs three 21-bit counters, so 21 sums count the votes for all bits of a signature.
_BITS, _LANE = 63, 21
_LANE_ONES = 1 + 2**_LANE + 4**_LANE
_MOST_VOTES = 2 ** (_LANE - 1) - 1
# Comparing this many signatures costs about as much as shuffling one.
_SIGNATURES_PER_KEY = 64
_LOOKAHEAD_WORDS = 1000
# Seed size in characters, keyed by the minimum length of a pair's longer line. For the first three
# sizes, lines that are 80% similar always share an n-gram, and every n-gram is a seed.
_SEED_SIZES = {1: 2, 8: 3, 16: 4, 32: 10, 64: 12, 128: 16}
_SHORT_LINE, _SEEDS = 32, 24
# A bound expected to retain this many of a line's hashes nearly always retains all of its seeds.
_SHORTLIST, _GREATEST_HASH = 36, 2**63 - 1
# Below these lengths, the exact edit distance is cheaper than the greedy upper bound. The first
# threshold applies to any pair of lines, the second to pairs that are likely to be similar.
_LONG_LINE, _LONG_CLOSE_LINE = 2000, 128
# Segment sizes tried in order when searching for a substring missing from the other line.
_PIECE_SIZES = sorted({round(3 * 1.25**power) for power in range(28)})
# The normalised lines are a second copy of the corpus, so stronger compression pays off.
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
# Split the prefiltering of a line with many candidates across tasks, despite the extra shuffle.
_SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def remove_repeated_lines(
    documents: DataFrame,
    max_bits: int = MAX_HAMMING_DISTANCE,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Add ``n_lines``, ``removed_lines`` and ``kept_text`` to each document.

    Lines are normalised to lower-case alphanumeric words separated by single spaces. Two lines
    match if their edit similarity (1 - Levenshtein distance / longer length) is at least
    ``percent``. They are compared if they share a seed or if their signatures differ in at most
    ``max_bits``. At 80 percent or above, this finds every match between lines of under 32
    characters. Longer matches can be missed, mainly if small edits are spread across the line.

    Each connected component keeps its first occurrence in the smallest ``doc_id``, with null ids
    sorted last. ``removed_lines`` holds the zero-based line numbers of the other occurrences, and
    ``kept_text`` is the text without them.

    Lines with no words are always kept, and a null or empty text counts as one such line. Rows with
    the same id and text are treated as one document and get the same result.
    """
    spark = documents.sparkSession
    texts = select_key_and_text(documents)
    with ScratchSpace(spark) as scratch, overridden(spark, _COMPRESSION_CONF):
        occurrences = scratch.store(compute_line_signatures(texts))
        position = struct(
            col("doc_id").isNull().alias("anonymous"), *DOCUMENT_KEY, "line_no"
        )
        lines = scratch.store(
            occurrences.groupBy(*_LINE_KEY).agg(
                F.min(position).alias("first"), F.count("*").alias("n")
            )
        )
        signature_pairs = scratch.store(_find_near_signatures(scratch, lines, max_bits))
        variants = scratch.store(_build_line_variants(texts, lines))
        seed_batches = _find_shared_seeds(scratch, variants, percent)
        groups = _group_variants(
            scratch, variants, signature_pairs, seed_batches, percent
        )

        grouped = variants.select(*_LINE_KEY, "first", "node").join(groups, "node")
        first_per_group = grouped.groupBy("group").agg(F.min("first").alias("leader"))
        canonical_positions = (
            grouped.join(prepare_lookup(first_per_group), "group")
            .select(*_LINE_KEY, "leader")
            .union(lines.filter("n > 1").select(*_LINE_KEY, "first"))
            .groupBy(*_LINE_KEY)
            .agg(F.min("leader").alias("keeper"))
        )
        removals = (
            occurrences.join(prepare_lookup(canonical_positions), _LINE_KEY)
            .filter(position != col("keeper"))
            .groupBy(*DOCUMENT_KEY)
            .agg(sort_array(collect_list("line_no")).alias("removed_lines"))
        )
        return _apply_line_removals(join_on_document_key(documents, removals))


def compute_line_signatures(texts: DataFrame) -> DataFrame:
    """Return the document key, ``line_no``, ``line_hash`` and SimHash ``signature`` of each line.

    Each signature bit is a weighted vote of distinct word hashes. Lines with no words are skipped.
    """
    votes = (
        texts.select(
            *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .select(*DOCUMENT_KEY, "line_no", _extract_words("line").alias("words"))
        .withColumn("line_hash", xxhash64("words"))
        .withColumn(
            "cap",
            expr(f"least({_MAX_WORD_WEIGHT}, {_MOST_VOTES} DIV (size(words) + 1))"),
        )
        .withColumn("word", explode(array_distinct("words")))
        .withColumn("bits", xxhash64("word"))
        .withColumn("weight", least(octet_length("word"), "cap", lit(_MAX_WORD_WEIGHT)))
    )
    sum_exprs = (
        f"sum((bits >>> {bit} & {_LANE_ONES}) * weight) AS ayes{bit}"
        for bit in range(_LANE)
    )
    # Adding the bias sets a counter's top bit if and only if it has more than half of the votes.
    bias = expr(f"({_MOST_VOTES} - (sum(weight) >> 1)) * {_LANE_ONES} AS bias")
    totals = votes.groupBy(*DOCUMENT_KEY, "line_no", "line_hash").agg(
        bias, *map(expr, sum_exprs)
    )
    signature = " | ".join(
        f"(((ayes{bit} + bias) >>> {_LANE - 1 - bit}) & {_LANE_ONES << bit})"
        for bit in range(_LANE)
    )
    return totals.select(
        *DOCUMENT_KEY, "line_no", "line_hash", expr(signature).alias("signature")
    )


def build_block_masks(num_signatures: int, max_bits: int) -> list[int]:
    """Build bit masks such that signatures differing in at most ``max_bits`` match on at least one.

    The number and width of the masks grow with the signature count to limit join key collisions.
    """
    for num_blocks in range(max_bits + 1, _BITS + 1):
        if num_signatures <= _SIGNATURES_PER_KEY * 2 ** (
            _BITS * (num_blocks - max_bits) / num_blocks
        ):
            break
    blocks = [
        sum(1 << bit for bit in range(offset, _BITS, num_blocks))
        for offset in range(num_blocks)
    ]
    return [sum(subset) for subset in combinations(blocks, num_blocks - max_bits)]


def _extract_words(line: Column | str) -> Column:
    return regexp_extract_all(lower(line), lit(_WORD_PATTERN), 0)


def _find_near_signatures(
    scratch: ScratchSpace, lines: DataFrame, max_bits: int
) -> DataFrame:
    """Return unique signature pairs within ``max_bits``, plus self-pairs for shared signatures."""
    signatures = scratch.store(lines.groupBy("signature").count())
    masks = [
        lit(mask).cast("long")
        for mask in build_block_masks(signatures.count(), max_bits)
    ]
    masked = signatures.select("signature", explode(array(*masks)))

    def build_join_key(signature_col: str, mask_col: str) -> Column:
        return xxhash64(mask_col, col(signature_col).bitwiseAND(col(mask_col)))

    diff_bits = col("low").bitwiseXOR(col("high"))
    first_matching_mask = coalesce(
        *(when(diff_bits.bitwiseAND(mask) == 0, mask) for mask in masks)
    )
    near_pairs = masked.toDF("low", "mask").join(
        masked.toDF("high", "high_mask").hint("merge"),
        (build_join_key("low", "mask") == build_join_key("high", "high_mask"))
        & (col("low") < col("high"))
        & (bit_count(diff_bits) <= max_bits)
        & (col("mask") == first_matching_mask),
    )
    self_pairs = signatures.filter("count > 1").select("signature", "signature")
    return near_pairs.select("low", "high").union(self_pairs)


def _build_line_variants(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the distinct lines with their normalised text (``spelling``) and a ``node`` id.

    Duplicate input rows produce extra nodes. These have the same edges, so groups are unaffected.
    """
    lines_by_document = lines.groupBy("first.doc_id", "first.text_hash").agg(
        collect_list(struct(*_LINE_KEY, "first")).alias("wanted")
    )
    words = _extract_words(get("lines", "first.line_no"))
    return (
        join_on_document_key(texts, lines_by_document, "inner")
        .select("wanted", split("text", "\n").alias("lines"))
        .select("lines", inline("wanted"))
        .select(*_LINE_KEY, "first", concat_ws(" ", words).alias("spelling"))
        .withColumn("length", F.length("spelling").cast("long"))
        .withColumn("node", monotonically_increasing_id())
    )


def _split_into_batches(rows: DataFrame, column: str, count: int) -> list[DataFrame]:
    return [rows.filter(pmod(column, count) == batch_id) for batch_id in range(count)]


def _materialize_sequentially(
    scratch: ScratchSpace, parts: Iterable[DataFrame]
) -> DataFrame:
    return reduce(DataFrame.union, map(scratch.store, parts))


def _find_shared_seeds(
    scratch: ScratchSpace, variants: DataFrame, percent: int
) -> list[DataFrame]:
    """Store the :func:`_extract_seeds` seeds shared by multiple lines, in batches split by key."""

    def store_shared_seeds(seeds: DataFrame) -> DataFrame:
        counted = seeds.withColumn(
            "lines", F.count("*").over(Window.partitionBy("key"))
        )
        return scratch.store(counted.filter("lines > 1").drop("lines"))

    num_batches = min(variants.count() // LINES_PER_PART + 1, MOST_PARTS)
    with ScratchSpace(variants.sparkSession) as temp_scratch:
        return [
            store_shared_seeds(batch)
            for batch in _split_into_batches(
                _extract_seeds(temp_scratch, variants, percent, num_batches),
                "key",
                num_batches,
            )
        ]


def _extract_seeds(
    scratch: ScratchSpace, variants: DataFrame, percent: int, parts: int
) -> DataFrame:
    """Return one row per line and seed: the seed's ``key`` and the line's ``length`` and ``node``.

    A line gets seeds of the size for its own length and of the sizes for longer lines it may match.
    ``span`` holds the seed's first and last offset from the line's midpoint, in half characters.

    Only hashes under a bound are sorted. Lines with too few of them are reprocessed without it.
    """
    length = col("length")
    size = col("size")
    min_lengths = list(_SEED_SIZES)
    seed_sizes = [
        when((length * 100 >= start * percent) & (length < end), _SEED_SIZES[start])
        for start, end in zip(min_lengths, [*min_lengths[1:], length + 1])
    ]
    with_size = variants.withColumn("size", explode(array(*seed_sizes))).filter(
        size.isNotNull()
    )
    num_ngrams = length - size + 1
    bound = when(
        num_ngrams > _SHORTLIST,
        ((_SHORTLIST / num_ngrams - 0.5) * 2.0**64).cast("long"),
    )
    with_bound = with_size.withColumn("bound", bound.otherwise(_GREATEST_HASH))
    seeds = _materialize_sequentially(
        scratch,
        map(_select_seeds_under_bound, _split_into_batches(with_bound, "node", parts)),
    )

    incomplete_nodes = prepare_lookup(
        seeds.filter("key IS NULL").select("node", "size")
    )
    fallback_seeds = scratch.store(
        _select_seeds_from_all_ngrams(variants.join(incomplete_nodes, "node"))
    )
    return seeds.filter("key IS NOT NULL").drop("size").union(fallback_seeds)


def _explode_ngrams(lines: DataFrame) -> DataFrame:
    """Explode lines into n-grams of length ``size``, with the hash as ``key`` and offset as ``at``.

    As rows, n-grams are hashed by generated code, several times faster than inside an array.
    """
    # UTF-32 is fixed-width, so an n-gram can be sliced without scanning from the start of the line.
    return (
        lines.withColumn("wide", encode("spelling", "UTF-32"))
        .withColumn("at", explode(expr("sequence(0, int(greatest(length - size, 0)))")))
        .withColumn("key", expr("xxhash64(substring(wide, at * 4 + 1, size * 4))"))
    )


def _max_seed_count() -> Column:
    return when(col("size") < _SEED_SIZES[_SHORT_LINE], _SHORT_LINE).otherwise(_SEEDS)


def _select_seeds_under_bound(lines: DataFrame) -> DataFrame:
    """Select each line's seeds of its ``size``, or one null key if any may exceed its ``bound``."""
    # Always include the first n-gram so that a line with no hash under its bound is not dropped.
    candidates = (
        _explode_ngrams(lines)
        .filter("key <= bound OR at = 0")
        .groupBy("node", "size", "length", "bound")
        .agg(sort_array(collect_list(struct("key", "at"))).alias("grams"))
    )

    def get_midpoint_offset(index: Column) -> Column:
        return 2 * element_at("places", index.cast("int")) - col("length")

    bound = col("bound")
    min_hashes = F.slice(array_distinct("hashes"), 1, _max_seed_count())
    is_complete = (bound == _GREATEST_HASH) | (
        get("least", _max_seed_count() - 1) <= bound
    )
    first_offset = get_midpoint_offset(array_position("hashes", col("key")))
    last_offset = get_midpoint_offset(-array_position("backwards", col("key")))
    span = struct(first_offset.alias("first"), last_offset.alias("last"))
    return (
        candidates.withColumns({"hashes": col("grams.key"), "places": col("grams.at")})
        .withColumns({"least": min_hashes, "backwards": reverse("hashes")})
        .withColumn("key", explode_outer(when(is_complete, col("least"))))
        .select("key", "length", span.alias("span"), "node", "size")
    )


def _select_seeds_from_all_ngrams(lines: DataFrame) -> DataFrame:
    """Select each line's seeds of its ``size``, however long or repetitive the line is."""
    offset = expr("2 * at - length")
    rank = row_number().over(Window.partitionBy("node", "size").orderBy("key"))
    return (
        _explode_ngrams(lines)
        .groupBy("node", "size", "length", "key")
        .agg(
            struct(F.min(offset).alias("first"), F.max(offset).alias("last")).alias(
                "span"
            )
        )
        .withColumn("rank", rank)
        .filter(col("rank") <= _max_seed_count())
        .select("key", "length", "span", "node")
    )


def _group_variants(
    scratch: ScratchSpace,
    variants: DataFrame,
    signature_pairs: DataFrame,
    seed_batches: list[DataFrame],
    percent: int,
) -> DataFrame:
    """Assign each matched ``node`` a ``group`` by comparing with pivots, then across groups.

    A node has one row per blocking ``key``: its signature and each of its seeds.
    """

    def union_distinct(parts: Iterable[DataFrame]) -> DataFrame:
        return _materialize_sequentially(scratch, parts).distinct()

    paired_signatures = signature_pairs.select(
        explode(array("low", "high")).alias("key")
    ).distinct()
    full_span = "struct(-length AS first, length AS last) AS span"
    signature_nodes = variants.selectExpr(
        "signature AS key", "length", full_span, "node"
    )
    signature_nodes = scratch.store(
        signature_nodes.join(prepare_lookup(paired_signatures), "key", "left_semi")
    )
    pivots = _select_pivots(signature_nodes).select("key", "one")
    hub_pairs = (
        _find_hubs(signature_pairs)
        .join(pivots.toDF("hub", "one"), "hub")
        .join(pivots.toDF("own", "node"), "own")
    )
    pairs = [
        hub_pairs.select("one", "node"),
        *(_pair_with_pivots(df, percent) for df in (signature_nodes, *seed_batches)),
    ]
    pivot_pairs = scratch.store(
        union_distinct(_normalize_pairs(df).distinct() for df in pairs)
    )
    groups = connected_components(
        _find_links(scratch, pivot_pairs, variants, percent)
    ).toDF("node", "group")

    seed_pairs = (
        _find_cross_group_pairs_within_key(batch, groups, percent)
        for batch in seed_batches
    )
    cross_group_pairs = union_distinct(
        [
            _find_cross_group_pairs(signature_nodes, signature_pairs, groups, percent),
            *seed_pairs,
        ]
    )
    unchecked_pairs = scratch.store(
        cross_group_pairs.join(pivot_pairs, ["one", "other"], "left_anti")
    )
    candidate_pairs = _prefilter_pairs(scratch, unchecked_pairs, variants, percent)
    group_edges = _find_links(scratch, candidate_pairs, variants, percent).select(
        "low_group", "high_group"
    )
    merged_groups = connected_components(group_edges.toDF("one", "other")).toDF(
        "group", "merged"
    )
    return scratch.store(
        groups.join(merged_groups, "group", "left")
        .select("node", coalesce("merged", "group").alias("group"))
        .union(merged_groups)
        .distinct()
    )


def _select_pivots(nodes: DataFrame) -> DataFrame:
    pivot = F.min(struct("node", "length", "span")).alias("pivot")
    pivots = nodes.groupBy("key").agg(pivot).select("key", "pivot.*")
    return pivots.toDF("key", "one", "one_length", "one_span")


def _pair_with_pivots(nodes: DataFrame, percent: int) -> DataFrame:
    """Pair each node with the pivots of its keys."""
    pivot_pairs = nodes.join(_select_pivots(nodes).hint("merge"), "key")
    return pivot_pairs.filter(_may_align("", "one_", percent)).select("one", "node")


def _find_cross_group_pairs(
    nodes: DataFrame, keys: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """Return pairs of nodes in different groups whose keys are paired in ``keys``."""
    nodes = _with_group(nodes, groups)
    key_groups = nodes.select("key", "group").distinct()
    low_nodes = nodes.toDF("low", "low_length", "low_span", "one", "low_group")
    high_nodes = nodes.toDF("high", "high_length", "high_span", "other", "high_group")
    pairs = (
        keys.toDF("low", "high")
        .join(key_groups.toDF("low", "low_group"), "low")
        .join(key_groups.toDF("high", "high_group"), "high")
        .filter("low_group < high_group OR low_group > high_group AND low != high")
        .join(low_nodes.hint("merge"), ["low", "low_group"])
        .join(high_nodes.hint("merge"), ["high", "high_group"])
        .filter(_may_align("low_", "high_", percent))
    )
    return _normalize_pairs(
        pairs.select("one", "other", "low_group", "high_group")
    ).distinct()


def _find_cross_group_pairs_within_key(
    nodes: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """Return pairs of nodes that share a key but belong to different groups.

    The last join generates the pairs, so only those that may align are shuffled. A key's largest
    group appears on one side only, so the join scans fewer within-group than cross-group pairs.
    """
    nodes = _with_group(nodes, groups)
    largest_group = F.max(struct("count", "group")).over(Window.partitionBy("key"))[
        "group"
    ]
    smaller_groups = (
        nodes.groupBy("key", "group")
        .count()
        .select("key", col("group").alias("low_group"), largest_group.alias("largest"))
        .filter("low_group != largest")
    )
    low_nodes = nodes.toDF("key", "low_length", "low_span", "one", "low_group")
    high_nodes = nodes.toDF("key", "high_length", "high_span", "other", "high_group")
    pairs = (
        smaller_groups.join(low_nodes.hint("merge"), ["key", "low_group"])
        .join(high_nodes.hint("merge"), "key")
        .filter("high_group = largest OR low_group < high_group")
        .filter(_may_align("low_", "high_", percent))
    )
    group_cols = ["low_group", "high_group"]
    ordered_groups = [
        least(*group_cols).alias("low_group"),
        greatest(*group_cols).alias("high_group"),
    ]
    return _normalize_pairs(pairs.select("one", "other", *ordered_groups)).distinct()


def _with_group(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    grouped = nodes.join(groups, "node", "left")
    return grouped.select(*nodes.columns, coalesce("group", "node").alias("group"))


def _may_align(one: str, other: str, percent: int) -> Column:
    """Check whether the edit limit covers the length differences before and after the shared key.

    ``one`` and ``other`` are the prefixes of each line's ``length`` and ``span`` columns.
    """
    min_edits = expr(
        f"greatest(abs({one}length - {other}length),"
        f" {one}span.first - {other}span.last, {other}span.first - {one}span.last)"
    )
    return min_edits * 100 <= greatest(f"{one}length", f"{other}length") * (
        100 - percent
    )


def _find_hubs(signature_pairs: DataFrame) -> DataFrame:
    """Return each signature's highest-degree neighbour as its ``hub``."""
    edges = signature_pairs.filter("low < high").selectExpr(
        "stack(2, low, high, high, low) AS (own, hub)"
    )
    degrees = prepare_lookup(edges.groupBy("hub").count())
    rank = struct("count", "hub")
    return (
        edges.join(degrees, "hub").groupBy("own").agg(F.max(rank)["hub"].alias("hub"))
    )


def _normalize_pairs(pairs: DataFrame) -> DataFrame:
    """Order the first two columns as ``one`` < ``other`` and drop self-pairs."""
    node_cols = pairs.columns[:2]
    extra_cols = pairs.columns[2:]
    ordered = pairs.select(
        least(*node_cols).alias("one"), greatest(*node_cols).alias("other"), *extra_cols
    )
    return ordered.filter("one < other")


def _batch_pairs(pairs: DataFrame) -> list[DataFrame]:
    return _split_into_batches(
        pairs, "one", min(pairs.count() // PAIRS_PER_PART + 1, MOST_PARTS)
    )


def _get_paired_lines(pairs: DataFrame, variants: DataFrame) -> DataFrame:
    paired_nodes = prepare_lookup(
        pairs.select(explode(array("one", "other")).alias("node")).distinct()
    )
    return variants.join(paired_nodes, "node", "left_semi").select(
        "node", "spelling", "length"
    )


def _prefilter_pairs(
    scratch: ScratchSpace, pairs: DataFrame, variants: DataFrame, percent: int
) -> DataFrame:
    """Filter out most false-positive candidates without dropping any similar pair.

    False positives grow quadratically with the lines per seed, but each line is packed only once.
    """
    if pairs.count() < PAIRS_TO_SCREEN:
        return pairs
    spark = pairs.sparkSession
    with ScratchSpace(spark) as temp_scratch, overridden(spark, _SKEW_JOIN_CONF):
        packed_lines = temp_scratch.store(
            pack_bit_planes(_get_paired_lines(pairs, variants))
        )
        batches = _batch_pairs(pairs)
        return _materialize_sequentially(
            scratch,
            (filter_candidate_pairs(batch, packed_lines, percent) for batch in batches),
        )


def _find_links(
    scratch: ScratchSpace, pairs: DataFrame, variants: DataFrame, percent: int
) -> DataFrame:
    """Apply :func:`_similar` in batches and store the matching pairs."""
    return _materialize_sequentially(
        scratch, (_similar(batch, variants, percent) for batch in _batch_pairs(pairs))
    )


def _similar(pairs: DataFrame, variants: DataFrame, percent: int) -> DataFrame:
    """Return the node pairs whose lines are within the allowed edit distance.

    The exact Levenshtein distance is only needed when the lower and upper bounds are inconclusive.
    """
    paired_lines = _get_paired_lines(pairs, variants)
    text_pairs = (
        pairs.join(paired_lines.toDF("one", "a", "a_length"), "one")
        .join(paired_lines.toDF("other", "b", "b_length"), "other")
        .withColumn(
            "allowed", expr(f"greatest(a_length, b_length) * {100 - percent} DIV 100")
        )
        .filter("abs(a_length - b_length) <= allowed")
    )
    # Exploding stops the optimiser from pushing the preceding steps into the join condition.
    return (
        _with_edit_lower_bound(text_pairs)
        .filter("fewest_edits <= allowed")
        .select(inline(when(_within_edit_limit(), array(struct(*pairs.columns)))))
    )


def _within_edit_limit() -> Column:
    """Check whether ``a`` and ``b`` are within ``allowed`` edits, cheapest checks first."""
    max_edits = col("allowed")
    likely_similar = expr("fewest_edits * 2 <= allowed")
    passes_greedy = (_greedy_edit_upper_bound("a", "b") <= max_edits) | (
        _greedy_edit_upper_bound("b", "a") <= max_edits
    )
    is_long = col("a_length") >= when(likely_similar, _LONG_CLOSE_LINE).otherwise(
        _LONG_LINE
    )
    passes_exact = (likely_similar | _passes_strict_edit_bound()) & expr(
        "levenshtein(a, b, int(allowed)) >= 0"
    )
    return (is_long & passes_greedy) | passes_exact


def _with_edit_lower_bound(pairs: DataFrame) -> DataFrame:
    """Add ``fewest_edits``, a lower bound on the edit distance of pairs within ``allowed`` edits.

    The longer of ``a`` and ``b`` is split into segments, each just long enough to be missing from
    the other line at every position reachable within the edit limit. Each such segment needs its
    own edit. The accumulator is the position of the next segment or, once the line is exhausted,
    the negated number of segments started.

    Also adds ``reach`` (the edit limit as an integer), ``gap`` (the length difference) and
    ``ending`` (the position just past the longer line).
    """
    branches = _next_position_sql("at", "reach", _PIECE_SIZES)
    merge_sql = f"CASE WHEN at < 0 THEN at WHEN at > ending THEN -begun {branches} END"
    finish_sql = (
        "CASE WHEN at < 0 THEN -at - 1 WHEN at > ending THEN reach ELSE reach + 1 END"
    )
    segment_count_sql = f"aggregate(sequence(0, reach), 1, (at, begun) -> {merge_sql}, at -> {finish_sql})"
    operands = struct(
        _to_single_byte_chars(expr("if(a_length > b_length, a, b)")).alias("longer"),
        _to_single_byte_chars(expr("if(a_length > b_length, b, a)")).alias("shorter"),
        expr("int(allowed) AS reach"),
        expr("int(abs(a_length - b_length)) AS gap"),
        expr("int(greatest(a_length, b_length) + 1) AS ending"),
    )
    # This padding makes each segment's search window start at the segment's own position.
    lower_bound = explode(
        array(_line_pair_expr(segment_count_sql, lead="int((reach + gap) DIV 2)"))
    )
    return pairs.select("*", inline(array(operands))).withColumn(
        "fewest_edits", lower_bound
    )


def _passes_strict_edit_bound() -> Column:
    """Check a slower but tighter bound, using the columns added by :func:`_with_edit_lower_bound`.

    An unedited segment shifts by at most the number of preceding edits, and the remaining edits
    must still cover the length difference. This narrows the search window at both ends of a line.
    """
    lookbehind = "least(made, reach - made + gap)"
    lookahead = "least(made, reach - made - gap)"
    window = (
        f"struct(reach - {lookbehind} AS start, {lookbehind} + {lookahead} AS slack)"
    )
    windows = f"transform(sequence(0, reach), made -> {window})"
    branches = _next_position_sql(
        "at + places.start", "places.slack", [1, 2, *_PIECE_SIZES]
    )
    merge_sql = f"CASE WHEN at > ending THEN at {branches} END"
    return _line_pair_expr(
        f"aggregate({windows}, 1, (at, places) -> {merge_sql}) > ending", lead="reach"
    )


def _next_position_sql(start: str, slack: str, sizes: list[int]) -> str:
    """Build ``CASE`` branches for the position after the shortest unmatched segment of ``ours``.

    The segment begins at ``at`` and is searched for in ``theirs`` from ``start`` to
    ``start + slack``.
    """
    branches = " ".join(
        f"WHEN NOT contains(substring(theirs, {start}, {slack} + {size}),"
        f" substring(ours, at, {size})) THEN at + {size}"
        for size in sizes
    )
    return f"{branches} ELSE ending + 1"


def _line_pair_expr(body_sql: str, lead: str) -> Column:
    """Evaluate SQL on ``ours`` (longer line) and ``theirs`` (shorter, left-padded by ``lead``)."""
    # A binary column is copied on every read, but a lambda argument is not.
    args_sql = f"array(longer), array(concat(binary(space({lead})), shorter))"
    return expr(f"zip_with({args_sql}, (ours, theirs) -> {body_sql})")[0]


def _to_single_byte_chars(line: Column) -> Column:
    """Keep the last UTF-8 byte of each character. This never increases the edit distance."""
    octets = decode(line.cast("binary"), "ISO-8859-1")
    last_bytes = regexp_replace(octets, r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])", "")
    is_ascii = octet_length(line) == F.length(line)
    return when(is_ascii, line.cast("binary")).otherwise(
        encode(last_bytes, "ISO-8859-1")
    )


def _greedy_edit_upper_bound(one: str, other: str) -> Column:
    """Compute an upper bound on the character edit distance by greedily aligning words.

    After a mismatch, alignment resumes at the next matching bigram and the text in between is
    replaced. The accumulator holds the next target index, unmatched source characters and edits.
    """

    def count_edits(
        source_words: Column, target_words: Column, bigrams: Column
    ) -> Column:
        def count_edits_up_to(acc: Column, target_index: Column) -> Column:
            skipped_chars = F.length(
                concat_ws("", F.slice(target_words, acc[0] + 1, target_index - acc[0]))
            )
            return acc[2] + greatest(acc[1], skipped_chars + target_index - acc[0])

        def align_word(acc: Column, source_index: Column) -> Column:
            word = get(source_words, source_index)

            def realign(match_pos: Column) -> Column:
                target_index = acc[0] + match_pos - 1
                realigned = array(
                    target_index + 1, lit(0), count_edits_up_to(acc, target_index)
                )
                unmatched = array(acc[0], acc[1] + F.length(word) + 1, acc[2])
                return when(match_pos > 0, realigned).otherwise(unmatched)

            lookahead = F.slice(bigrams, acc[0] + 1, _LOOKAHEAD_WORDS + 1)
            match_pos = array_position(
                lookahead, make_bigram(word, get(source_words, source_index + 1))
            ).cast("int")
            aligned = array(acc[0] + 1, lit(0), acc[1] + acc[2])
            return when(get(target_words, acc[0]) == word, aligned).otherwise(
                _evaluate_once(match_pos, realign)
            )

        source_indices = sequence(lit(0), F.size(source_words) - 1)
        target_end = F.size(target_words)
        return aggregate(
            source_indices,
            lit([0, 0, 0]),
            align_word,
            lambda acc: count_edits_up_to(acc, target_end),
        )

    def make_bigram(word: Column, next_word: Column) -> Column:
        return concat_ws(" ", word, next_word)

    def compute_bound(source_words: Column, target_words: Column) -> Column:
        bigrams = zip_with(
            target_words, F.slice(target_words, 2, F.size(target_words)), make_bigram
        )
        return _evaluate_once(
            bigrams, lambda x: count_edits(source_words, target_words, x)
        )

    return zip_with(array(split(one, " ")), array(split(other, " ")), compute_bound)[0]


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _apply_line_removals(documents: DataFrame) -> DataFrame:
    def concat_kept_lines(lines: Column) -> Column:
        kept_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), "removed_lines"
        )
        return concat_ws("\n", transform(kept_indices, lambda index: lines[index]))

    lines = split(whole_text(), "\n")
    # Pass the lines as a lambda argument so that the text is split once rather than once per line.
    kept_text = transform(array(lines), concat_kept_lines)[0]
    return documents.withColumns(
        {
            "n_lines": F.size(lines).cast("long"),
            "removed_lines": coalesce("removed_lines", array().cast("array<int>")),
            "kept_text": when(isnull("removed_lines"), whole_text()).otherwise(
                kept_text
            ),
        }
    )
