"""Remove passages that occur more than once in a corpus, using sharded suffix arrays.

A single task cannot sort the suffixes of a whole corpus, so identical windows must be co-located
in one shard. Each window has an *anchor* (its minimizer): the substring with the smallest hash,
which depends only on the window's bytes. Consecutive windows with the same anchor form a
*segment*, and segments are partitioned into shards by anchor.

1. Count the anchors. A segment whose anchor occurs once has no duplicates and is not shuffled.
2. Re-key each anchor by one of its locations. The segments of a duplicated passage then share a
   key and are merged, so their overlapping bytes are sorted only once.
3. Deduplicate and count segments, so a passage is sorted once however often it occurs.
4. Split the segments of skewed keys that exceed the shard size, using progressively longer anchors.
   Anchors can grow to the full window, so no shard stays oversized and no window is dropped.
5. Build a suffix array for each shard and find the repeated windows by comparing bytes.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from vanehouse.llm.arrays import (
    Packed,
    lengths_to_offsets,
    run_start_mask,
    coverage_mask,
    from_lists,
    group_into_lists,
    splitmix64,
    to_struct_array,
    to_utf8_bytes,
)
from vanehouse.llm.corpus import (
    DOCUMENT_KEY,
    annotate,
    join_on_document_key,
    select_key_and_text,
    whole_text,
)
from vanehouse.llm.suffix_arrays import compute_permuted_lcp, build_suffix_array
from vanehouse.operators.joins import prepare_lookup
from vanehouse.session import ScratchSpace

WINDOW_BYTES = 200
SHARD_BYTES = 2**20

_CUTS_SCHEMA = (
    "cuts array<struct<offset: int, length: int, anchor: bigint, recurs: boolean>>"
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_CONTENT_KEY = ["anchor", "content_hash"]
_WINDOWS_PER_BATCH = 2**16
_PLACE_BYTES = 2**13
_HASH_BASE = 0x9E3779B97F4A7C15


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``removed_spans`` and ``kept_bytes`` to each document.

    A UTF-8 byte is removed if it falls in a substring of ``window`` bytes that also starts at
    another position, in this document or another; the two may overlap. All occurrences are removed,
    including the first. ``removed_spans`` holds the maximal removed ranges, end-exclusive.
    ``kept_bytes`` holds the remainder, and is binary because a range may end inside a character.

    Nothing is removed from null, empty or short texts. Duplicate rows count as repeats of each
    other. ``shard_bytes`` limits task memory, to about a hundred times its value, and does not
    affect the result.
    """
    with ScratchSpace(documents.sparkSession) as scratch:
        segments = scratch.store(
            _find_shared_segments(scratch, select_key_and_text(documents), window)
        )
        segments, distinct_segments = _split_skewed_anchors(
            scratch, segments, window, shard_bytes
        )
        repeated_spans = scratch.store(
            _find_repeated_spans(distinct_segments, window, shard_bytes)
        )
        span = struct(
            *((col("offset") + col(bound)).alias(bound) for bound in ("start", "end"))
        )
        doc_spans = (
            segments.join(repeated_spans.hint("merge"), _CONTENT_KEY)
            .repartition(*DOCUMENT_KEY)
            .groupBy(*DOCUMENT_KEY)
            .agg(sort_array(collect_list(span)).alias("spans"))
        )
        joined = join_on_document_key(
            documents,
            doc_spans.select(
                *DOCUMENT_KEY, _merge_spans("spans").alias("removed_spans")
            ),
        )
    schema = f"n_bytes bigint, n_removed bigint, removed_spans {_SPANS_TYPE}, kept_bytes binary"
    return annotate(joined, _remove_spans, schema, [whole_text(), "removed_spans"])


def cut_segments(texts: Packed, window: int, num_candidates: int) -> pa.Array:
    """Split each text into segments of consecutive windows that share an anchor.

    Each window's anchor is selected from ``num_candidates`` substrings. ``recurs`` is true if the
    anchor occurs more than once in the segment, as in periodic text.
    """
    anchor_length = window - num_candidates + 1
    powers = np.cumprod(np.full(_WINDOWS_PER_BATCH + window, _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(powers), pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    remaining_bytes = np.repeat(texts.bounds[1:], texts.lengths) - np.arange(
        len(texts.values)
    )
    batches = [np.zeros((4, 0), np.int64)]
    for batch_start in range(0, len(remaining_bytes) - window + 1, _WINDOWS_PER_BATCH):
        data = texts.values[batch_start : batch_start + _WINDOWS_PER_BATCH + window - 1]
        prefix_sums = np.append(np.uint64(0), np.cumsum(data * powers[: len(data)]))
        shifted_hashes = prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
        hashes = splitmix64(
            shifted_hashes * inverse_powers[: len(shifted_hashes)]
        ).view(np.int64)
        positions = (
            _sliding_minimum(
                hashes >> 24 << 24 | np.arange(len(hashes)), num_candidates
            )
            & 0xFFFFFF
        )
        anchors = hashes[positions]
        batch_remaining = remaining_bytes[batch_start : batch_start + len(positions)]

        is_start = run_start_mask(
            anchors,
            batch_remaining >= window,
            batch_remaining + np.arange(len(batch_remaining)),
        )
        starts = np.flatnonzero(is_start)
        for start, length in zip(
            *_filter_longer_than(num_candidates, starts, len(is_start))
        ):
            is_start[start : start + length : num_candidates] = True
        starts = np.flatnonzero(is_start)
        last_windows = np.append(starts[1:], len(is_start)) - 1
        recurs = positions[starts] != positions[last_windows]
        cuts = np.array(
            [
                batch_start + starts,
                last_windows - starts + window,
                anchors[starts],
                recurs,
            ]
        )
        batches.append(cuts[:, batch_remaining[starts] >= window])
    starts, lengths, anchors, recurs = np.hstack(batches)
    row_ids = texts.owners(starts)
    offsets = starts - texts.bounds[row_ids]
    cuts = to_struct_array(
        offset=offsets, length=lengths, anchor=anchors, recurs=recurs > 0
    )
    return group_into_lists(row_ids, len(texts), cuts)


def _filter_longer_than(
    limit: int, starts: np.ndarray, end: int
) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.diff(starts, append=end)
    return starts[lengths > limit], lengths[lengths > limit]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _initial_anchor_choices(window: int) -> int:
    return window - window // 4


def _with_cuts(
    df: DataFrame, column: str, window: int, num_candidates: int
) -> DataFrame:
    return annotate(
        df,
        lambda part: [cut_segments(to_utf8_bytes(part), window, num_candidates)],
        _CUTS_SCHEMA,
        [column],
    )


def _find_shared_segments(
    scratch: ScratchSpace, texts: DataFrame, window: int
) -> DataFrame:
    cuts = _with_cuts(texts, "text", window, _initial_anchor_choices(window))
    cuts = scratch.store(cuts.select(*DOCUMENT_KEY, inline("cuts")))
    occurrences = F.sum(1 + col("recurs").cast("int")).alias("sightings")
    location_key = F.min(
        xxhash64("text_hash", expr(f"offset DIV {_PLACE_BYTES}"))
    ).alias("place")
    shared_anchors = scratch.store(
        cuts.groupBy("anchor").agg(occurrences, location_key).filter("sightings > 1")
    )
    rekeyed_cut = struct("offset", "length", col("place").alias("anchor"), "recurs")
    shared_cuts = (
        cuts.join(shared_anchors.hint("shuffle_hash"), "anchor")
        .repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(rekeyed_cut)).alias("cuts"))
        .withColumn("cuts", _merge_adjacent_cuts("cuts", window))
    )
    # The cuts scale with the corpus size, so they are never broadcast.
    shared_cuts = scratch.store(
        shared_cuts.toDF("wanted_id", "wanted_hash", "cuts")
    ).hint("shuffle_hash")
    texts_with_cuts = texts.join(
        shared_cuts, expr("text_hash = wanted_hash AND doc_id <=> wanted_id")
    )
    return _extract_segments(texts_with_cuts.withColumn("offset", lit(0)), "text")


def _merge_adjacent_cuts(cuts_column: str, window: int) -> Column:
    """Merge consecutive sorted cuts that share an anchor. Periodic cuts are left unmerged."""

    @arrow_udf("array<struct<offset: int, length: int, anchor: bigint>>")
    def merge_cuts_udf(cut_lists: pa.Array) -> pa.Array:
        row_ids = from_lists(cut_lists, "offset").owners()
        offsets, lengths, anchors, recurs = map(
            np.asarray, cut_lists.flatten().flatten()
        )
        ends = offsets + lengths
        is_start = run_start_mask(row_ids, anchors) | recurs
        is_start[1:] |= recurs[:-1] | (offsets[1:] != ends[:-1] - window + 1)
        run_starts = np.flatnonzero(is_start)
        merged_lengths = np.maximum.reduceat(ends, run_starts) - offsets[run_starts]
        merged = to_struct_array(
            offset=offsets[run_starts],
            length=merged_lengths,
            anchor=anchors[run_starts],
        )
        return group_into_lists(row_ids[run_starts], len(cut_lists), merged)

    return merge_cuts_udf(cuts_column)


def _extract_segments(df: DataFrame, column: str) -> DataFrame:
    """Explode ``cuts`` into rows of ``bytes`` sliced from ``column``, which starts at ``offset``."""

    def slice_segments(part: pa.Array, cuts: pa.Array) -> list:
        texts = to_utf8_bytes(part)
        offsets, lengths, anchors = (
            from_lists(cuts, name) for name in ("offset", "length", "anchor")
        )
        starts = texts.bounds[offsets.owners()] + offsets.values
        data = texts.cut(starts, starts + lengths.values).to_binary()
        segments = to_struct_array(
            shift=offsets.values, anchor=anchors.values, bytes=data
        )
        return [group_into_lists(offsets.owners(), len(texts), segments)]

    schema = "pieces array<struct<shift: int, anchor: bigint, bytes: binary>>"
    return (
        annotate(df, slice_segments, schema, [column, "cuts"])
        .select(*DOCUMENT_KEY, "offset", inline("pieces"))
        .withColumn("offset", col("offset") + col("shift"))
        .select(
            *DOCUMENT_KEY,
            "offset",
            "anchor",
            xxhash64("bytes").alias("content_hash"),
            "bytes",
        )
    )


def _split_skewed_anchors(
    scratch: ScratchSpace, segments: DataFrame, window: int, shard_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split segments until each anchor fits in a shard. Return (all segments, distinct segments)."""
    levels, num_candidates = [], None
    while True:
        distinct_segments = segments.groupBy(*_CONTENT_KEY, "bytes").count()
        distinct_segments = scratch.store(
            distinct_segments.withColumn("length", octet_length("bytes"))
        )
        bytes_per_anchor = distinct_segments.groupBy("anchor").agg(
            F.sum("length").alias("load")
        )
        skewed_anchors = prepare_lookup(
            bytes_per_anchor.filter(col("load") > shard_bytes).select("anchor")
        )
        if num_candidates == 1 or skewed_anchors.isEmpty():
            levels.append((segments, distinct_segments))
            return tuple(reduce(DataFrame.unionByName, dfs) for dfs in zip(*levels))
        levels.append(
            [
                df.join(skewed_anchors, "anchor", "left_anti")
                for df in (segments, distinct_segments)
            ]
        )
        num_candidates = (
            max(1, num_candidates // 6)
            if num_candidates
            else _initial_anchor_choices(window)
        )
        skewed_segments = _with_cuts(
            segments.join(skewed_anchors, "anchor", "left_semi"),
            "bytes",
            window,
            num_candidates,
        )
        segments = scratch.store(_extract_segments(skewed_segments, "bytes"))


def _find_repeated_spans(
    distinct_segments: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return the ``start`` and ``end`` of each run of repeated windows in each distinct segment."""

    def find_shard_repeats(shard: pa.Table) -> pa.Table:
        texts = to_utf8_bytes(shard["bytes"].combine_chunks())
        suffix_array = build_suffix_array(texts.values)
        # Suffixes that start with the same window are adjacent in the suffix array.
        group_ids = np.cumsum(
            compute_permuted_lcp(texts.values, suffix_array)[suffix_array] < window
        )
        remaining_bytes = np.repeat(texts.bounds[1:], texts.lengths) - np.arange(
            len(suffix_array)
        )
        counts = np.repeat(shard["count"].to_numpy(), texts.lengths) * (
            remaining_bytes >= window
        )
        is_repeated = np.zeros(len(suffix_array), bool)
        is_repeated[suffix_array] = (
            np.bincount(group_ids, counts[suffix_array])[group_ids] > 1
        )
        starts, ends = texts.runs(is_repeated & (remaining_bytes >= window))
        row_ids = texts.owners(starts)
        bounds = np.array([starts, ends + window - 1]) - texts.bounds[row_ids]
        columns = [
            *shard.select(_CONTENT_KEY).take(row_ids).columns,
            *bounds.astype(np.int32),
        ]
        return pa.table(columns, [*_CONTENT_KEY, "start", "end"])

    num_shards = (
        1 + (distinct_segments.agg(F.sum("length")).first()[0] or 0) // shard_bytes
    )
    sharded = distinct_segments.withColumn(
        "shard", pmod(xxhash64("anchor"), lit(num_shards))
    )
    schema = "anchor bigint, content_hash bigint, start int, end int"
    return sharded.groupBy("shard").applyInArrow(find_shard_repeats, schema)


def _merge_spans(spans: str) -> Column:
    """Merge sorted spans that overlap or are adjacent."""

    @arrow_udf(_SPANS_TYPE)
    def merge_spans_udf(span_lists: pa.Array) -> pa.Array:
        starts = from_lists(span_lists, "start")
        ends = from_lists(span_lists, "end")
        row_ids = starts.owners()
        running_max_end = np.maximum.accumulate(row_ids << 32 | ends.values)
        run_starts = np.flatnonzero(
            (row_ids << 32 | starts.values) > np.append(-1, running_max_end[:-1])
        )
        merged = to_struct_array(
            start=starts.values[run_starts],
            end=np.maximum.reduceat(ends.values, run_starts),
        )
        return group_into_lists(row_ids[run_starts], len(span_lists), merged)

    return merge_spans_udf(spans)


def _remove_spans(part: pa.Array, spans: pa.Array) -> list:
    texts = to_utf8_bytes(part)
    starts = from_lists(spans, "start")
    ends = from_lists(spans, "end")
    row_ids = starts.owners()
    text_offsets = texts.bounds[row_ids]
    keep_mask = ~coverage_mask(
        text_offsets + starts.values, text_offsets + ends.values, len(texts.values)
    )
    removed_counts = starts.sums(ends.values - starts.values, np.int64)
    return [
        texts.lengths,
        removed_counts,
        group_into_lists(row_ids, len(texts), spans.flatten()),
        Packed(
            texts.values[keep_mask], lengths_to_offsets(texts.lengths - removed_counts)
        ).to_binary(),
    ]
