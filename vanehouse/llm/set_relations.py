"""Task-level kernels for the Jaccard join: shingling, inverted index probing and set overlaps.

The two skipping techniques come from Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations
in Exact Set Similarity Join", 2017. Thresholds are integer percentages, so comparisons are exact.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vanehouse.llm.arrays import (
    Packed,
    lengths_to_offsets,
    run_start_mask,
    from_lists,
    splitmix64,
    concat_ranges,
    to_utf8_bytes,
)

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Packed:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes."""
    text_bytes = to_utf8_bytes(pc.ascii_lower(texts))
    in_word = _IS_WORD_BYTE[text_bytes.values]
    starts, ends = text_bytes.runs(in_word)
    word_bytes = Packed(text_bytes.values[in_word], lengths_to_offsets(ends - starts))
    words = Packed(word_bytes.hashes(), starts.searchsorted(text_bytes.bounds))

    counts = np.maximum(words.lengths - shingle_size + 1, words.lengths > 0)
    shingle_starts = concat_ranges(words.bounds[:-1], words.bounds[:-1] + counts)
    word_counts = np.repeat(words.lengths, counts)
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for offset in range(shingle_size):
        hashes = splitmix64(
            hashes
            + words.values.take(shingle_starts + offset, mode="clip")
            * (offset < word_counts)
        )

    shingles = Packed(hashes.view(np.int64), lengths_to_offsets(counts))
    for text_shingles in np.split(shingles.values, shingles.bounds[1:-1]):
        text_shingles.sort()
    distinct = run_start_mask(shingles.owners(), shingles.values)
    return Packed(
        shingles.values[distinct], lengths_to_offsets(shingles.sums(distinct, np.int64))
    )


def min_required_overlap(
    sizes: np.ndarray, other_sizes: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return the minimum overlap for sets of these sizes to meet the Jaccard threshold."""
    return -(-threshold_pct * (sizes + other_sizes) // (100 + threshold_pct))


def probe_posting_lists(
    probes: pa.Array, posting_lists: pa.Array, threshold_pct: int
) -> pa.Table:
    """Return candidate family pairs where a probe may match an entry in its posting list.

    Corresponding rows of the inputs hold postings for one shingle, sorted by set ``size`` and then
    by the shingle's ``position`` in its set. Entries of equal size form a block. The length filter
    skips blocks whose sets are too small or larger than the probe's. The positional filter ends
    each remaining block at the first entry with too few shingles left to reach the threshold.
    """
    probe_size, probe_position, probe_family = _unpack_postings(probes)
    size, position, family = _unpack_postings(posting_lists)
    is_block_start = run_start_mask(size.owners(), size.values)
    block_starts = np.flatnonzero(is_block_start)
    block_sizes = size.values[block_starts]
    block_keys = size.owners(block_starts) << 32 | block_sizes
    entry_keys = (np.cumsum(is_block_start) - 1) << 32 | position.values

    set_sizes = probe_size.values
    row_keys = probe_size.owners() << 32
    min_sizes = -(-threshold_pct * set_sizes // 100)
    max_sizes = np.clip(
        (set_sizes - probe_position.values) * (100 + threshold_pct) // threshold_pct
        - set_sizes,
        0,
        set_sizes,
    )
    lower = block_keys.searchsorted(row_keys | min_sizes)
    upper = np.maximum(
        lower, block_keys.searchsorted(row_keys | max_sizes, side="right")
    )
    probe_indices = np.repeat(np.arange(len(set_sizes)), upper - lower)
    blocks = concat_ranges(lower, upper)

    max_positions = block_sizes[blocks] - min_required_overlap(
        set_sizes[probe_indices], block_sizes[blocks], threshold_pct
    )
    starts = block_starts[blocks]
    ends = entry_keys.searchsorted(blocks << 32 | max_positions, "right")
    left = np.repeat(probe_family.values[probe_indices], ends - starts)
    right = family.values[concat_ranges(starts, ends)]
    pairs = pa.table({"one": np.minimum(left, right), "other": np.maximum(left, right)})
    return (
        pairs.filter(left != right)
        .group_by(["one", "other"], use_threads=False)
        .aggregate([])
    )


def _unpack_postings(posting_lists: pa.Array) -> list[Packed]:
    return [
        from_lists(posting_lists, field) for field in ("size", "position", "family")
    ]


class Block:
    """Sets from one family, delta-encoded as additions to and removals from its anchor set."""

    def __init__(self, row: pa.StructScalar) -> None:
        members = row["members"].values
        self.number = row["number"].as_py()
        self.anchor = row["anchor"].values.to_numpy()
        self.ids, self.sizes, self.copies = (
            members.field(name).to_numpy() for name in ("set_id", "size", "copies")
        )
        added = from_lists(members.field("added"))
        removed = from_lists(members.field("removed"))
        self.edits = np.concatenate([added.values, removed.values])
        self.editors = np.concatenate([added.owners(), removed.owners()])
        self.signs = np.repeat([1, -1], [len(added.values), len(removed.values)])

    def gains(self, other_set: np.ndarray) -> np.ndarray:
        """Return each member's overlap with ``other_set`` minus the anchor's overlap with it."""
        return np.bincount(
            self.editors, self.signs * np.isin(self.edits, other_set), len(self.ids)
        )

    def edit_matrix(self, shingles: np.ndarray) -> np.ndarray:
        """Build a (member, shingle) matrix over sorted shingles: 1 if added, -1 if removed."""
        matrix = np.zeros((len(self.ids), len(shingles)))
        mask = np.isin(self.edits, shingles)
        matrix[self.editors[mask], shingles.searchsorted(self.edits[mask])] = (
            self.signs[mask]
        )
        return matrix


def compute_overlaps(left: Block, right: Block) -> np.ndarray:
    """Compute the intersection size of every pair of left and right sets.

    Only the anchors are intersected in full. The left anchor's overlap with each right set is
    derived from that, then adjusted for the few shingles where a left set differs from its anchor.
    """
    anchor_overlaps = np.isin(left.anchor, right.anchor, True).sum() + right.gains(
        left.anchor
    )
    shared_edits = np.intersect1d(left.edits, right.edits)
    corrections = left.edit_matrix(shared_edits) @ right.edit_matrix(shared_edits).T
    return anchor_overlaps + left.gains(right.anchor)[:, None] + corrections


def link_blocks(left: Block, right: Block, threshold_pct: int) -> np.ndarray:
    """Return (set id, connected component root, matching document count) for each matched set.

    Edges are reduced locally, so the output scales with the number of sets rather than pairs.
    """
    adjacency = compute_overlaps(left, right) >= min_required_overlap(
        left.sizes[:, None], right.sizes, threshold_pct
    )
    adjacency &= left.ids[:, None] != right.ids
    sentinel = np.iinfo(np.int64).max
    roots = left.ids
    prev_roots = None
    while not np.array_equal(roots, prev_roots):
        right_roots = np.where(adjacency, roots[:, None], sentinel).min(axis=0)
        prev_roots = roots
        roots = np.where(adjacency, right_roots, sentinel).min(axis=1)
    right_counts = left.copies @ adjacency * (left.number != right.number)
    sides = [
        [left.ids, roots, adjacency @ right.copies],
        [right.ids, right_roots, right_counts],
    ]
    rows = np.hstack(sides).T
    return rows[rows[:, 1] != sentinel]
