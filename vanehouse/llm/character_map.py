"""SentencePiece text normalisation that tracks the source offset of each output byte.

A model stores its rewrite rules as a precompiled double-array trie over UTF-8 bytes. The trie is
traversed from every character in a batch of texts at once, using longest-prefix matching.
"""

from dataclasses import dataclass

import numpy as np

from vanehouse.llm.arrays import Packed, lengths_to_offsets, concat_ranges

SPACE_MARK = "▁".encode()

_SPACE = ord(" ")
# Bitmasks for a trie unit: its incoming byte label, whether a rule ends there, and its leaf value.
_LABEL_BITS = 0x800000FF
_HAS_LEAF = 0x100
_VALUE_BITS = 0x7FFFFFFF


@dataclass(frozen=True)
class Alignment:
    """Normalised texts, with each byte and each text's end mapped to an offset in its source."""

    texts: Packed
    sources: np.ndarray
    source_ends: np.ndarray


@dataclass(frozen=True)
class Normaliser:
    """The normalisation settings of a model."""

    compiled_map: bytes = b""
    add_dummy_space: bool = True
    remove_extra_spaces: bool = True
    escape_spaces: bool = True
    space_as_suffix: bool = False

    def normalise(self, texts: Packed) -> Alignment:
        """Normalise UTF-8 texts, aligning replacement bytes to their source segment's start."""
        starts, rewritten = self._rewrite(texts)
        content_starts = np.zeros(len(texts), np.int64)
        if self.remove_extra_spaces:
            content_starts = _skip_leading_spaces(texts, starts, rewritten)
            starts, rewritten = _collapse_repeated_spaces(
                texts.owners(starts), starts, rewritten
            )
        values = rewritten.values
        source_offsets = np.repeat(starts, rewritten.lengths)
        space = np.frombuffer(SPACE_MARK if self.escape_spaces else b" ", np.uint8)
        widths = np.where(values == _SPACE, len(space), 1)
        values = np.repeat(values, widths)
        source_offsets = np.repeat(source_offsets, widths)
        is_space = values == _SPACE
        values[is_space] = np.tile(space, np.count_nonzero(is_space) // len(space))

        bounds = source_offsets.searchsorted(texts.bounds)
        source_offsets -= np.repeat(texts.bounds[:-1], np.diff(bounds))
        aligned = Alignment(Packed(values, bounds), source_offsets, texts.lengths)
        needs_dummy = (content_starts < texts.lengths) & self.add_dummy_space
        if not self.space_as_suffix:
            aligned = _insert_space(
                aligned, space, needs_dummy, bounds[:-1], content_starts
            )
        if self.remove_extra_spaces:
            aligned = _strip_trailing_spaces(aligned, space)
        if self.space_as_suffix:
            ends = aligned.texts.bounds[1:]
            aligned = _insert_space(
                aligned, space, needs_dummy, ends, aligned.source_ends
            )
        return aligned

    def _rewrite(self, texts: Packed) -> tuple[np.ndarray, Packed]:
        """Return the start offset and output bytes of each rule match or unmatched character."""
        starts = np.flatnonzero(texts.values & 0xC0 != 0x80)
        characters = Packed(texts.values, np.append(starts, len(texts.values)))
        if not self.compiled_map:
            return starts, characters
        trie_bytes = int.from_bytes(self.compiled_map[:4], "little")
        trie = np.frombuffer(self.compiled_map, "<u4", trie_bytes // 4, 4).astype(
            np.int64
        )
        replacements = np.frombuffer(self.compiled_map, np.uint8, offset=4 + trie_bytes)
        lengths, replacement_offsets = _match_longest_rules(trie, texts, starts)

        # Only multi-character rules can cause overlaps. The leftmost match takes precedence.
        keep = np.ones(len(starts), bool)
        multichar = np.flatnonzero(lengths > characters.lengths)
        for i, end in zip(
            multichar, starts.searchsorted(starts[multichar] + lengths[multichar])
        ):
            if keep[i]:
                keep[i + 1 : end] = False

        terminators = np.flatnonzero(replacements == 0)
        begins = np.where(lengths > 0, replacement_offsets, len(replacements) + starts)
        replacement_ends = terminators[terminators.searchsorted(replacement_offsets)]
        ends = np.where(lengths > 0, replacement_ends, begins + characters.lengths)
        begins, ends = begins[keep], ends[keep]
        buffer = np.concatenate([replacements, texts.values])
        return starts[keep], Packed(
            buffer[concat_ranges(begins, ends)], lengths_to_offsets(ends - begins)
        )


def _match_longest_rules(
    trie: np.ndarray, texts: Packed, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte length (0 if none) and replacement offset of each start's longest match."""
    children = np.arange(len(trie)) ^ ((trie >> 10) << ((trie & 0x200) >> 6))
    remaining_bytes = texts.bounds[texts.owners(starts) + 1] - starts
    lengths, replacement_offsets = np.zeros((2, len(starts)), np.int64)
    active = np.arange(len(starts))
    nodes = np.zeros(len(starts), np.int64)
    depth = 0
    while len(active):
        labels = texts.values[starts[active] + depth]
        nodes = children[nodes] ^ labels
        keep = trie[nodes] & _LABEL_BITS == labels
        active = active[keep]
        nodes = nodes[keep]
        depth = depth + 1
        has_leaf = trie[nodes] & _HAS_LEAF > 0
        lengths[active[has_leaf]] = depth
        replacement_offsets[active[has_leaf]] = (
            trie[children[nodes[has_leaf]]] & _VALUE_BITS
        )
        keep = remaining_bytes[active] > depth
        active, nodes = active[keep], nodes[keep]
    return lengths, replacement_offsets


def _skip_leading_spaces(
    texts: Packed, starts: np.ndarray, rewritten: Packed
) -> np.ndarray:
    is_space = (rewritten.lengths == 1) & rewritten.sums(rewritten.values == _SPACE)
    non_space_starts = np.append(starts[~is_space], len(texts.values))
    return (
        non_space_starts[non_space_starts.searchsorted(texts.bounds[:-1])]
        - texts.bounds[:-1]
    )


def _insert_space(
    aligned: Alignment,
    space: np.ndarray,
    mask: np.ndarray,
    positions: np.ndarray,
    source_offsets: np.ndarray,
) -> Alignment:
    """Insert a space at ``positions`` in the texts in ``mask``, aligned to ``source_offsets``."""
    texts = aligned.texts
    indices = np.repeat(positions[mask], len(space))
    values = np.insert(texts.values, indices, np.tile(space, np.count_nonzero(mask)))
    return Alignment(
        Packed(values, lengths_to_offsets(texts.lengths + mask * len(space))),
        np.insert(
            aligned.sources, indices, np.repeat(source_offsets[mask], len(space))
        ),
        aligned.source_ends,
    )


def _collapse_repeated_spaces(
    text_ids: np.ndarray, starts: np.ndarray, rewritten: Packed
) -> tuple[np.ndarray, Packed]:
    """Strip leading spaces from each segment that starts a text or follows a space."""
    non_empty = rewritten.lengths > 0
    begins = rewritten.bounds[:-1][non_empty]
    ends = rewritten.bounds[1:][non_empty]
    to_strip = np.ones(len(begins), bool)
    to_strip[1:] = (rewritten.values[ends[:-1] - 1] == _SPACE) | (
        np.diff(text_ids[non_empty]) > 0
    )
    non_space = np.append(
        np.flatnonzero(rewritten.values != _SPACE), len(rewritten.values)
    )
    begins = np.where(
        to_strip, np.minimum(non_space[non_space.searchsorted(begins)], ends), begins
    )
    return starts[non_empty], rewritten.cut(begins, ends)


def _strip_trailing_spaces(aligned: Alignment, space: np.ndarray) -> Alignment:
    texts = aligned.texts
    source_ends = aligned.source_ends.copy()
    begins = texts.bounds[:-1]
    ends = texts.bounds[1:].copy()
    active = np.flatnonzero(ends - begins >= len(space))
    while len(active):
        suffixes = texts.values[ends[active, None] + np.arange(-len(space), 0)]
        active = active[(suffixes == space).all(axis=1)]
        ends[active] -= len(space)
        source_ends[active] = aligned.sources[ends[active]]
        active = active[ends[active] - begins[active] >= len(space)]
    return Alignment(
        texts.cut(begins, ends),
        aligned.sources[concat_ranges(begins, ends)],
        source_ends,
    )
