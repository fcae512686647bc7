"""Suffix arrays by induced sorting (SA-IS) and permuted longest common prefix (PLCP) arrays.

Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting", 2009, and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009.

A suffix is *S-type* if it sorts before the next suffix of the text and *L-type* otherwise. It is
*leftmost S-type* (LMS) if it is S-type and follows an L-type suffix.
"""

import numpy as np

from vanehouse.llm.arrays import (
    Packed,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
)

_PENDING = -1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes of a sequence of non-negative integers."""
    if not len(symbols):
        return np.zeros(0, np.int64)
    terminated = np.append(symbols.astype(np.int64) + 1, 0)
    return _sort_suffixes(terminated)[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length in bytes with its sorted predecessor, in text order.

    If the same byte precedes both suffixes, the length is one less than at the previous position.
    Only the remaining (irreducible) positions are compared, eight bytes at a time.
    """
    size = len(data)
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(size + 1, "<u8", padded, strides=1)
    current = suffix_array[1:]
    previous = suffix_array[:-1]
    bwt = padded[suffix_array - 1]
    irreducible = np.flatnonzero(
        (bwt[1:] != bwt[:-1]) | (current == 0) | (previous == 0)
    )
    starts = current = current[irreducible]
    previous = previous[irreducible]
    ends = np.arange(size)
    while len(starts):
        difference = words[current] ^ words[previous]
        equal_bytes = np.bitwise_count(~difference & (difference - np.uint64(1))) // 8
        advance = np.minimum(equal_bytes, size - np.maximum(current, previous))
        ends[starts] = current + advance
        active = np.flatnonzero(advance == 8)
        starts = starts[active]
        current = current[active] + 8
        previous = previous[active] + 8
    return np.maximum.accumulate(ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text terminated by a unique zero sentinel."""
    text = text.astype(np.min_scalar_type(text.max()))
    run_starts = np.flatnonzero(run_start_mask(text))
    run_is_s_type = np.append(text[run_starts[:-1]] < text[run_starts[1:]], True)
    is_s_type = np.repeat(run_is_s_type, np.diff(run_starts, append=len(text)))
    lms_starts = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1

    # Induced sorting orders the LMS substrings regardless of the initial seed order.
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_starts] = np.arange(len(lms_starts))
    lms_order = lms_indices[_induced_sort(text, is_s_type, lms_starts)]
    lms_order = lms_order[lms_order >= 0]
    lms_ends = np.append(lms_starts[1:] + 1, len(text))
    ranks = np.empty(len(lms_starts), np.int64)
    ranks[lms_order] = _name_substrings(
        text, lms_starts[lms_order], lms_ends[lms_order]
    )
    if ranks.max() + 1 < len(ranks):
        lms_order = _sort_suffixes(ranks)
    return _induced_sort(text, is_s_type, lms_starts[lms_order])


def _name_substrings(
    text: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Assign zero-based dense ranks to sorted substrings."""
    is_new = run_start_mask(ends - starts, text[starts])
    ties = np.flatnonzero(~is_new)
    substrings = Packed(text, lengths_to_offsets([len(text)])).cut(
        starts[ties], ends[ties]
    )
    is_new[ties] = substrings.sums(
        substrings.values != text[concat_ranges(starts[ties - 1], ends[ties - 1])]
    )
    return np.cumsum(is_new) - 1


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_starts: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the order of the LMS suffixes."""
    buckets = lengths_to_offsets(np.bincount(text))
    s_heads = buckets[:-1] + np.bincount(text[~is_s_type], minlength=len(buckets) - 1)
    is_l_slot = np.arange(len(text)) < np.repeat(s_heads, np.diff(buckets))

    # Suffix 0 has no predecessor, so 0 can also mark an empty slot.
    suffix_array = is_l_slot * _PENDING
    _append_to_buckets(suffix_array, s_heads, text, lms_starts)
    _induction_pass(
        suffix_array, buckets[:-1].copy(), text, np.append(False, ~is_s_type)
    )
    reversed_array = np.where(is_l_slot[::-1], suffix_array[::-1], _PENDING)
    reversed_array[-1] = suffix_array[0]
    _induction_pass(
        reversed_array, len(text) - buckets[1:], text, np.append(False, is_s_type)
    )
    return reversed_array[::-1]


def _induction_pass(
    suffix_array: np.ndarray,
    heads: np.ndarray,
    text: np.ndarray,
    induce_mask: np.ndarray,
) -> None:
    """Scan ``suffix_array``, appending the predecessor of each inducing suffix to its bucket.

    All slots before the first pending one are final, so they are processed as a batch.
    """
    cursor, window_size = 0, 64
    while cursor < len(suffix_array):
        window = suffix_array[cursor : cursor + window_size]
        first_pending = window.argmin()
        batch = window[:first_pending] if window[first_pending] == _PENDING else window
        _append_to_buckets(suffix_array, heads, text, batch[induce_mask[batch]] - 1)
        cursor = cursor + len(batch)
        window_size = 2 * len(batch) + 512


def _append_to_buckets(
    suffix_array: np.ndarray, heads: np.ndarray, text: np.ndarray, suffixes: np.ndarray
) -> None:
    symbols = text[suffixes]
    bucket_order = symbols.argsort(kind="stable")
    symbols = symbols[bucket_order].astype(np.int64)
    # With duplicate indices the last write wins, so writing in reverse decrements each head
    # by the number of suffixes in this batch that belong to earlier buckets.
    slots = np.arange(len(suffixes))
    heads.put(symbols[::-1], (heads[symbols] - slots)[::-1])
    slots += heads[symbols]
    suffix_array[slots] = suffixes[bucket_order]
    heads.put(symbols, slots + 1)
