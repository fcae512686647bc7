"""Ragged array utilities: store many short sequences in one NumPy array to avoid per-row loops."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Packed:
    """A ragged array in which sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray | None = None) -> np.ndarray:
        """Return the index of the sequence containing each position (default: all positions)."""
        if positions is None:
            return np.repeat(np.arange(len(self)), self.lengths)
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of runs of True in ``mask``, split at sequence boundaries."""
        continues = np.zeros(len(mask) + 1, bool)
        continues[1:-1] = mask[1:] & mask[:-1]
        continues[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues[:-1]),
            np.flatnonzero(mask & ~continues[1:]) + 1,
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Packed":
        """Extract each ``[start, end)`` range of values as a separate sequence."""
        return Packed(
            self.values[concat_ranges(starts, ends)], lengths_to_offsets(ends - starts)
        )

    def take(self, indices: np.ndarray) -> "Packed":
        """Select the sequences at the given indices."""
        return self.cut(self.bounds[indices], self.bounds[indices + 1])

    def sums(self, terms: np.ndarray, dtype: type | None = None) -> np.ndarray:
        """Sum ``terms`` per sequence. The terms must be aligned with ``values``."""
        non_empty = self.lengths > 0
        totals = np.zeros((len(self), *terms.shape[1:]), dtype or terms.dtype)
        totals[non_empty] = np.add.reduceat(
            terms, self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each sequence of bytes or code points."""
        positions = concat_ranges(np.ones(len(self), np.int64), self.lengths + 1).view(
            np.uint64
        )
        return self.sums(splitmix64((positions << np.uint64(32)) | self.values))

    def to_lists(self) -> pa.Array:
        """Convert each sequence to an Arrow list."""
        return pa.ListArray.from_arrays(self.bounds, self.values)

    def to_binary(self) -> pa.Array:
        """Convert each byte sequence to an Arrow binary value."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def to_utf8_bytes(texts: pa.Array) -> Packed:
    """Return a zero-copy view of the bytes in a string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Packed(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_code_points(texts: pa.Array) -> Packed:
    """Decode strings into sequences of Unicode code points."""
    utf32 = str(to_utf8_bytes(texts).values, "utf-8").encode("utf-32-le")
    return Packed(
        np.frombuffer(utf32, np.uint32),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def from_lists(lists: pa.Array, field: str | None = None) -> Packed:
    """Pack Arrow lists of numbers, or one field of lists of structs. Null lists become empty."""
    values = lists.flatten() if field is None else lists.flatten().field(field)
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return Packed(values.to_numpy(zero_copy_only=False), lengths_to_offsets(lengths))


def group_into_lists(
    list_ids: np.ndarray, count: int, values: np.ndarray | pa.Array
) -> pa.Array:
    """Group values into ``count`` Arrow lists by ``list_ids``, which must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(list_ids, np.arange(count + 1)), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from field arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` for positions covered by the ranges, which may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def look_up(
    keys: np.ndarray,
    values: np.ndarray,
    query_keys: np.ndarray,
    default: float | np.ndarray,
) -> np.ndarray:
    """Return each query key's value or ``default``, by binary search in the sorted ``keys``."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sigmoid(scores: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * scores)
