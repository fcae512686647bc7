"""A static membership filter: about 9 bits per key, 1/256 false positives, no false negatives.

Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters", 2022. A key maps to one
slot in each of three consecutive segments, and the three bytes XOR to the key's fingerprint.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from vanehouse.llm.arrays import splitmix64

_ARITY = 3


@dataclass(frozen=True)
class FuseFilter:
    """A binary fuse filter over unsigned 64-bit keys."""

    seed: int
    segment_length: int
    table: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter for ``keys``, trying seeds until one succeeds (usually the first)."""
        keys = np.unique(keys)
        segment_length, table_size = _compute_dimensions(max(len(keys), 2))
        for seed in count():
            fuse = cls(seed, segment_length, np.zeros(table_size, np.uint8))
            slots, fingerprints = fuse._locate(keys)
            layers = _peel(slots, table_size)
            if sum(len(peeled) for peeled, _ in layers) == len(keys):
                break
        for peeled, assigned_slots in reversed(layers):
            slot_xor = np.bitwise_xor.reduce(fuse.table[slots[:, peeled]])
            fuse.table[assigned_slots] = fingerprints[peeled] ^ slot_xor
        return fuse

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return True for each key that may be present and False if it is definitely absent."""
        slots, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.table[slots]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        state = splitmix64(splitmix64(keys) + np.uint64(self.seed))
        first_segment = state % (len(self.table) // self.segment_length - _ARITY + 1)
        slots = np.empty((_ARITY, len(keys)), np.int64)
        for i in range(_ARITY):
            state = splitmix64(state)
            slots[i] = (
                first_segment + i
            ) * self.segment_length + state % self.segment_length
        return slots, splitmix64(state).astype(np.uint8)


def _compute_dimensions(keys: int) -> tuple[int, int]:
    """Compute the segment length and table size using the paper's formulas for arity 3."""
    segment_length = 2 ** int(math.log(keys, 3.33) + 2.25)
    capacity = keys * max(1.125, 0.875 + 0.25 * math.log(1e6, keys))
    return (
        segment_length,
        max(_ARITY, math.ceil(capacity / segment_length)) * segment_length,
    )


def _peel(slots: np.ndarray, table_size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys in singleton slots, returning each layer's key indices and slots."""
    degrees = np.bincount(slots.ravel(), minlength=table_size)
    key_sums = np.zeros(table_size, np.int64)
    np.add.at(key_sums, slots.ravel(), np.tile(np.arange(slots.shape[1]), _ARITY))
    layers = []
    singleton_slots = np.flatnonzero(degrees == 1)
    while len(singleton_slots):
        peeled, first_indices = np.unique(key_sums[singleton_slots], return_index=True)
        layers.append((peeled, singleton_slots[first_indices]))
        affected_slots = slots[:, peeled].ravel()
        np.subtract.at(degrees, affected_slots, 1)
        np.subtract.at(key_sums, affected_slots, np.tile(peeled, _ARITY))
        singleton_slots = affected_slots[degrees[affected_slots] == 1]
    return layers
