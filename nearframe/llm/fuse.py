"""Binary fuse filters (Graf and Lemire, 2022): static membership tests, about nine bits per key."""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from nearframe.llm.words import splitmix64

_ARITY = 3
_MAX_SEGMENT_BITS = 18


@dataclass(frozen=True)
class FuseFilter:
    """An immutable approximate membership filter with 8-bit fingerprints.

    Each key maps to three slots in adjacent segments and matches if their values XOR to its
    fingerprint. There are no false negatives, and the false positive rate is 1/256.
    """

    seed: int
    segment_bits: int
    fingerprints: np.ndarray

    @staticmethod
    def of(keys: np.ndarray) -> "FuseFilter":
        """Build a filter from 64-bit keys, retrying with the next seed if peeling fails."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        segment_bits = min(int(math.log(size, 3.33) + 2.25), _MAX_SEGMENT_BITS)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        num_segments = max(math.ceil(capacity / 2**segment_bits), _ARITY)
        table = np.zeros(num_segments << segment_bits, dtype=np.uint8)
        for seed in count():
            fuse_filter = FuseFilter(seed, segment_bits, table)
            slots, key_fingerprints = fuse_filter._locate(keys)
            layers = _peel(slots, len(table))
            if sum(len(key_indices) for key_indices, _ in layers) == len(keys):
                for key_indices, assigned_slots in reversed(layers):
                    current_xor = np.bitwise_xor.reduce(table[slots[:, key_indices]])
                    table[assigned_slots] = key_fingerprints[key_indices] ^ current_xor
                return fuse_filter

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""
        slots, key_fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.fingerprints[slots]) == key_fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot indices (one column per key) and the fingerprint of each key."""
        hash1 = splitmix64(keys.view(np.uint64) + np.uint64(self.seed + 1))
        hash2 = splitmix64(hash1)
        num_start_segments = (len(self.fingerprints) >> self.segment_bits) - _ARITY + 1
        step = np.arange(_ARITY, dtype=np.uint64)[:, None]
        segment = ((hash1 >> 32) * num_start_segments >> 32) + step
        offset = (hash2 >> step * _MAX_SEGMENT_BITS) & (2**self.segment_bits - 1)
        return (segment << self.segment_bits | offset).astype(np.intp), hash1.astype(
            np.uint8
        )


def _peel(slots: np.ndarray, num_slots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys with a singleton slot; return each layer's key indices and slots."""
    degrees = np.bincount(slots.ravel(), minlength=num_slots)
    key_index_sums = np.zeros(num_slots, dtype=np.intp)
    np.add.at(key_index_sums, slots.ravel(), np.tile(np.arange(slots.shape[1]), _ARITY))
    layers = []
    singletons = np.flatnonzero(degrees == 1)
    while len(singletons):
        key_indices, first_indices = np.unique(
            key_index_sums[singletons], return_index=True
        )
        layers.append((key_indices, singletons[first_indices]))
        affected_slots = slots[:, key_indices].ravel()
        np.subtract.at(degrees, affected_slots, 1)
        np.subtract.at(key_index_sums, affected_slots, np.tile(key_indices, _ARITY))
        singletons = affected_slots[degrees[affected_slots] == 1]
    return layers
