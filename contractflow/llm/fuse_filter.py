"""A static membership filter for 64-bit keys: about 18 bits per key, no false negatives, 1 in 65,536 false positives.

Implements the 3-wise binary fuse filter of Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor
Filters" (2022). A key matches if the XOR of its cells in three consecutive segments equals its fingerprint.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np

from contractflow.llm.arrays import mix64


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment_length: int
    cells: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> FuseFilter:
        """Build the filter, retrying with the next seed until peeling succeeds. Most seeds work."""
        keys = np.unique(keys)
        segment_length, num_segments = _compute_segment_layout(max(len(keys), 2))
        for seed in itertools.count():
            candidate = cls(
                seed, segment_length, np.zeros(num_segments * segment_length, np.uint16)
            )
            slots, fingerprints = candidate._locate(keys)
            layers = _peel(slots, len(candidate.cells))
            if sum(len(peeled) for peeled, _ in layers) == len(keys):
                for peeled, assigned_cells in reversed(layers):
                    candidate.cells[assigned_cells] = fingerprints[
                        peeled
                    ] ^ candidate._xor(slots[:, peeled])
                return candidate

    def contains(self, keys: np.ndarray) -> np.ndarray:
        slots, fingerprints = self._locate(keys)
        return self._xor(slots) == fingerprints

    def _xor(self, slots: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(self.cells[slots], axis=0)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the three cell indices and the fingerprint of each key."""
        hashes = mix64(mix64(keys.astype(np.uint64)) + np.uint64(self.seed))
        first_segment = (hashes >> 16) % np.uint64(
            len(self.cells) // self.segment_length - 2
        )
        segment_offsets = np.arange(3, dtype=np.uint64)[:, None]
        cell_offsets = (mix64(hashes) >> (segment_offsets * np.uint64(21))) & np.uint64(
            self.segment_length - 1
        )
        slots = (first_segment + segment_offsets) * np.uint64(
            self.segment_length
        ) + cell_offsets
        return slots.astype(np.int64), hashes.astype(np.uint16)


def _compute_segment_layout(num_keys: int) -> tuple[int, int]:
    """Return the segment length and segment count, using the formulas from the paper."""
    segment_length = min(2 ** math.floor(math.log(num_keys, 3.33) + 2.25), 2**18)
    num_cells = num_keys * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(num_keys))
    return segment_length, max(3, math.ceil(num_cells / segment_length))


def _peel(slots: np.ndarray, num_cells: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove all keys that map to a singleton cell. Return the key and cell indices of each layer."""
    key_counts = np.bincount(slots.ravel(), minlength=num_cells)
    key_index_sums = np.zeros(num_cells, np.int64)
    np.add.at(key_index_sums, slots.ravel(), np.tile(np.arange(slots.shape[1]), 3))
    layers = []
    singleton_cells = np.flatnonzero(key_counts == 1)
    while len(singleton_cells):
        peeled, first_indices = np.unique(
            key_index_sums[singleton_cells], return_index=True
        )
        layers.append((peeled, singleton_cells[first_indices]))
        affected_cells = slots[:, peeled].ravel()
        np.subtract.at(key_counts, affected_cells, 1)
        np.subtract.at(key_index_sums, affected_cells, np.tile(peeled, 3))
        singleton_cells = affected_cells[key_counts[affected_cells] == 1]
    return layers
