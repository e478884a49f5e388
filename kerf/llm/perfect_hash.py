"""Minimal perfect hashing of integer keys: n keys get the numbers 0 to n - 1.

Each level has a bit per key that is left.  Keys alone at their bit are
placed there; the others go on to the next level with another hash.  A key's
number is how many bits are set before its own.  The function takes about
three bits a key and gives some number to foreign keys too, so callers keep
the keys by number and compare.
"""

from __future__ import annotations

import numpy as np

from kerf.llm.hashing import mix

_SEED = 0xA0761D6478BD642F


class PerfectHash:
    """Numbers for some distinct unsigned 64-bit integers."""

    def __init__(self, keys: np.ndarray):
        levels, left = [], keys.astype(np.uint64)
        while len(left):
            size = 64 * (len(left) // 64 + 1)
            at = self._places(left, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[at]]
        self._sizes = np.array([len(level) for level in levels], np.int64)
        bits = np.concatenate([*levels, np.zeros(0, bool)])
        self._bits = np.packbits(bits, bitorder="little").view(np.uint64)
        self._before = np.concatenate(([0], np.cumsum(np.bitwise_count(self._bits), dtype=np.uint32)))

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * _SEED % 2**64)) % np.uint64(size)).astype(np.int64)

    def __len__(self) -> int:
        return int(self._before[-1])

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for keys that were not given."""
        out = np.full(len(keys), -1, np.int64)
        left, base = np.arange(len(keys)), 0
        for level, size in enumerate(self._sizes.tolist()):
            at = base + self._places(keys[left].astype(np.uint64), level, size)
            word, bit = self._bits[at >> 6], (at & 63).astype(np.uint64)
            found = (word >> bit & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[found]] = self._before[at[found] >> 6] + lower[found]
            left, base = left[~found], base + size
        return out
