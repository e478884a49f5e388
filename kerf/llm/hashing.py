"""64-bit hashes of many substrings of one byte array, in a few passes over it.

The sum of ``code[byte] * base ** position`` over a prefix is kept for every
position; the difference of two prefixes, shifted to position 0, is the
substring's hash.  Equal substrings have equal hashes wherever they stand
and whichever process computes them.  Such sums are alike for some long
patterned strings that differ, so long substrings are hashed by themselves.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Substrings of so many bytes get their XXH3 hash; patterns that give equal sums need at least 1024.
LONG = 512
_BASE = 0x9E3779B97F4A7C15
_TABLES = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}

#: A random odd-looking number for each byte value, the same in every process.
BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, size=256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value (a bijection, so no new collisions)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order, by sorting (several times faster than ``np.unique`` here)."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_TABLES["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(n + n // 4, base, dtype=np.uint64)
            steps[0] = 1
            _TABLES[name] = np.multiply.accumulate(steps)
    return _TABLES["up"], _TABLES["down"]


class SubstringHashes:
    """Hashes of any substrings of ``data``, an array of bytes."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers(len(data) + 1)
        self._data, self._total = data, np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[data] * up[:len(data)], out=self._total[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = mix((self._total[ends] - self._total[starts]) * self._down[starts])
        for k in np.flatnonzero(ends - starts >= LONG).tolist():
            found[k] = xxhash.xxh3_64_intdigest(self._data[starts[k]:ends[k]])
        return found

    def of_length(self, n: int) -> np.ndarray:
        """The hashes of all substrings of one length, below LONG, by their starts."""
        count = max(0, len(self._total) - n)
        return mix((self._total[n:n + count] - self._total[:count]) * self._down[:count])
