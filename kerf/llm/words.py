"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a maximal run of bytes outside space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z.  Hashes depend on the
words only, not on the white space between them, and are the same in every
process, so sets built by different tasks can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from kerf.llm.hashing import SubstringHashes, distinct, mix

SHINGLE_WORDS = 5

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[0x41:0x5B] += 0x20
_STEP = np.uint64(0xD1342543DE82EF95)


def word_hashes(texts: list[bytes], fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in order, the offsets at which each text's words begin, and the words' bytes.

    The second array has one entry more than there are texts.  Without
    ``fold``, capital letters count as themselves.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.int64)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[data])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return SubstringHashes(_FOLDED[data] if fold else data)(starts, ends), np.searchsorted(starts, bounds), ends - starts


def shingle_sets(texts: list[bytes], words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its word shingles.

    A text with fewer words than a shingle is one shingle as a whole; one
    without words has an empty set.
    """
    hashes, at, _ = word_hashes(texts)
    full = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for k in range(words):
        full = full * _STEP + hashes[k:len(full) + k]
    full = mix(full)
    for a, b in zip(at[:-1], at[1:], strict=True):
        if b - a >= words:
            yield distinct(full[a:b - words + 1])
        elif b > a:
            short = np.array([b - a], dtype=np.uint64)
            for k in range(a, b):
                short = short * _STEP + hashes[k:k + 1]
            yield mix(short)
        else:
            yield np.zeros(0, np.uint64)
