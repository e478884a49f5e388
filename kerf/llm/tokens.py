"""Token ids of whole texts, found by encoding each distinct piece of text once.

Corpora repeat their words, and the tokenizers used here never join text
across the start of a white-space run, nor across the place where a mark
follows an ASCII letter.  Texts are cut there; a piece that was seen before
is looked up by its 64-bit hash, and only new pieces are encoded.  The ids
are those that the tokenizer gives for the whole text.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
from codecs import charmap_decode
from collections.abc import Callable, Iterator

import numpy as np
import regex
from tokenizers import Tokenizer

from kerf.llm.batches import PIECE_BYTES
from kerf.llm.hashing import SubstringHashes, distinct

#: Distinct pieces that an encoder remembers (about 40 bytes each); beyond it, it starts anew.
REMEMBERED = 3_000_000

_KINDS = np.full(256, 3, dtype=np.uint8)  # 0 white space, 1 letter, 2 mark, 3 digit or part of a longer character
for _b in range(128):
    _KINDS[_b] = 0 if _b == 32 or 9 <= _b <= 13 else 1 if chr(_b).isalpha() else 2 if 32 < _b < 127 and not chr(_b).isdigit() else 3
_MAY_END_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A])


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Where the texts in an array of UTF-8 bytes can be cut without changing their tokens."""
    kinds = _KINDS[data]
    before, here = kinds[:-1], kinds[1:]
    cuts = np.flatnonzero((here == 0) & (before != 0) | (here == 2) & (before == 1)) + 1
    # other white space than ASCII's has two bytes, C2 85 or C2 A0, or three; no cut between it and a space
    second, third = data[np.maximum(cuts - 2, 0)], data[np.maximum(cuts - 3, 0)]
    other = (data[cuts - 1] >= 0x80) & ((second == 0xC2) | (third >= 0xE1) & (third <= 0xE3) & _MAY_END_SPACE[second])
    return cuts[~other]


def parts_of_long(text: bytes, cuts: Callable[[np.ndarray], np.ndarray], limit: int = PIECE_BYTES) -> Iterator[bytes]:
    """A text in parts of about ``limit`` bytes, cut where ``cuts`` allows."""
    start, size = 0, limit
    while start + size < len(text):
        found = cuts(np.frombuffer(text, np.uint8, size, start))
        if len(found):
            yield text[start:start + int(found[-1])]
            start, size = start + int(found[-1]), limit
        else:
            size *= 2
    yield text[start:]


class PieceNumbers:
    """Number the distinct pieces of texts from 0, in the order in which they are met."""

    def __init__(self, cuts: Callable[[np.ndarray], np.ndarray] = piece_starts):
        self._cuts, self._known, self._number = cuts, np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self._known)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """The number of each piece in order, the offsets of the texts among them (end included), and the pieces that are new."""
        joined = b"".join(texts)
        if not joined:
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64), []
        data, bounds = np.frombuffer(joined, dtype=np.uint8), np.cumsum([0, *map(len, texts)])
        starts = distinct(np.concatenate((self._cuts(data), bounds[:-1][np.diff(bounds) > 0])))
        ends = np.append(starts[1:], len(data))
        hashes, first, at = np.unique(SubstringHashes(data)(starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self._known, hashes)
        new = np.append(self._known, np.uint64(0))[place] != hashes
        new[place == len(self._known)] = True
        if new.any():
            self._number = np.insert(self._number, place[new], np.arange(len(self), len(self) + int(new.sum())))
            self._known = np.insert(self._known, place[new], hashes[new])
        pieces = [joined[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)]
        return self._number[np.searchsorted(self._known, hashes)][at], np.searchsorted(starts, bounds), pieces


class PieceEncoder:
    """Encode texts (UTF-8) by their pieces.

    ``encode`` gives the ids of each of some distinct pieces; ``special`` maps
    the texts of special tokens, which are found before anything else, to ids.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], special: dict[str, int]):
        self._encode = encode
        self._special = {k.encode(): v for k, v in special.items()}
        self._split = re.compile(b"(" + b"|".join(map(re.escape, self._special)) + b")") if special else None
        self._forget()

    def _forget(self) -> None:
        self._pieces = PieceNumbers()
        self._ids, self._starts = np.zeros(1 << 16, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def _learn(self, pieces: list[str]) -> None:
        found = self._encode(pieces)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        used = self._starts[-1]
        self._starts = np.concatenate((self._starts, used + np.cumsum(lengths)))
        while self._starts[-1] > len(self._ids):
            self._ids = np.concatenate((self._ids, np.zeros_like(self._ids)))
        self._ids[used:self._starts[-1]] = np.fromiter(itertools.chain.from_iterable(found), np.uint32, self._starts[-1] - used)

    def _plain(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of texts without special tokens."""
        if sum(map(len, texts)) > 2 * PIECE_BYTES:
            return [np.concatenate([self._short([part])[0] for part in parts_of_long(text, piece_starts)]) for text in texts]
        return self._short(texts)

    def _short(self, texts: list[bytes]) -> list[np.ndarray]:
        if len(self._pieces) > REMEMBERED:
            self._forget()
        at, bounds, new = self._pieces(texts)
        if new:
            self._learn(new)
        lengths = self._starts[at + 1] - self._starts[at]
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        ids = self._ids[np.repeat(self._starts[at] - offsets[:-1], lengths) + np.arange(offsets[-1])]
        return [ids[a:b] for a, b in itertools.pairwise(offsets[bounds])]

    def __call__(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        if not self._split or not self._split.search(b"\n".join(texts)):
            yield from self._plain(texts)
            return
        for text in texts:
            parts = self._split.split(text)
            plain = self._plain(parts[::2])
            special = [np.array([self._special[p]], np.uint32) for p in parts[1::2]]
            yield np.concatenate([x for pair in itertools.zip_longest(plain, special) for x in pair if x is not None])


def byte_letters() -> str:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = iter(range(0x100, 0x200))
    return "".join(chr(b) if b in plain else chr(next(others)) for b in range(256))


def byte_level_pieces(path: str) -> Callable[[list[str]], list[list[int]]]:
    """A function from pieces to their ids by a byte-level BPE file of the tokenizers library; special tokens are plain text."""
    words = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    letters, tokenize = byte_letters(), Tokenizer.from_file(path).model.tokenize
    space = letters[0x20]

    def encode(new: list[str]) -> list[list[int]]:
        out = []
        for piece in new:
            if piece.isascii() and piece[piece[0] == " ":].isalpha():
                out.append([t.id for t in tokenize(piece.replace(" ", space))])
            else:
                out.append([t.id for word in words.findall(piece) for t in tokenize(charmap_decode(word.encode(), "strict", letters)[0])])
        return out

    return encode


@functools.lru_cache(maxsize=4)
def byte_level_encoder(path: str) -> PieceEncoder:
    """An encoder for a byte-level BPE file of the tokenizers library, without added special tokens.

    One encoder serves all tasks that run one after another in a process.
    """
    with open(path, encoding="utf-8") as f:
        special = {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}
    return PieceEncoder(byte_level_pieces(path), special)
