"""Byte-pair encoding and decoding with an index of where each pair of symbols occurs.

All new words of a batch lie one after another in one array of symbols.  The
index maps the rank of each pair that can merge to the places where it
stands.  Ranks are taken in ascending order; merging a pair touches only its
own places and updates the lists of the pairs that appear beside them.  Each
word comes out as if it had been merged alone.
"""

from __future__ import annotations

import functools
import hashlib
import json
import unicodedata
from codecs import charmap_decode
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerf.llm.batches import pieces
from kerf.llm.tokens import PieceEncoder, byte_letters


class PairMerger:
    """Merge the symbols of many words at once by a ranked list of pairs."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self._ranks = {(vocabulary[a], vocabulary[b]): r for r, (a, b) in reversed(list(enumerate(merges)))}
        self._pairs = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]

    def __call__(self, words: list[list[int]]) -> list[list[int]]:
        """The merged symbols of each word."""
        symbols = [s for word in words for s in [*word, -1]]  # -1 ends a word and merges with nothing
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols)))
        places: defaultdict[int, list[int]] = defaultdict(list)
        ranks = self._ranks.get
        for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)):
            if (rank := ranks(pair)) is not None:
                places[rank].append(i)
        active = sorted(places)
        while active:
            rank = heappop(active)
            left, right, merged = self._pairs[rank]
            for i in sorted(places.pop(rank)):
                j = after[i]
                if symbols[i] != left or symbols[j] != right:
                    continue  # an earlier merge used one of the two
                k, h = after[j], before[i]
                symbols[i], symbols[j] = merged, -2
                after[i], before[k] = k, i
                for at, pair in ((h, (symbols[h], merged)), (i, (merged, symbols[k]))):
                    if (new := ranks(pair)) is not None and at >= 0:
                        if new not in places:
                            heappush(active, new)
                        places[new].append(at)
        out: list[list[int]] = [[]]
        for s in symbols:
            if s >= 0:
                out[-1].append(s)
            elif s == -1:
                out.append([])
        return out[:-1]


class WordTokenizer:
    """A BPE file of the tokenizers library whose words end in a suffix and whose white space is dropped.

    Text is composed (NFC), put in lower case and split into words by the
    file's pattern.  Truncation and padding settings are not used.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        model, suffix = file["model"], file["model"]["end_of_word_suffix"]
        vocabulary = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self._words = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._letters = byte_letters()
        self._inner = [vocabulary[c] for c in self._letters]
        self._last = [vocabulary[c + suffix] for c in self._letters]
        self._merge = PairMerger(vocabulary, merges)
        self.encode = PieceEncoder(self._encode_pieces, special)
        tokens = {i: t.encode() for t, i in (vocabulary | special).items()}
        self._tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]

    def _encode_pieces(self, new: list[str]) -> list[list[int]]:
        number: dict[str, int] = {}
        split = []
        for piece in new:
            if not piece.isascii():
                piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")  # lower case by character, not by place in the word
            split.append([number.setdefault(word, len(number)) for word in self._words.findall(piece.lower())])
        inner, last = self._inner, self._last
        merged = self._merge([[*(inner[b] for b in word[:-1]), last[word[-1]]] for word in map(str.encode, number)])
        return [[i for n in words for i in merged[n]] for words in split]

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens as the file writes them, special ones included, with a space between, in UTF-8."""
        return b" ".join(map(self._tokens.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer serves all tasks that run one after another in a process."""
    return WordTokenizer(path)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode whole texts of (doc_id, text) and decode the ids again.

    Returns per row: doc_id, ids (array of int), decoded.  A null text counts
    as empty: no ids, and decoded is empty.  Repeated rows give repeated
    results; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for keys, found in _encoded(batches, words):
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array([i.astype(np.int32) for i in found], pa.list_(pa.int32())), pa.array([words.decode(i).decode() for i in found], pa.string())],
                ["doc_id", "ids", "decoded"])

    return _texts(docs).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """As ``encode_and_decode``, with digests in place of the ids and texts.

    Returns per row: doc_id, n_tokens, ids_sha256 (of the ids as
    little-endian unsigned 32-bit integers) and decoded_sha256 (of the
    decoded text in UTF-8), both in lower-case hex.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for keys, found in _encoded(batches, words):
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array([len(i) for i in found], pa.int64()),
                 pa.array([hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in found], pa.string()),
                 pa.array([hashlib.sha256(words.decode(i)).hexdigest() for i in found], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(docs).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def _encoded(batches: Iterator[pa.RecordBatch], words: WordTokenizer) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for part in pieces(batch):
            yield part.column("doc_id"), list(words.encode(part.column("text").cast(pa.binary()).to_pylist()))
