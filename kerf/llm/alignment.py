"""Align the tokens of two tokenizers over whole documents and count which ids go together.

Both tokenizers read the same bytes.  Tokens whose bytes overlap are linked,
and places where tokens of both end cut a document into groups.  A pair of
ids counts once per document that links it.

The distinct pairs get numbers from a minimal perfect hash function.  Tasks
write their counts into dense vectors indexed by it, and the vectors are
summed as a tree.  A second pass aligns the documents again and looks up the
counts; the keys kept by number tell pairs from others with the same number.
Pairs are dealt by their first id into slices of bounded size, so the table
that goes to all tasks stays small whatever the vocabularies.
"""

from __future__ import annotations

import functools
import json
from itertools import chain
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerf.llm.batches import PIECE_BYTES, pieces
from kerf.llm.groups import map_groups
from kerf.llm.hashing import distinct
from kerf.llm.perfect_hash import PerfectHash
from kerf.llm.tokens import PieceNumbers, byte_letters, byte_level_pieces, parts_of_long, piece_starts

#: Distinct pieces of text that an aligner remembers (about 200 bytes each); beyond it, it starts anew.
REMEMBERED = 500_000
#: Pairs of ids in a table that is sent to all tasks, at 12 bytes each.
SLICE_PAIRS = 1 << 23
#: Counts in a block of a dense vector, and how many vectors are summed at a time.
BLOCK, FAN = 1 << 16, 16
_WIDE = np.uint64(32)
#: What follows an id in the text of its groups: another of its kind, the second kind, or another group.
_MARKS = ",|;"


def byte_tokens(path: str) -> list[bytes]:
    """The bytes of each id of a byte-level BPE file."""
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    value = {c: b for b, c in enumerate(byte_letters())}
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        out[i] = bytes(value[c] for c in token) if all(c in value for c in token) else token.encode()
    return out


class PieceTokens:
    """A sentencepiece BPE model that encodes pieces of text as they stand, without adding a space."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.tokens = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        plain = [t for i, t in enumerate(self.tokens) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        # a line feed joins no token, so the added space can be cut off behind it
        if any(b"\n" in t for t in plain):
            raise ValueError(f"{path} has tokens with line feeds")
        self._model, self._added = model, len(model.encode("\n"))
        # some tokens continue where texts could otherwise be cut
        data = np.frombuffer(b"0".join([*plain, b""]), np.uint8)
        inside = np.setdiff1d(piece_starts(data), np.cumsum([0, *(len(t) + 1 for t in plain)]))
        self._joined = np.isin(np.arange(256), data[inside])

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Where bytes can be cut without changing the tokens of either kind."""
        found = piece_starts(data)
        return found[~self._joined[data[found]]]

    def encode(self, new: list[str]) -> list[list[int]]:
        return [ids[self._added:] for ids in self._model.encode(["\n" + piece for piece in new], num_threads=1)]


class Aligner:
    """The aligned tokens of distinct pieces of text, each found once.

    ``values`` has a row per piece: whether its tokens give back its bytes,
    and the numbers of first tokens, second tokens, groups and links.
    ``pairs`` holds the links of all pieces, from ``starts[i]`` on for piece i,
    the first id in the upper half of each number.  If ``named``, ``groups``
    has the groups of each piece as text, with a semicolon after each.
    """

    def __init__(self, byte_file: str, piece_file: str, named: bool = True):
        self._first, self._second = byte_level_pieces(byte_file), PieceTokens(piece_file)
        self._tokens = byte_tokens(byte_file), self._second.tokens
        self._sizes = tuple(np.array([len(t) for t in tokens]) for tokens in self._tokens)
        self._names = [f"{i}{mark}" for i in range(max(map(len, self._tokens))) for mark in _MARKS] if named else []
        self.forget()

    def forget(self) -> None:
        self._numbers = PieceNumbers(self._second.cuts)
        self.values, self.starts, self.pairs = np.zeros((0, 5), np.int64), np.zeros(1, np.int64), np.zeros(0, np.uint64)
        self.groups: list[str] = []

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The piece numbers of some texts, each with a space before it, and the offsets of the texts among them."""
        found, sizes = [], []
        for text in texts:
            own = 0
            if text:
                for part in parts_of_long(b" " + text, self._second.cuts) if len(text) > PIECE_BYTES else [b" " + text]:
                    found.append(part)
                    own += 1
            sizes.append(own)
        step = 1 if sum(map(len, found)) > 2 * PIECE_BYTES else max(len(found), 1)
        numbers, ends = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for k in range(0, len(found), step):
            own, bounds, new = self._numbers(found[k:k + step])
            self._learn(new)
            ends.append(bounds[1:] + ends[-1][-1])
            numbers.append(own)
        return np.concatenate(numbers), np.concatenate(ends)[np.cumsum([0, *sizes])]

    def _learn(self, new: list[str]) -> None:
        if not new:
            return
        both, raw = (self._first(new), self._second.encode(new)), [piece.encode() for piece in new]
        ids, counts = zip(*map(_joined, both), strict=True)
        wrong = np.zeros(len(new), bool)
        for k, tokens in enumerate(self._tokens):
            ends = np.append(0, np.cumsum(self._sizes[k][ids[k]]))[np.cumsum(counts[k])]
            if (ends != np.cumsum([len(piece) for piece in raw])).any() or b"".join(map(tokens.__getitem__, ids[k].tolist())) != b"".join(raw):
                wrong |= [b"".join([tokens[i] for i in own]) != piece for piece, own in zip(raw, both[k], strict=True)]
        if wrong.any():
            ids, counts = zip(*(_joined([[] if w else own for own, w in zip(side, wrong.tolist(), strict=True)]) for side in both), strict=True)
        ends = [np.cumsum(sizes[own]) for sizes, own in zip(self._sizes, ids, strict=True)]
        # the first and last token of the second kind that each of the first kind overlaps
        low = np.searchsorted(ends[1], ends[0] - self._sizes[0][ids[0]], side="right")
        high = np.searchsorted(ends[1], ends[0], side="left") + 1
        n = high - low
        first = np.repeat(np.arange(len(n)), n)
        second = np.arange(len(first)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        pairs = ids[0][first].astype(np.uint64) << _WIDE | ids[1][second].astype(np.uint64)
        cuts = np.intersect1d(ends[0], ends[1], assume_unique=True)
        at = [np.concatenate(([0], np.searchsorted(own, cuts) + 1)) for own in ends]
        piece = np.repeat(np.arange(len(new)), counts[0])
        n_groups = np.bincount(piece[at[0][1:] - 1], minlength=len(new))
        n_links = np.bincount(piece, n, len(new)).astype(np.int64)
        if self._names:
            self.groups += self._texts(ids, at, np.cumsum(counts[0] + counts[1]))
        self.values = np.concatenate((self.values, np.stack((~wrong, *counts, n_groups, n_links), axis=1)))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(n_links)))
        self.pairs = np.concatenate((self.pairs, pairs))

    def _texts(self, ids: tuple[np.ndarray, np.ndarray], at: list[np.ndarray], ends: np.ndarray) -> list[str]:
        """The groups of each piece as text; ``at`` has the bounds of the groups among the tokens of each kind."""
        n, order = [np.diff(own) for own in at], np.empty(len(ids[0]) + len(ids[1]), np.int64)
        for k, before in enumerate((at[1][:-1], at[0][1:])):  # tokens of the other kind that stand before a group's own
            marked = ids[k] * len(_MARKS)
            marked[at[k][1:] - 1] += k + 1
            order[np.arange(len(marked)) + np.repeat(before, n[k])] = marked
        names, bounds = list(map(self._names.__getitem__, order.tolist())), [0, *ends.tolist()]
        return ["".join(names[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def __len__(self) -> int:
        return len(self.values)

    def links(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The links of some pieces one after another, and to which of them each belongs."""
        n = self.values[numbers, 4]
        row = np.repeat(np.arange(len(numbers)), n)
        return self.pairs[np.arange(len(row)) + np.repeat(self.starts[numbers] - np.cumsum(n) + n, n)], row


@functools.lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str, named: bool) -> Aligner:
    """One aligner serves all tasks that run one after another in a process."""
    return Aligner(byte_file, piece_file, named)


def _joined(side: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all pieces one after another, and how many each has."""
    counts = np.fromiter(map(len, side), np.int64, len(side))
    return np.fromiter(chain.from_iterable(side), np.int64, counts.sum()), counts


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the rows between successive bounds."""
    total = np.concatenate((np.zeros((1, values.shape[1]), np.int64), np.cumsum(values, axis=0)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _aligned(batches: Iterator[pa.RecordBatch], align: Aligner) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches with their piece numbers and offsets; texts that their tokens do not give back have none."""
    for batch in batches:
        for piece in pieces(batch):
            if len(align) > REMEMBERED:
                align.forget()
            numbers, bounds = align(piece.column("text").cast(pa.binary()).to_pylist())
            row = np.repeat(np.arange(piece.num_rows), np.diff(bounds))
            whole = np.bincount(row, align.values[numbers, 0] == 0, piece.num_rows) == 0
            numbers, row = numbers[whole[row]], row[whole[row]]
            yield piece, numbers, np.searchsorted(row, np.arange(piece.num_rows + 1))


def _count_pairs(byte_file: str, piece_file: str):
    """Per task, in how many of its documents each pair is linked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = _aligner(byte_file, piece_file, named=False)
        seen, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64)), pa.array(counts)], ["pair", "n"])

        for _, numbers, bounds in _aligned(batches, align):
            row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            own = distinct(row * len(align) + numbers)  # each piece once per document
            pairs, of = align.links(own % max(len(align), 1))
            found, place = np.unique(pairs, return_inverse=True)
            held = distinct(own[of] // max(len(align), 1) * max(len(found), 1) + place) % max(len(found), 1)
            seen, at = np.unique(np.concatenate((seen, found)), return_inverse=True)
            counts = np.bincount(at, np.concatenate((counts, np.bincount(held, minlength=len(found)))), len(seen)).astype(np.int64)
            if len(seen) > SLICE_PAIRS:
                yield out()
                seen, counts = seen[:0], counts[:0]
        if len(seen):
            yield out()

    return run


@dataclass
class PairCounts:
    """In how many documents pairs of ids are linked, and the highest count of each first id."""

    number: PerfectHash
    keys: np.ndarray
    counts: np.ndarray
    best: np.ndarray

    def __call__(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each pair, 0 if it is not in this table, and whether it is its first id's highest."""
        if not len(self.keys):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        at = np.maximum(self.number(pairs), 0)
        known = self.keys[at] == pairs
        counts = np.where(known, self.counts[at], 0)
        return counts, known & (counts == self.best[np.minimum(pairs >> _WIDE, len(self.best) - 1).astype(np.int64)])


def _sum_vectors(partial: DataFrame, number: PerfectHash, keys: np.ndarray) -> np.ndarray:
    """Sum counts (part, pair, n) in dense vectors by the numbers of the pairs."""
    blocks = len(keys) // BLOCK + 1

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = np.zeros(blocks * BLOCK, np.int64), None
        for batch in batches:
            pairs, part = batch.column("pair").to_numpy().view(np.uint64), batch.column("part")[0].as_py() if batch.num_rows else part
            at = np.maximum(number(pairs), 0)
            known = keys[at] == pairs
            np.add.at(own, at[known], batch.column("n").to_numpy()[known])
        if part is not None:
            for k, block in enumerate(own.reshape(-1, BLOCK)):
                if block.any():
                    yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([k], pa.int64()), pa.array([block.tobytes()])], ["part", "block", "counts"])

    def add(table: pa.Table, offsets: np.ndarray) -> pa.RecordBatch:
        rows = [np.frombuffer(b, np.int64) for b in table.column("counts").to_pylist()]
        summed = [sum(rows[a + 1:b], rows[a]).tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return pa.RecordBatch.from_arrays([*(table.column(c).combine_chunks().take(pa.array(offsets[:-1])) for c in ("part", "block")), pa.array(summed, pa.binary())],
                                          ["part", "block", "counts"])

    schema = "part long, block long, counts binary"
    vectors = partial.mapInArrow(fill, schema)
    parts = (partial.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        parts = (parts + FAN - 1) // FAN
        vectors = map_groups(vectors.withColumn("part", F.floor(F.col("part") / FAN)), ["part", "block"], add, schema)
    counts = np.zeros(blocks * BLOCK, np.int64)
    for row in vectors.select("block", "counts").toLocalIterator():
        counts[row["block"] * BLOCK:(row["block"] + 1) * BLOCK] += np.frombuffer(row["counts"], np.int64)
    return counts[:len(keys)]


def _pair_counts(partial: DataFrame, slice_: int, slices: int) -> PairCounts:
    """The table of the pairs whose first id belongs to one slice."""
    own = partial.where(F.pmod(F.xxhash64(F.shiftrightunsigned("pair", 32)), F.lit(slices)) == slice_) if slices > 1 else partial
    keys = own.select("pair").distinct().toArrow().column("pair").to_numpy().view(np.uint64)
    number = PerfectHash(keys)
    ordered = np.zeros_like(keys)
    ordered[number(keys)] = keys
    counts = _sum_vectors(own, number, ordered)
    first = (ordered >> _WIDE).astype(np.int64)
    best = np.zeros(int(first.max(initial=0)) + 1, np.int64)
    np.maximum.at(best, first, counts)
    return PairCounts(number, ordered, counts, best)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align a space and each text in a byte-level BPE (a) with the text in a sentencepiece BPE (b), which adds the space.

    Special tokens are not added, and their names in a text are plain text.
    Returns per row of ``docs`` (doc_id, text; other columns are ignored):
    doc_id, n_a and n_b (tokens), n_groups, n_links (tokens of both kinds with
    common bytes), n_best (links whose pair of ids is linked in as many
    documents as any pair of that first id, ties included), count_sum (over
    the links, in how many documents their pair is linked) and groups, the ids
    of each group in order: ``a1,a2|b1;a3|b2,b3``.

    Texts that are null or empty, or that the tokens of one kind do not give
    back, have no tokens: 0 in all numbers and empty groups, and they add to
    no count.  Repeated rows count each time.  An empty table gives no rows.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    partial = (texts.select("text").mapInArrow(_count_pairs(byte_file, piece_file), "pair long, n long")
               .select(F.spark_partition_id().cast("long").alias("part"), "pair", "n").checkpoint())
    slices = partial.agg(F.approx_count_distinct("pair")).first()[0] // SLICE_PAIRS + 1
    columns = ["doc_id", "groups", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def look_up(table: PairCounts) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            align = _aligner(byte_file, piece_file, named=True)
            for piece, numbers, bounds in _aligned(batches, align):
                own, at = np.unique(numbers, return_inverse=True)
                pairs, of = align.links(own)
                counts, best = table(pairs)
                found = np.stack((np.bincount(of, best, len(own)), np.bincount(of, counts, len(own))), axis=1).astype(np.int64)
                sums = _sums(np.concatenate((align.values[numbers, 1:], found[at]), axis=1), bounds)
                groups, names = align.groups, numbers.tolist()
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(["".join([groups[i] for i in names[a:b]])[:-1] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)], pa.string()),
                     *(pa.array(c) for c in sums.T)], columns)

        return texts.mapInArrow(run, f"doc_id {key}, groups string, " + ", ".join(f"{c} long" for c in columns[2:]))

    found = look_up(_pair_counts(partial, 0, slices))
    if slices > 1:
        for k in range(1, slices):
            found = found.union(look_up(_pair_counts(partial, k, slices)))
        # equal rows have equal sums, so each group holds one row per slice for each of its copies
        copies = F.count("*") / slices
        found = (found.groupBy(columns[:6]).agg(copies.cast("int").alias("copies"), *[(F.sum(c) / copies).cast("long").alias(c) for c in columns[6:]])
                 .withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))))
    return found.select("doc_id", *columns[2:], "groups")
