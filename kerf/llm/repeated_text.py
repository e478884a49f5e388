"""Cut text that occurs again anywhere in the corpus, down to the byte.

Every string of ``length`` bytes contains an anchor: of all its 64-byte
substrings, the one with the smallest hash.  Equal strings have equal
anchors in equal places, so only occurrences of the same anchor need to be
compared.  Neighbouring strings with one anchor form a stretch.

Stretches that occur again as a whole are found by their hash.  For the
others, the text from the anchor on is sorted: a suffix array of all
occurrences of the anchor.  A stack scan over the common prefixes of
neighbours visits each interval of suffixes that begin alike, and comparing
the text before the anchor tells which of them also extend to the left.
That gives the longest repeats with all their occurrences, not just pairs of
neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerf.llm.batches import PIECE_BYTES, pieces
from kerf.llm.groups import map_groups
from kerf.llm.hashing import SubstringHashes

ANCHOR = 64
#: Anchors with more different surroundings than this are compared string by string across the cluster.
CROWDED = 4096
#: Text among which equal stretches are counted together; its substrings are hashed PIECE_BYTES at a time.
COUNTED_BYTES = 4 << 20
_PLACE = np.uint64((1 << 23) - 1)

_RANGE = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
_STRETCH = ("doc_id long, start long, length int, at int, anchor long, content long, n int, "
            "covered array<struct<doc_id: long, start: long, end: long>>")


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each window of ``width`` neighbours."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    so_far = np.minimum.accumulate(rows, axis=1).ravel()
    to_come = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(to_come[:n], so_far[width - 1:width - 1 + n])


def stretches(parts: list[bytes], length: int) -> np.ndarray:
    """Runs of strings with the same anchor in some parts of texts.

    Columns: part, start, length, place of the anchor from the start, hash of
    the anchor, hash of the stretch.
    """
    data, bounds = np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])
    if len(data) < length:
        return np.zeros((6, 0), np.int64)
    hashes = SubstringHashes(data)
    anchors = hashes.of_length(ANCHOR)
    least = window_minima(anchors & ~_PLACE | np.arange(len(anchors), dtype=np.uint64), length - ANCHOR + 1)
    inside = np.zeros(len(least) + 1, dtype=np.int32)
    whole = np.diff(bounds) >= length
    np.add.at(inside, bounds[:-1][whole], 1)
    np.add.at(inside, bounds[1:][whole] - length + 1, -1)
    at = np.flatnonzero(np.cumsum(inside[:-1]))
    new = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 1) | (least[at[1:]] != least[at[:-1]])))) if len(at) else at
    first, last = at[new], at[np.append(new[1:], len(at)) - 1] if len(at) else at
    anchor = (least[first] & _PLACE).astype(np.int64)
    part = np.searchsorted(bounds, first, side="right") - 1
    return np.stack((part, first - bounds[part], last - first + length, anchor - first, anchors[anchor].view(np.int64), hashes(first, last + length).view(np.int64)))


def _one_of_each(doc_id: np.ndarray, start: np.ndarray, length: np.ndarray, at: np.ndarray, anchor: np.ndarray, content: np.ndarray) -> pa.RecordBatch:
    """One row for equal stretches, with their number; the ranges of those that are not alone go with one of the rows."""
    _, first, same, n = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
    again = np.flatnonzero(n[same] > 1)
    covered: list[list[dict[str, int]] | None] = [None] * len(first)
    if len(again):
        key, begin, end = doc_id[again], start[again], (start + length)[again]
        new = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (begin[1:] > end[:-1]))))
        last = np.append(new[1:], len(key)) - 1
        covered[same[again[0]]] = [{"doc_id": d, "start": b, "end": e} for d, b, e in zip(key[new].tolist(), begin[new].tolist(), end[last].tolist(), strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id[first]), pa.array(start[first]), pa.array(length[first].astype(np.int32)), pa.array(at[first].astype(np.int32)),
         pa.array(anchor[first]), pa.array(content[first]), pa.array(n.astype(np.int32)), pa.array(covered, pa.list_(_RANGE))],
        ["doc_id", "start", "length", "at", "anchor", "content", "n", "covered"])


def _find_stretches(length: int):
    def found_in(keys: list[int], bases: list[int], parts: list[bytes]) -> pa.RecordBatch:
        """Hash a little text at a time, but look for equal stretches among all parts."""
        out, k = [], 0
        while k < len(parts):
            end, size = k + 1, len(parts[k])
            while end < len(parts) and size + len(parts[end]) <= PIECE_BYTES:
                size += len(parts[end])
                end += 1
            own = stretches(parts[k:end], length)
            own[0] += k
            out.append(own)
            k = end
        part, *found = np.concatenate(out, axis=1) if out else np.zeros((6, 0), np.int64)
        found[0] = found[0] + np.array(bases, np.int64)[part]
        return _one_of_each(np.array(keys, np.int64)[part], *found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, limit=COUNTED_BYTES):
                keys, bases, parts, size = [], [], [], 0
                for key, text in zip(piece.column("doc_id").to_pylist(), piece.column("text").cast(pa.binary()).to_pylist(), strict=True):
                    for start in range(0, max(len(text) - length + 1, 0), PIECE_BYTES):
                        part = text[start:start + PIECE_BYTES + length - 1]
                        if size + len(part) > 2 * COUNTED_BYTES:
                            yield found_in(keys, bases, parts)
                            keys, bases, parts, size = [], [], [], 0
                        keys.append(key)
                        bases.append(start)
                        parts.append(part)
                        size += len(part)
                yield found_in(keys, bases, parts)

    return run


def common_prefixes(texts: list[bytes]) -> np.ndarray:
    """The length of the common prefix of each text and the next."""
    if len(texts) < 2:
        return np.zeros(0, np.int64)
    sizes = np.array([len(t) for t in texts])
    table = np.frombuffer(b"".join(t.ljust(sizes.max() + 1, b"\0") for t in texts), np.uint8).reshape(len(texts), -1)
    differ = table[1:] != table[:-1]
    differ[:, -1] = True
    return np.minimum(differ.argmax(axis=1), np.minimum(sizes[1:], sizes[:-1]))


def repeat_reach(rights: list[bytes], lefts: list[bytes], length: int, shared: np.ndarray | None = None) -> np.ndarray:
    """How far each occurrence of an anchor is covered by strings of ``length`` bytes that another one has too.

    ``rights`` are the texts from the anchor on, sorted; ``lefts`` those before
    it, backwards; ``shared`` the common prefixes of neighbouring rights.
    Returns a column of bytes to the left and one to the right, both 0 where
    nothing repeats.
    """
    reach = np.zeros((len(rights), 2), dtype=np.int64)
    shared = common_prefixes(rights) if shared is None else shared

    def visit(start: int, end: int, right: int) -> None:
        """The suffixes start..end begin with the same ``right`` bytes."""
        order = sorted(range(start, end), key=lefts.__getitem__)
        near = common_prefixes([lefts[i] for i in order])
        left = np.maximum(np.append(near, 0), np.insert(near, 0, 0))
        found = np.array(order)[left + right >= length]
        reach[found] = np.maximum(reach[found], np.stack((left[left + right >= length], np.full(len(found), right)), axis=1))

    open_: list[tuple[int, int]] = []  # common prefix and first suffix of the intervals around the current place
    for i, common in enumerate([*shared.tolist(), 0]):
        first = i
        while open_ and open_[-1][0] > common:
            right, first = open_.pop()
            visit(first, i + 1, right)
        if common and (not open_ or open_[-1][0] < common):
            open_.append((common, first))
    return reach


def _reach_in_groups(length: int):
    def work(table: pa.Table, offsets: np.ndarray) -> pa.RecordBatch:
        rights, lefts = table.column("right").to_pylist(), table.column("left").to_pylist()
        shared = common_prefixes(rights)
        reach = np.concatenate([repeat_reach(rights[a:b], lefts[a:b], length, shared[a:b - 1]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
        found = pa.array(np.flatnonzero(reach[:, 1]))
        return pa.RecordBatch.from_arrays([table.column("anchor").combine_chunks().take(found), table.column("content").combine_chunks().take(found),
                                           pa.array(reach[found, 0]), pa.array(reach[found, 1])], ["anchor", "content", "left", "right"])

    return work


def _reach_by_strings(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The same as ``repeat_reach`` for anchors with any number of surroundings: count every string by its hash."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (left, right) in enumerate(zip(batch.column("left").to_pylist(), batch.column("right").to_pylist(), strict=True)):
                found = SubstringHashes(np.frombuffer(left[::-1] + right, np.uint8)).of_length(length).view(np.int64)
                row = pa.array(np.full(len(found), i))
                yield pa.RecordBatch.from_arrays([batch.column("anchor").take(row), batch.column("content").take(row),
                                                  pa.array(len(left) - np.arange(len(found))), pa.array(found)], ["anchor", "content", "left", "string"])

    each = _surroundings(docs, wanted, "anchor long, content long, left long, string long", strings)
    often = each.groupBy("anchor", "string").agg(F.count("*").alias("n")).where("n > 1")
    return (each.join(often, ["anchor", "string"]).groupBy("anchor", "content")
            .agg(F.max("left").alias("left"), (length - F.min("left")).alias("right")))


def _surroundings(docs: DataFrame, wanted: DataFrame, schema: str = "anchor long, content long, left binary, right binary",
                  then: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> DataFrame:
    """The text before (backwards) and after the anchor for stretches (doc_id, start, length, at, anchor, content).

    All texts take part in the join, as they do where the ranges are cut out,
    so Spark moves them once for both; only those needed go on to Python.
    ``then`` works on the result in the same Python process, as a second one
    for each task would double their memory, and gives ``schema``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                rows = [(s["anchor"], s["content"], text[s["start"]:s["start"] + s["at"]][::-1], text[s["start"] + s["at"]:s["start"] + s["length"]])
                        for text, found in zip(piece.column("text").cast(pa.binary()).to_pylist(), piece.column("found").to_pylist(), strict=True) for s in found or []]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=True)],
                                                     ["anchor", "content", "left", "right"])

    found = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "content", "start", "at", "length")).alias("found"))
    return (docs.join(found, "doc_id", "left").select(F.when(F.col("found").isNotNull(), F.col("text")).alias("text"), "found")
            .mapInArrow(lambda batches: then(cut(batches)), schema))


def find_repeated_text(docs: DataFrame, length: int) -> DataFrame:
    """Byte ranges (doc_id, start, end) that strings of ``length`` bytes with another occurrence cover; they may overlap."""
    all_ = docs.mapInArrow(_find_stretches(length), _STRETCH)
    often = all_.groupBy("anchor").agg(F.sum("n").alias("total")).where("total > 1").select("anchor")
    repeated = all_.join(often, "anchor").checkpoint()

    same = ["anchor", "content"]
    classes = repeated.groupBy(*same).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "start", "length", "at")).alias("one")).checkpoint()
    whole = repeated.join(classes.where("n > 1").select(*same), same).select("doc_id", "start", (F.col("start") + F.col("length")).alias("end"))
    whole = whole.union(repeated.where("covered is not null").select(F.inline("covered")))
    mixed = classes.groupBy("anchor").agg(F.count("*").alias("variants"), F.min("n").alias("least")).where("variants > 1 and least = 1")
    wanted = classes.join(mixed, "anchor").select(*same, "one.*", (F.col("variants") > CROWDED).alias("crowded")).checkpoint()

    reach = map_groups(_surroundings(docs, wanted.where("not crowded")), ["anchor"], _reach_in_groups(length), "anchor long, content long, left long, right long", then=["right"])
    reach = reach.union(_reach_by_strings(docs, wanted.where("crowded"), length))
    partly = (classes.where("n = 1").join(reach, same)
              .select("one.doc_id", (F.col("one.start") + F.col("one.at") - F.col("left")).alias("start"), (F.col("one.start") + F.col("one.at") + F.col("right")).alias("end")))
    return whole.union(partly)


def cut_repeated_text(docs: DataFrame, *, length: int = 200) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    "Anywhere" includes the same text, and overlaps count; all occurrences
    go, the first too, and the texts as given decide, not what is left.
    Returns per document: doc_id, n_bytes, n_removed, n_spans (runs removed),
    kept (the remaining UTF-8 bytes joined, which may cut a character).
    doc_id must be a unique long; a null text counts as empty; texts shorter
    than ``length`` stay as they are; other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                out = []
                for text, ranges in zip(piece.column("text").cast(pa.binary()).to_pylist(), piece.column("ranges").to_pylist(), strict=True):
                    kept, spans, at = [], 0, 0
                    for r in ranges or []:
                        if r["start"] > at or not spans:
                            kept.append(text[at:r["start"]])
                            spans += 1
                        at = max(at, r["end"])
                    rest = b"".join([*kept, text[at:]])
                    out.append((len(text), len(text) - len(rest), spans, rest))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True))],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = find_repeated_text(texts, length).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"))
    return texts.join(ranges, "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
