"""Pack documents into training sequences of a fixed length, using as few as possible.

Only the number of pieces of each length matters for a packing, so the plan
is made from that histogram, whose size is the sequence length.  First a
dominance reduction in the manner of Martello and Toth fixes sequences that
some best packing contains: the longest remaining piece together with a
piece or pair of pieces that no other choice can beat.  Best fit decreasing packs what
the reduction leaves.  Both work on all pieces of equal lengths at once, so
the plan takes as long for a billion documents as for a thousand.  The pieces
then find their places by their number among the pieces of their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerf.llm.batches import pieces
from kerf.llm.numbering import number_within
from kerf.llm.tokens import byte_level_encoder

Pattern = tuple[int, ...]


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> tuple[list[tuple[Pattern, int]], dict[int, int]]:
    """Fix sequences that belong to some best packing; return them and the pieces left.

    For a piece x with room r beside it, the longest fitting piece y
    dominates every other choice if y fills r, if nothing fits beside x, or
    if no two remaining pieces fit into r together.  If two fit but never
    three, y also dominates when no fitting pair is longer in sum than y, and
    y with the longest piece z that fits beside both dominates when no two
    pieces longer than z fit into r together: of any pair, one is then at most
    as long as y and the other as z.
    Lengths are tried from the longest down, again and again until nothing
    more can be fixed.
    """
    left, fixed = {k: n for k, n in counts.items() if n}, []
    lengths = sorted(left)

    def take(pattern: Pattern, times: int) -> None:
        fixed.append((pattern, times))
        for k in pattern:
            left[k] -= times
        for k in set(pattern):
            if not left[k]:
                lengths.pop(bisect_left(lengths, k))

    def fix(x: int) -> bool:
        """Fix sequences with x if one choice beside it dominates."""
        room = capacity - x
        at = bisect_left(lengths, room + 1) - 1
        if at >= 0 and lengths[at] == x and left[x] == 1:  # the piece itself is not among its partners
            at -= 1
        if at < 0:
            take((x,), left[x])
            return True
        y = lengths[at]
        smallest = [k for k in lengths[:4] for _ in range(min(3, left[k] - (k == x)))][:3]
        alone = len(smallest) < 2 or smallest[0] + smallest[1] > room
        never_three = len(smallest) < 3 or sum(smallest) > room
        if y == room or alone or never_three and _best_pair(lengths, left, x, room) <= y:
            take((x, y), left[x] // 2 if x == y else min(left[x], left[y]))
            return True
        if never_three:
            at = bisect_left(lengths, room - y + 1) - 1
            while at >= 0 and left[lengths[at]] <= (x, y).count(lengths[at]):
                at -= 1
            longer = [k for k in lengths[at + 1:at + 4] for _ in range(min(2, left[k] - (k == x)))][:2]
            if at >= 0 and (len(longer) < 2 or sum(longer) > room):
                pattern = (x, y, lengths[at])
                take(pattern, min(left[k] // pattern.count(k) for k in pattern))
                return True
        return False

    more = True
    while more:
        more = False
        for x in lengths[::-1]:
            while left[x] and fix(x):
                more = True
    return fixed, {k: left[k] for k in lengths}


def _best_pair(lengths: list[int], left: dict[int, int], x: int, room: int) -> int:
    """The longest sum of two pieces beside one ``x`` that fits into ``room``."""
    best, i, j = 0, 0, len(lengths) - 1
    while i <= j:
        total = lengths[i] + lengths[j]
        if total > room:
            j -= 1
        else:
            if i != j or left[lengths[i]] - (lengths[i] == x) >= 2:
                best = max(best, total)
            i += 1
    return best


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Best fit decreasing over a histogram of lengths; sequences of equal content are kept as one entry."""
    by_room: dict[int, dict[Pattern, int]] = defaultdict(dict)
    rooms: list[int] = []

    def put(pattern: Pattern, room: int, times: int) -> None:
        if not by_room[room]:
            insort(rooms, room)
        by_room[room][pattern] = by_room[room].get(pattern, 0) + times

    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                fit = capacity // length
                if n >= fit:
                    put((length,) * fit, capacity - fit * length, n // fit)
                if n % fit:
                    put((length,) * (n % fit), capacity - n % fit * length, 1)
                break
            room = rooms[at]
            pattern, times = by_room[room].popitem()
            if not by_room[room]:
                rooms.pop(at)
            fit = min(room // length, n)
            used = min(times, n // fit)
            if times > used:
                put(pattern, room, times - used)
            put(pattern + (length,) * fit, room - fit * length, used)
            n -= used * fit
    return [item for patterns in by_room.values() for item in patterns.items()]


@dataclass
class Places:
    """Where the pieces of each length go: runs of pieces that fill one slot of like sequences."""

    keys: np.ndarray  # length << 40 | the first number of the run, ascending
    sequences: np.ndarray
    offsets: np.ndarray

    def __call__(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = lengths.astype(np.int64) << 40 | numbers
        at = np.searchsorted(self.keys, key, side="right") - 1
        return self.sequences[at] + key - self.keys[at], self.offsets[at]


def plan_places(counts: dict[int, int], capacity: int) -> Places:
    """Plan a packing for so many pieces of each length (1 to ``capacity``)."""
    fixed, left = reduce_by_dominance(counts, capacity)
    runs, used, sequence = [], defaultdict(int), 0
    for pattern, times in fixed + best_fit(left, capacity):
        offset = 0
        for length in pattern:
            runs.append((length << 40 | used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return Places(*np.array(sorted(runs), dtype=np.int64).reshape(-1, 3).T)


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int) -> DataFrame:
    """Per piece of each document: doc_id, piece, start, length, ids_crc32.

    ``tokenizer`` is the path of a byte-level tokenizer file.  Each document
    ends with ``end_id``.  A document longer than ``length`` tokens becomes
    full pieces and one shorter first piece.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(tokenizer)
        for batch in batches:
            for part in pieces(batch):
                out: list[tuple[object, int, int, int, int]] = []
                keys = part.column("doc_id").to_pylist()
                for key, ids in zip(keys, encode(part.column("text").cast(pa.binary()).to_pylist()), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    start = 0
                    for piece, end in enumerate(range((len(ids) - 1) % length + 1, len(ids) + 1, length)):
                        out.append((key, piece, start, end - start, zlib.crc32(ids[start:end])))
                        start = end
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, *, end_id: int = 2, length: int = 1024) -> DataFrame:
    """Pack whole documents into sequences of at most ``length`` tokens.

    Returns per piece: doc_id, piece (from 0), start (tokens of the document
    before it), length, ids_crc32 (of the ids as little-endian unsigned
    32-bit integers), sequence_id, and offset (its place there, without gaps
    from 0).  doc_id must be unique.  A null or empty text is a document of
    only ``end_id``; equal texts are separate documents; an empty table
    gives no rows; other columns are ignored.
    """
    cut = cut_documents(docs, tokenizer, end_id, length).checkpoint()
    counts = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = plan_places(counts, length)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences, offsets = places(batch.column("length").to_numpy(), batch.column("_number").to_numpy())
            kept = batch.drop_columns(["_number"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequences), pa.array(offsets)],
                                             [*kept.schema.names, "sequence_id", "offset"])

    numbered = number_within(cut, "length", ["doc_id", "piece"], sum(counts.values()), "_number").select(*cut.columns, "_number")
    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
