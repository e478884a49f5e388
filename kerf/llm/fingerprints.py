"""Fingerprints of documents from closed syncmers, matched by their positions.

Of all strings of 16 bytes in a text, those are anchors whose smallest inner
string of 8 bytes (by its hash) stands at an edge.  Whether a string is an
anchor depends on nothing around it, so an edit moves or removes only the
anchors it touches.  At least one of nine neighbouring strings is an anchor.

A fingerprint keeps the anchors with the smallest hashes, each with its
position, from the whole text.  Two fingerprints are as alike as the share of
their anchors that both have in the same order.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerf.llm.batches import pieces
from kerf.llm.hashing import mix

INNER, LENGTH = 8, 16
#: Anchors in a fingerprint; a likeness from so many is off by about 0.06.
KEPT = 64
#: Bytes that are searched for anchors at a time.
STEP = 1 << 20
_GAP = b"\xff" * (LENGTH - 1)  # beyond both ends of a text; UTF-8 has no such byte
_ENTRY = np.dtype([("anchor", "<u4"), ("position", "<u4")])


def find_anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the 32-bit hashes of all closed syncmers in an array of bytes."""
    inner = data.astype(np.uint64)
    for k in (1, 2, 4):  # eight neighbouring bytes in one number
        inner = inner[:-k] | inner[k:] << np.uint64(8 * k)
    inner = mix(inner)
    least = inner
    for k in (1, 2, 4, 1):  # the smallest of nine neighbours
        least = np.minimum(least[:-k], least[k:])
    first, last = inner[:len(least)], inner[LENGTH - INNER:]
    at = np.flatnonzero((first == least) | (last == least))
    return at, (mix(first[at] * np.uint64(3) + last[at]) >> np.uint64(32)).astype(np.uint32)


def fingerprints(texts: list[bytes], kept: int = KEPT) -> list[np.ndarray]:
    """The fingerprint of each text: its ``kept`` anchors with the smallest hashes, in order of hash.

    An anchor that a text repeats counts each time, under a hash of its own.
    """
    joined = _GAP.join([b"", *texts, b""])
    data = np.frombuffer(joined, np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    bounds = np.cumsum([0, *(sizes + len(_GAP))])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint32))]
    for start in range(0, bounds[-1], STEP):
        at, anchor = find_anchors(data[start:min(start + STEP, bounds[-1]) + len(_GAP)])
        found.append((at + start, anchor))
    at, anchor = (np.concatenate(c) for c in zip(*found, strict=True))
    text = np.searchsorted(bounds, at, side="right") - 1

    order = np.lexsort((anchor, text))  # stable, so by position last
    text, anchor, at = text[order], anchor[order], at[order]
    place = np.arange(len(at))
    new = np.insert((text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1]), 0, True)[:len(at)]
    earlier = place - np.maximum.accumulate(np.where(new, place, 0))
    again = np.flatnonzero(earlier)
    if len(again):
        anchor[again] = mix(anchor[again] + (earlier[again].astype(np.uint64) << np.uint64(32))) >> np.uint64(32)
        order = np.lexsort((anchor, text))
        text, anchor, at = text[order], anchor[order], at[order]

    cuts = np.searchsorted(text, np.arange(len(texts) + 1))
    few = np.flatnonzero((place - cuts[text] < kept) & (sizes[text] > 0))
    entries = np.zeros(len(few), _ENTRY)
    entries["anchor"], entries["position"] = anchor[few], at[few] - bounds[text[few]]
    cuts = np.searchsorted(text[few], np.arange(len(texts) + 1))
    return [entries[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def likeness(a: np.ndarray, b: np.ndarray, kept: int = KEPT) -> float:
    """The share of anchors that two fingerprints have in common in the same order, from 0 to 1.

    Only hashes up to which both fingerprints are complete are compared.
    Two empty texts are alike.
    """
    if a is b or a.tobytes() == b.tobytes():
        return 1.0
    last = min((x["anchor"][-1] for x in (a, b) if len(x) == kept), default=np.uint32(2**32 - 1))
    a, b = (x[:np.searchsorted(x["anchor"], last, side="right")] for x in (a, b))
    known = np.append(b["anchor"], np.uint32(0))
    place = np.searchsorted(b["anchor"], a["anchor"])
    both = (place < len(b)) & (known[place] == a["anchor"])
    others = b["position"][place[both]][np.argsort(a["position"][both])].tolist()
    line: list[int] = []  # the longest ascending row of positions
    for p in others:
        k = bisect_left(line, p)
        line[k:k + 1] = [p]
    return 2 * len(line) / (len(a) + len(b)) if len(a) + len(b) else 1.0


def as_text(fingerprint: np.ndarray) -> str:
    """A fingerprint as text (base64 of its hashes and positions)."""
    return base64.b64encode(fingerprint.tobytes()).decode()


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """The fingerprint of each text of (doc_id, text): doc_id, fingerprint.

    A null text counts as empty and has an empty fingerprint.  Equal texts
    have equal fingerprints; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found = fingerprints(piece.column("text").cast(pa.binary()).to_pylist())
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(map(as_text, found), pa.string())], ["doc_id", "fingerprint"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, f"doc_id {key}, fingerprint string")


def _with_next(docs: DataFrame) -> DataFrame:
    """Deal (doc_id, text) out in sorted parts, each followed by the first row of the next part (``guest``).

    The bounds are quantiles of the ids, one per shuffle partition and a
    quarter, so only one row of each part moves twice.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = ", ".join(str(k / parts) for k in range(1, parts))
    bounds = np.unique(np.array(docs.select(F.expr(f"percentile_approx(doc_id, array({shares}))")).first()[0] or [], np.int64))

    def part_of(ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(bounds, ids)

    def lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(part_of(batch.column("doc_id").to_numpy())), batch.column("doc_id")], ["part", "doc_id"])

    firsts = docs.select("doc_id").mapInArrow(lowest, "part long, doc_id long").groupBy("part").agg(F.min("doc_id").alias("first")).orderBy("part").collect()
    before = {row["first"]: firsts[k - 1]["part"] for k, row in enumerate(firsts)}
    heads = np.array(list(before), np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            guests = np.flatnonzero(np.isin(ids, heads))
            row = pa.array(np.concatenate((np.arange(len(ids)), guests)))
            part = np.concatenate((part_of(ids), np.array([before[i] for i in ids[guests].tolist()], np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(np.arange(len(part)) >= len(ids)), *(batch.column(c).take(row) for c in ("doc_id", "text"))],
                                             ["part", "guest", "doc_id", "text"])

    order = ["part", "guest", "doc_id", "text"]
    return docs.mapInArrow(deal, "part long, guest boolean, doc_id long, text string").repartition("part").sortWithinPartitions(*order)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Test how fingerprints follow an edit: replace the second half of each text by the start of the next one.

    The last floor(n/2) characters of a text give way to the first as many, or
    all, of the next document by doc_id; after the last comes the first.
    Returns per row: doc_id, n_chars, edited_sha256 (of the edited text in
    UTF-8), fingerprint, edited_fingerprint, near_edited and near_next (the
    likeness of the fingerprint to the edited text's and to the next
    document's).

    doc_id must be a unique long; rows that share one follow each other in
    order of their texts.  A null text counts as empty, a single document is
    its own next one, other columns are ignored, and an empty table gives no
    rows.
    """
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(rows: pa.RecordBatch) -> pa.RecordBatch:
        """Compare all rows but the last, which is only looked at."""
        raw = rows.column("text").cast(pa.binary()).to_pylist()
        texts, edited = rows.column("text").to_pylist(), []
        for own, after in zip(texts[:-1], texts[1:], strict=True):
            half = len(own) // 2
            edited.append((own[:len(own) - half] + after[:half]).encode())
        prints, changed = fingerprints(raw), fingerprints(edited)
        at = pa.array([i for i, guest in enumerate(rows.column("guest").to_pylist()[:-1]) if not guest], pa.int64())
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id").slice(0, len(edited)), pa.array([len(t) for t in texts[:-1]], pa.int64()),
             pa.array([hashlib.sha256(t).hexdigest() for t in edited], pa.string()), pa.array(map(as_text, prints[:-1]), pa.string()),
             pa.array(map(as_text, changed), pa.string()), pa.array([likeness(a, b) for a, b in zip(prints[:-1], changed, strict=True)], pa.float64()),
             pa.array([likeness(a, b) for a, b in zip(prints[:-1], prints[1:], strict=True)], pa.float64())], columns).take(at)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: pa.RecordBatch | None = None
        for batch in batches:
            for piece in pieces(batch):
                rows = piece if last is None else pa.Table.from_batches([last, piece]).combine_chunks().to_batches()[0]
                yield compare(rows)
                last = rows.slice(rows.num_rows - 1)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return _with_next(texts).mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
