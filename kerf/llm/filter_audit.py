"""How much each of several document filters removes, alone, after others, and by its fair share.

A document fails some of the filters; which ones is all that matters.  So
documents are counted by their set of failures, and what any coalition of
filters removes follows from these few counts.  The differences between
coalitions give what each step of each filter order removes.

A filter's fair share (its Shapley value) is the solution of a least-squares
problem: find one number per filter whose sums come nearest to what the
coalitions remove, weighted by the Shapley kernel, while all of them together
add up to what all filters remove.  The equations are solved in fractions, so
the result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerf.llm.batches import pieces
from kerf.llm.words import word_hashes

FILTERS = "ABCDE"
STEP_COLUMNS = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
_SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))
_CAPITALS = np.isin(np.arange(256), range(0x41, 0x5B))
_CONTINUED = np.isin(np.arange(256), range(0x80, 0xC0))  # bytes of a character after its first


def failed_filters(texts: list[bytes]) -> np.ndarray:
    """Which of the first four filters each text fails, as bits from 1.

    A: under 200 words; B: under half of the words are distinct; C: over 3 % of
    the characters are A-Z; D: holds one of ``#$%&*|``.
    """
    data, bounds = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    hashes, at, _ = word_hashes(texts, fold=False)
    words = np.diff(at)
    text = np.repeat(np.arange(len(texts)), words)
    order = np.lexsort((hashes, text))
    new = np.insert((np.diff(text[order]) != 0) | (np.diff(hashes[order]) != 0), 0, True)[:len(order)]
    distinct = np.bincount(text[order][new], minlength=len(texts))

    def count(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(kind[data]), bounds))

    chars = np.diff(bounds) - count(_CONTINUED)
    return (words < 200) + 2 * (100 * distinct < 50 * words) + 4 * (100 * count(_CAPITALS) > 3 * chars) + 8 * (count(_SYMBOLS) > 0)


def coalition_removals(counts: np.ndarray) -> np.ndarray:
    """How many documents each coalition of filters removes, from the number of documents by their failures (both by bits)."""
    sets = np.arange(len(counts))
    return ((sets[:, None] & sets) > 0) @ counts


def shapley_shares(removed: list[int]) -> list[Fraction]:
    """Each filter's fair share of what all of them remove, from what each coalition removes."""
    n = len(removed).bit_length() - 1
    if n == 1:
        return [Fraction(removed[1])]
    # the normal equations, with a last row and column for the sum of all shares
    rows = [[Fraction(0)] * (n + 2) for _ in range(n + 1)]
    for coalition in range(1, len(removed) - 1):
        members = [i for i in range(n) if coalition >> i & 1]
        size = len(members)
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        for i in members:
            rows[i][-1] += weight * removed[coalition]
            for j in members:
                rows[i][j] += weight
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][-1] = Fraction(removed[-1])
    for k in range(n + 1):
        pivot = next(i for i in range(k, n + 1) if rows[i][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for i in range(n + 1):
            if i != k and rows[i][k]:
                rows[i] = [x - rows[i][k] * y for x, y in zip(rows[i], rows[k], strict=True)]
    return [row[-1] for row in rows[:n]]


def audit_orders(counts: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> list[tuple]:
    """Every step of every order of the filters, from the numbers of all, good and toxic documents by their failures.

    Returns one tuple per column of STEP_COLUMNS.
    """
    removed, good_removed, toxic_removed = (coalition_removals(c).tolist() for c in (counts, good, toxic))
    n = len(counts).bit_length() - 1
    shares = [int(factorial(n) * s) for s in shapley_shares(removed)]
    total, rows = int(counts.sum()), []
    for order in permutations(range(n)):
        name, before = "".join(FILTERS[i] for i in order), 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            rows.append((name, step, total - removed[after], here, removed[1 << i] - here, int(counts[1 << i]),
                         good_removed[after] - good_removed[before], toxic_removed[after] - toxic_removed[before], shares[i]))
            before = after
    return list(zip(*rows, strict=True))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit five filters on (doc_id, text, lang) in all 120 orders, for each language.

    The filters are those of ``failed_filters`` and E, the same text as a
    document with a smaller doc_id anywhere in the table, removed or not.
    ``labels`` (doc_id, quality, toxic) marks good (quality 1) and toxic
    (toxic 1) documents; if it repeats a doc_id, one such mark is enough.

    Returns per language (``part``; a null one is the empty text), order and
    step: kept after the step, removed by it, redundant (fail its filter but
    went before), unique_fails (fail only its filter), good_lost and
    toxic_lost (marked documents it removes) and shapley (what its filter
    removes, summed over all orders).

    doc_id must be a unique long.  A null text counts as empty.  Other columns
    are ignored, and an empty table gives no rows.
    """
    def facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                texts = piece.column("text").cast(pa.binary()).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), piece.column("part"), pa.array(failed_filters(texts), pa.int32()), pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())],
                    ["doc_id", "part", "failed", "text_hash"])

    rows = (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("part"))
            .mapInArrow(facts, "doc_id long, part string, failed int, text_hash binary"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = rows.join(marks, "doc_id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})

    # Equal texts fail the same filters, so they are counted together; all but the first document of a text fail E as well.
    kind = ["part", "failed", "good", "toxic"]
    alike = marked.groupBy("text_hash", *kind).agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    texts = alike.groupBy("text_hash").agg(F.min_by(F.struct(*kind), "first").alias("kind"), F.collect_list(F.struct(*kind, "n")).alias("all"))
    last = 1 << (len(FILTERS) - 1)
    copies = texts.select(F.inline("all")).withColumn("failed", F.col("failed") + last)
    firsts = texts.select("kind.*")
    moved = firsts.withColumn("n", F.lit(1)).union(firsts.withColumn("failed", F.col("failed") + last).withColumn("n", F.lit(-1)))
    counted = copies.union(moved).groupBy(*kind).agg(F.sum("n").alias("n"))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, rows in zip(batch.column("part").to_pylist(), batch.column("rows").to_pylist(), strict=True):
                counts = np.zeros((3, 2 * last), np.int64)
                for row in rows:
                    counts[[True, row["good"], row["toxic"]], row["failed"]] += row["n"]
                steps = audit_orders(*counts)
                step = pa.array(steps[1], pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(step)), pa.array(steps[0]), step, *map(pa.array, steps[2:])], ["part", *STEP_COLUMNS])

    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in STEP_COLUMNS[2:])
    return counted.groupBy("part").agg(F.collect_list(F.struct("failed", "good", "toxic", "n")).alias("rows")).mapInArrow(audit, schema)
