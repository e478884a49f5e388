"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function gives each document the sketch of its k smallest shingle
hashes.  Inverted lists of retained values find documents whose sketches
overlap; the share of common values in the union of two sketches estimates
their similarity and sorts out most pairs; the full shingle sets of the
documents left decide.

Documents with equal sets are one class throughout.  A document enters the
lists of its rarest retained values only, as many as two similar sketches
need to meet in one, so a passage that many unrelated documents share does
not bring them together.  Lists and families of any size are compared in
pairs of bounded blocks, and a task returns a spanning forest of the links
it finds, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerf.llm.batches import pieces
from kerf.llm.groups import in_block_pairs, map_groups
from kerf.llm.hashing import mix
from kerf.llm.words import shingle_sets
from kerf.operators.components import connected_components
from kerf.operators.joins import join_facts

SKETCH = 32
#: Two sketches of sets with similarity 0.8 share fewer values than this less than once in ten million
#: times, also when one set holds the other, which is when they share the fewest.
SHARED = 12
LIST_ROWS = 1024
FAMILY_SHINGLES = 1 << 20

_EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch):
            sets = list(shingle_sets(piece.column("text").cast(pa.binary()).to_pylist()))
            prints = np.array([(mix(s).sum(dtype=np.uint64), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)) for s in sets], np.uint64)
            first, second = prints.reshape(-1, 2).T.copy().view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(first), pa.array(second),
                 pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "print1", "print2", "sketch"])


def _links(keys: np.ndarray, sets: list[np.ndarray], linked: Callable) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links between sets, as pairs of a key and the smallest one it reaches.

    ``linked(shared, size, sizes)`` decides for one set against others.  Each
    set is compared with those that no link has reached yet, so a group of
    copies takes a few comparisons instead of all pairs.
    """
    sizes = np.array([len(s) for s in sets])
    values, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts > 1
    column = np.cumsum(common) - 1
    rows = np.repeat(np.arange(len(sets)), sizes)[common[at]]
    words = np.zeros((len(sets), int(common.sum()) // 64 + 1), dtype=np.uint64)
    column = column[at[common[at]]]
    np.bitwise_or.at(words.reshape(-1), rows * words.shape[1] + (column >> 6), np.uint64(1) << (column & 63).astype(np.uint64))
    left = np.argsort(keys)  # the first set of a tree is then its smallest key
    rest = words[left]
    while len(left) > 1:
        root, left, rest = left[0], left[1:], rest[1:]
        reached = [root]
        while reached and len(left):
            i = reached.pop()
            shared = np.bitwise_count(words[i] & rest).sum(axis=1, dtype=np.int64)
            found = linked(shared, sizes[i], sizes[left])
            if found.any():
                new = left[found].tolist()
                yield from ((int(keys[j]), int(keys[root])) for j in new)
                reached += new
                left, rest = left[~found], rest[~found]


def _forests(column: str, linked: Callable) -> Callable[[pa.Table, np.ndarray], pa.RecordBatch]:
    def work(table: pa.Table, offsets: np.ndarray) -> pa.RecordBatch:
        keys = table.column("rep").to_numpy()
        lists = table.column(column).combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        found: list[tuple[int, int]] = []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            if b - a > 1:
                found += _links(keys[a:b], [values[ends[k]:ends[k + 1]] for k in range(a, b)], linked)
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=_EDGES)

    return work


def _families(classes: DataFrame) -> DataFrame:
    """Group classes whose sketches overlap, directly or through others: (node, component)."""
    values = classes.select("rep", F.explode("sketch").alias("value"))
    often = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    # values that only one class holds come first in the order by frequency and find nobody
    held = values.join(often, "value").groupBy("rep").agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("held"))
    full = SKETCH * 17 // 20  # partners of smaller sets are whole in their sketches
    needed = F.when(F.col("size") <= full, F.ceil(F.col("size") * 0.8)).otherwise(F.lit(SHARED))
    listed = (classes.join(held, "rep").withColumn("size", F.size("sketch"))
              .withColumn("lists", F.col("size") - needed + 1 - (F.col("size") - F.size("held")))
              .where("lists > 0").withColumn("held", F.expr("slice(held, 1, cast(greatest(lists, 0) as int))"))
              .select("rep", "sketch", F.explode("held").alias("held")).select("rep", "sketch", "held.value", "held.n"))
    paired = in_block_pairs(listed, "rep", F.floor(F.col("n") / LIST_ROWS) + 1)

    def similar(shared: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
        return shared >= SHARED / (2 * SKETCH - SHARED) * (size + sizes - shared)

    edges = map_groups(paired.select("value", "low", "high", "rep", "sketch"), ["value", "low", "high"], _forests("sketch", similar), "a long, b long")
    return connected_components(edges)


def link_near_duplicates(docs: DataFrame, *, percent: int = 80) -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by ``percent`` (80 or more) of their union.

    Returns per document: doc_id, n_shingles, component_id (the smallest
    doc_id reachable by links, itself included), kept (doc_id =
    component_id).  doc_id must be a unique long.  Documents with fewer than
    five words have one shingle, their whole sequence of words; null texts
    and texts without words have none and link with nothing.  Other columns
    are ignored, and an empty table gives no rows.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    sketches = texts.mapInArrow(_sketches, "doc_id long, n_shingles long, print1 long, print2 long, sketch array<long>").checkpoint()
    same = ["print1", "print2", "n_shingles"]
    classes = (sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("rep"), F.first("sketch").alias("sketch"), F.count("*").alias("copies"))).checkpoint()

    pairs = _families(classes)
    families = pairs.union(pairs.select("component", "component").distinct())
    weights = (families.join(classes.select(F.col("rep").alias("node"), "n_shingles"), "node")
               .groupBy("component").agg(F.sum("n_shingles").alias("total")))
    members = families.join(weights, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("family"), "total")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found = [s.view(np.int64) for s in shingle_sets(piece.column("text").cast(pa.binary()).to_pylist())]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("family"), piece.column("total"), pa.array(found, pa.list_(pa.int64()))],
                                                 ["rep", "family", "total", "shingles"])

    full = texts.join(members, "doc_id").select("doc_id", "family", "total", "text").mapInArrow(sets, "rep long, family long, total long, shingles array<long>")
    paired = in_block_pairs(full, "rep", F.floor(F.col("total") / FAMILY_SHINGLES) + 1).drop("total", "block")

    def linked(shared: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
        return 100 * shared >= percent * (size + sizes - shared)

    found = connected_components(map_groups(paired, ["family", "low", "high"], _forests("shingles", linked), "a long, b long"))
    reps = classes.join(found, classes["rep"] == found["node"], "left").select(*same, F.coalesce("component", "rep").alias("component_id"), "copies").checkpoint()
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))  # has no class
    filled = join_facts(sketches.drop("sketch").where("n_shingles > 0"), reps, same, "copies").select("doc_id", "n_shingles", "component_id")
    return (filled.union(sketches.where("n_shingles = 0").select("doc_id", "n_shingles", alone))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
