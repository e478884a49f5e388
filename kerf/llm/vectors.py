"""All pairs of vectors with a high cosine, by traversing two cover trees at once.

On the unit sphere a cosine bound is a distance bound.  Vectors are dealt
into blocks by the nearest of some centres, and each block gets a tree of
nested nodes, whose radii halve from level to level.  Traversing the trees of
two blocks, a pair of nodes is dropped when even their nearest members are
too far apart, and taken as a whole when even their farthest are near enough;
else they are opened.

Where halving the radius would leave most vectors on their own, bounds can
prune nothing: such a node is not divided, and its members are compared in
matrix products.  Vectors without any structure so cost what exact search
must, one product per pair of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerf.llm.groups import Forest, map_groups
from kerf.operators.components import connected_components
from kerf.operators.joins import join_facts

BLOCK_ROWS = 4096
MOST_CENTRES = 1024
#: A node is divided if its parts hold so many vectors on average.
LEAST_PART = 8
#: Rows of a node that are compared at a time.
STRIP = 512
#: Pairs of blocks are dealt to the square of this many tasks at most, unless a task then held more than MOST_HELD blocks.
MOST_PARTS, MOST_HELD = 100, 64
_SLACK = 1e-6  # distances from cosines are that exact; bounds give way by as much
_ROUGH = 1e-4  # cosines in single precision are more exact than that


@dataclass
class Node:
    """Some vectors within ``radius`` of the vector ``centre``."""

    centre: int
    members: np.ndarray
    radius: float = 0.0
    children: list[Node] = field(default_factory=list)


def distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def cover_tree(x: np.ndarray, members: np.ndarray, reach: float = 2.0) -> Node:
    """Nested nodes over ``members`` of unit vectors ``x``; each level halves the radius."""
    node = Node(int(members[0]), members)
    if len(members) == 1:
        return node
    node.radius = float(distances(x[members] @ x[node.centre]).max()) + _SLACK
    while reach / 2 >= node.radius:
        reach /= 2
    if len(members) < LEAST_PART or reach < 1e-3:
        return node
    left, parts = members, []
    while len(left):
        some = left[:256]
        near = distances(x[left] @ x[some].T) <= reach / 2
        free, centres = np.ones(len(some), dtype=bool), []
        for i in range(len(some)):
            if free[i]:
                centres.append(i)
                free &= ~near[:len(some), i]
        owner = np.where(near[:, centres].any(axis=1), near[:, centres].argmax(axis=1), -1)
        for k, c in enumerate(centres):
            own = left[owner == k]
            parts.append(np.concatenate(([some[c]], own[own != some[c]])))
        left = left[owner < 0]
        if len(parts) * LEAST_PART > len(members) - len(left):
            return node
    node.children = [cover_tree(x, part, reach / 2) for part in parts]
    return node


class Links:
    """Counts links per vector and keeps the sets that they connect."""

    def __init__(self, x: np.ndarray, copies: np.ndarray, cosine: float):
        self.x, self.copies, self.cosine = x, copies, cosine
        self.rough, self.reach = x.astype(np.float32), float(np.sqrt(2 - 2 * cosine))
        self.counts, self.forest = np.zeros(len(x), dtype=np.int64), Forest(len(x))

    def take(self, a: np.ndarray, b: np.ndarray) -> None:
        """Link every vector of ``a`` with every one of ``b``, which has none of them."""
        self.counts[a] += self.copies[b].sum()
        self.counts[b] += self.copies[a].sum()
        for i in (*a.tolist(), *b.tolist()):
            self.forest.join(int(a[0]), i)

    def compare(self, a: np.ndarray, b: np.ndarray, same: bool = False) -> None:
        """Compare all vectors of ``a`` with all of ``b``, or with each other."""
        others, rough = self.x[b].T, self.rough[b].T
        for start in range(0, len(a), STRIP):
            rows = a[start:start + STRIP]
            some = np.flatnonzero((self.rough[rows] @ rough > self.cosine - _ROUGH).sum(axis=1) > same)
            if not len(some):
                continue
            rows = rows[some]
            near = self.x[rows] @ others >= self.cosine
            if same:
                near &= start + some[:, None] < np.arange(len(b))
            if near.any():
                self._link(rows, b, near)

    def _link(self, a: np.ndarray, b: np.ndarray, near: np.ndarray) -> None:
        self.counts[a] += near @ self.copies[b]
        self.counts[b] += self.copies[a] @ near
        a, b, near = a[some := near.any(axis=1)], b[others := near.any(axis=0)], near[some][:, others]
        while len(a):  # join one pair per row until all linked vectors are in one set
            sets = [np.array([self.forest.find(i) for i in side.tolist()]) for side in (a, b)]
            apart = near & (sets[0][:, None] != sets[1])
            rows = np.flatnonzero(apart.any(axis=1))
            for i, j in zip(a[rows].tolist(), b[apart[rows].argmax(axis=1)].tolist(), strict=True):
                self.forest.join(i, j)
            a, near = a[rows], near[rows]

    def within(self, node: Node) -> None:
        """Find the links among the members of one node."""
        if 2 * node.radius <= self.reach - _SLACK:
            if len(node.members) > 1:
                self.counts[node.members] += self.copies[node.members].sum() - self.copies[node.members]
                for i in node.members.tolist():
                    self.forest.join(node.centre, i)
        elif node.children:
            for child in node.children:
                self.within(child)
            self.between(node.children, node.children, same=True)
        else:
            self.compare(node.members, node.members, same=True)

    def between(self, left: list[Node], right: list[Node], same: bool = False) -> None:
        """Find the links between nodes of two lists; of one list with itself, each pair once."""
        centres, radii = np.array([n.centre for n in right]), np.array([n.radius for n in right])
        for start in range(0, len(left), STRIP):
            part = left[start:start + STRIP]
            apart = distances(self.x[[n.centre for n in part]] @ self.x[centres].T)
            wide = np.array([n.radius for n in part])[:, None] + radii
            near = apart <= self.reach + wide + _SLACK
            if same:
                near &= np.arange(start, start + len(part))[:, None] < np.arange(len(right))
            for i, j in np.argwhere(near).tolist():
                a, b = part[i], right[j]
                if apart[i, j] + wide[i, j] <= self.reach - _SLACK:
                    self.take(a.members, b.members)
                elif a.children and b.children:
                    self.between(a.children, b.children)
                elif a.children and (a.radius >= b.radius or not b.children):
                    self.between(a.children, [b])
                elif b.children:
                    self.between([a], b.children)
                else:
                    self.compare(a.members, b.members)


def _matrix(embeddings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors that have a direction, in the column's own type, and which rows they are."""
    sizes = pc.list_value_length(embeddings).fill_null(0).to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0))
    whole = sizes == width if width else np.zeros(len(sizes), dtype=bool)
    x = embeddings.flatten().to_numpy(zero_copy_only=False)[np.repeat(whole, sizes)].reshape(-1, max(width, 1))
    some = np.isfinite(x).all(axis=1) & x.any(axis=1)
    return np.ascontiguousarray(x[some]), np.flatnonzero(whole)[some]


def _unit(x: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision."""
    x = x.astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _key(vector: np.ndarray) -> bytes:
    return blake2b(vector, digest_size=16).digest()


def link_near_vectors(vectors: DataFrame, *, cosine: float = 0.95) -> DataFrame:
    """Link all pairs of rows (vec_id, embedding) whose cosine is at least ``cosine``, in double precision.

    Returns per row: vec_id, n_links (other rows linked directly),
    component_id (the smallest vec_id reachable by links, itself included),
    kept (vec_id = component_id).  vec_id must be a unique long, and the
    vectors equally long.  Vectors that are null, empty or zero, or that hold
    a null, NaN or infinite component link with nothing.  Equal vectors are
    linked with each other; other columns are ignored.

    The vectors are shuffled once, into blocks, and stored once; pairs of
    blocks are read from there.  So the disk space needed grows with the
    table, not with the number of pairs.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    kind = np.dtype(np.float32 if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else np.float64)
    wanted = min(MOST_CENTRES, vectors.count() // BLOCK_ROWS + 1)

    def directed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pa.array(_matrix(batch.column("embedding"))[1]))

    picked = (vectors.mapInArrow(directed, vectors.schema).orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).toArrow().column("embedding").combine_chunks())
    centres = _unit(np.unique(_matrix(picked)[0], axis=0)) if len(picked) else np.zeros((0, 1))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector's key, null if it has no direction, with its cell and the distance from there."""
        for batch in batches:
            x, rows = _matrix(batch.column("embedding"))
            key, cell, away = np.full(batch.num_rows, None, dtype=object), np.zeros(batch.num_rows, np.int32), np.zeros(batch.num_rows)
            if len(x):
                cosines = _unit(x) @ centres.T
                key[rows], cell[rows], away[rows] = [_key(v) for v in x], cosines.argmax(axis=1), distances(cosines.max(axis=1))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(key, pa.binary()), pa.array(cell), pa.array(away)], ["vec_id", "key", "cell", "away"])

    keyed = vectors.mapInArrow(keys, "vec_id long, key binary, cell int, away double").checkpoint()
    directions = keyed.where("key is not null")
    cells = {r["cell"]: r for r in directions.groupBy("cell").agg(F.max("away").alias("radius"), F.approx_count_distinct("key").alias("n")).collect()}
    #: Blocks of bounded size: (cell, part of the cell).
    first_block, blocks = {}, []
    for c in sorted(cells):
        first_block[c] = len(blocks)
        blocks += [c] * (cells[c]["n"] // BLOCK_ROWS + 1)
    radius = np.array([cells[c]["radius"] for c in blocks])
    reach = float(np.sqrt(2 - 2 * cosine)) + _SLACK

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector with its block; equal ones of a batch in one row."""
        for batch in batches:
            x, rows = _matrix(batch.column("embedding"))
            if not len(x):
                continue
            ids, found = batch.column("vec_id").to_numpy()[rows], {}
            for i, key in enumerate(map(_key, x)):
                found.setdefault(key, []).append(i)
            one = [own[0] for own in found.values()]
            cell = (_unit(x) @ centres.T).argmax(axis=1)[one].tolist()
            own = [first_block[c] + int.from_bytes(key[:4], "little") % (cells[c]["n"] // BLOCK_ROWS + 1) for c, key in zip(cell, found, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array(list(found), pa.binary()), pa.array([int(ids[o].min()) for o in found.values()]),
                                              pa.array([len(o) for o in found.values()]), pa.array([x[i].tobytes() for i in one], pa.binary())], ["block", "key", "rep", "copies", "vector"])

    def bind(table: pa.Table, offsets: np.ndarray) -> pa.RecordBatch:
        """A block in one row: its distinct vectors in order of their smallest ids, and the blocks from this one on that are near enough."""
        rows = []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            block, part = table.column("block")[a].as_py(), table.slice(a, b - a)
            key = part.column("key").to_pylist()
            starts = np.flatnonzero([i == 0 or key[i] != key[i - 1] for i in range(len(key))])
            reps, copies = np.minimum.reduceat(part.column("rep").to_numpy(), starts), np.add.reduceat(part.column("copies").to_numpy(), starts)
            order = np.argsort(reps)
            near = distances(centres[blocks[block]] @ centres[blocks[block:]].T) <= radius[block] + radius[block:] + reach
            near[0] = True
            rows.append([block, np.flatnonzero(near) + block, reps[order].tobytes(), copies[order].tobytes(),
                         b"".join(part.column("vector").take(pa.array(starts[order])).to_pylist()), b"".join(key[i] for i in starts[order])])
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["block", "near", "rep", "copies", "vector", "keys"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            sides = [""] if row["block"] == row["block_"] else ["", "_"]
            reps, copies = (np.concatenate([np.frombuffer(row[c + s], np.int64) for s in sides]) for c in ("rep", "copies"))
            x = _unit(np.frombuffer(b"".join(row["vector" + s] for s in sides), kind).reshape(len(reps), -1))
            order = np.argsort(reps)  # the root of a set is then its smallest id
            links = Links(x[order], copies[order], cosine)
            trees = [cover_tree(links.x, np.sort(side)) for side in np.split(np.argsort(order), [len(row["rep"]) // 8]) if len(side)]
            if len(trees) == 1:
                links.within(trees[0])
            else:
                links.between(trees[:1], trees[1:])
            found, ids = np.flatnonzero(links.counts), reps[order]
            yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(links.counts[found]), pa.array(ids[np.array([links.forest.find(i) for i in found.tolist()], np.int64)])],
                                             ["rep", "n_links", "root"])

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            yield pa.RecordBatch.from_arrays([pa.array([row["keys"][i:i + 16] for i in range(0, len(row["keys"]), 16)], pa.binary()),
                                              *(pa.array(np.frombuffer(row[c], np.int64)) for c in ("rep", "copies"))], ["key", "rep", "copies"])

    placed = vectors.mapInArrow(place, "block long, key binary, rep long, copies long, vector binary")
    bound = map_groups(placed, ["block"], bind, "block long, near array<long>, rep binary, copies binary, vector binary, keys binary", then=["key"]).checkpoint()
    parts = bound.select("block", "near", "rep", "copies", "vector").coalesce(max(1, min(-(-len(blocks) // 2), MOST_PARTS), len(blocks) // MOST_HELD))
    others = parts.drop("near").toDF("block_", "rep_", "copies_", "vector_")
    pairs = parts.join(others.hint("shuffle_replicate_nl"), F.array_contains("near", F.col("block_"))).drop("near")
    found = pairs.mapInArrow(compare, "rep long, n_links long, root long").checkpoint()
    counts = found.groupBy("rep").agg(F.sum("n_links").alias("others"))
    roots = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "rep")
    known = (bound.select("keys", "rep", "copies").mapInArrow(classes, "key binary, rep long, copies long").join(counts, "rep", "left").join(roots, "rep", "left")
             .select("key", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"), "copies").checkpoint())
    linked = join_facts(directions.select("vec_id", "key"), known, ["key"], "copies").select("vec_id", "n_links", "component_id")
    return (linked.union(keyed.where("key is null").select("vec_id", F.lit(0).cast("long"), "vec_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
