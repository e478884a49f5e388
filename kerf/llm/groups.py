"""Work on groups of rows inside tasks: whole groups at a time, large groups in pairs of blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Turn batches sorted by ``keys`` into tables of whole groups, with the offsets of the groups (ends included)."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        starts = _starts(table, keys)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts
        rest = table.slice(starts[-1]) if len(starts) else table
    if rest is not None and rest.num_rows:
        yield rest, np.append(_starts(rest, keys), rest.num_rows)


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    if not table.num_rows:
        return np.zeros(0, np.int64)
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def map_groups(rows: DataFrame, keys: list[str], work: Callable[[pa.Table, np.ndarray], pa.RecordBatch], schema: str,
               then: list[str] | None = None) -> DataFrame:
    """Run ``work`` on tables of whole groups of equal integer ``keys``, sorted by ``then`` inside."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in whole_groups(batches, keys):
            yield work(table.combine_chunks(), offsets)

    return rows.repartition(*keys).sortWithinPartitions(*keys, *(then or [])).mapInArrow(run, schema)


def in_block_pairs(rows: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Deal each group's rows into ``blocks`` blocks by a hash of ``key`` and send each block to every pair it is in.

    Adds ``block`` (a row's own), ``low`` and ``high`` (the pair): within a
    group, any two rows meet in the pair of their blocks, and a task holds
    two blocks at most.
    """
    return (rows.withColumn("_blocks", blocks.cast("int")).withColumn("block", F.pmod(F.xxhash64(key), F.col("_blocks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("low", F.least("block", "_other")).withColumn("high", F.greatest("block", "_other"))
            .drop("_blocks", "_other"))


class Forest:
    """Disjoint sets over 0..n-1; the root of a set is its smallest member."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        if i != j:
            self.parent[max(i, j)] = min(i, j)

    def edges(self) -> Iterator[tuple[int, int]]:
        """Each member that is no root, with its root."""
        return ((i, r) for i in range(len(self.parent)) if (r := self.find(i)) != i)
