"""Dense numbers within groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1024


def number_within(rows: DataFrame, group: str, order: list[str], n_rows: int, name: str) -> DataFrame:
    """Add ``name``: numbers from 0 in each ``group``, in an order that depends on the data only.

    Rows are dealt into blocks by a hash of ``order`` (a unique key).  A task
    numbers one block of one group; the rows of a group in earlier blocks
    are summed from one row per group and block.
    """
    blocks = n_rows // BLOCK_ROWS + 1
    block: Column = F.pmod(F.xxhash64(*order), F.lit(blocks))
    rows = rows.withColumn("_block", block)
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(group, "_block").agg(F.count("*").alias("_n"))
              .select(group, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    own = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order)) - 1
    return (rows.withColumn("_own", own).join(before, [group, "_block"])
            .withColumn(name, F.col("_before") + F.col("_own")).drop("_block", "_own", "_before"))
