"""Looking along the time of a machine that may send a large share of all rows.

A window over all rows of a machine would put them in one task.  Here the
rows of a machine and hour share a window, and one row per machine and hour
carries what the neighbouring hours need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY = ["_machine", "_hour"]


def _in_hours(rows: DataFrame, machine: str, time: str) -> DataFrame:
    return rows.withColumns({"_machine": F.col(machine), "_hour": F.floor(F.unix_micros(time) / F.lit(3_600_000_000))})


def with_neighbour(rows: DataFrame, machine: str, order: list[str], columns: list[str], name: str, following: bool = False) -> DataFrame:
    """Add ``name``: ``columns`` of the machine's previous row, or of the following one, as a struct.

    ``order`` must tell rows apart and begin with a timestamp.  The first row
    of a machine has no previous one, the last no following one: null.
    """
    rows, own = _in_hours(rows, machine, order[0]), F.struct(*columns)
    nearest = F.min_by if following else F.max_by
    step = F.lead if following else F.lag
    edges = rows.groupBy(*_KEY).agg(nearest(own, F.struct(*order)).alias("_edge"))
    beside = edges.select(*_KEY, step("_edge").over(Window.partitionBy("_machine").orderBy("_hour")).alias("_beside"))
    inside = step(own).over(Window.partitionBy(*_KEY).orderBy(*order))
    return rows.withColumn(name, inside).join(beside, _KEY).withColumn(name, F.coalesce(name, "_beside")).drop("_beside", *_KEY)


def with_latest(rows: DataFrame, machine: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` of the machine up to and including each row."""
    rows = _in_hours(rows, machine, order[0]).withColumn(name, value)
    known = F.when(F.col(name).isNotNull(), F.struct(*order))
    edges = rows.groupBy(*_KEY).agg(F.max_by(name, known).alias("_edge"))
    earlier = Window.partitionBy("_machine").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = edges.select(*_KEY, F.last("_edge", ignorenulls=True).over(earlier).alias("_before"))
    inside = F.last(name, ignorenulls=True).over(Window.partitionBy(*_KEY).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn(name, inside).join(before, _KEY).withColumn(name, F.coalesce(name, "_before")).drop("_before", *_KEY)


def count_before(marks: DataFrame, rows: DataFrame, machine: str, time: str, name: str) -> DataFrame:
    """Add ``name`` to ``marks``: how many ``rows`` of the machine lie before the mark's time."""
    told = rows.groupBy(machine, time).agg(F.count("*").alias("_n"))
    both = _in_hours(marks.withColumn("_mark", F.lit(True)).unionByName(told, allowMissingColumns=True), machine, time)
    hours = both.groupBy(*_KEY).agg(F.sum("_n").alias("_n"))
    earlier = Window.partitionBy("_machine").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(*_KEY, F.sum("_n").over(earlier).alias("_carried"))
    inside = F.sum("_n").over(Window.partitionBy(*_KEY).orderBy(F.unix_micros(time)).rangeBetween(Window.unboundedPreceding, -1))
    counted = both.withColumn("_inside", inside).where("_mark").join(carried, _KEY)
    return counted.select(*marks.columns, (F.coalesce("_inside", F.lit(0)) + F.coalesce("_carried", F.lit(0))).alias(name))
