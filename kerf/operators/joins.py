"""Joins of rows with facts about their keys, where a few keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it holds more than this share of all rows, so there are fewer hot keys than its inverse.
HOT_SHARE = 1 / 1000
#: Keys with fewer rows than this are never worth a join of their own.
LEAST_HOT = 10_000


def join_facts(rows: DataFrame, facts: DataFrame, on: list[str], n_rows: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``facts`` (one row per key), without a task that holds a hot key.

    Column ``n_rows`` of ``facts`` says how many rows have the key, or more;
    it is left out of the result.  The facts of hot keys, a thousand or two at
    most, go to all tasks; the other keys are shuffled.  Both tables are read
    several times, so they should be stored.  ``how`` is inner or left.
    """
    total, most = facts.agg(F.sum(n_rows), F.max(n_rows)).first()
    limit = max(int((total or 0) * HOT_SHARE), LEAST_HOT)
    if (most or 0) <= limit:
        return rows.join(facts.drop(n_rows), on, how)
    hot = F.col(n_rows) > limit
    often = facts.where(hot).drop(n_rows)
    others = rows.join(F.broadcast(often.select(*on)), on, "left_anti")
    joined = rows.join(F.broadcast(often), on)
    return joined.unionByName(others.join(facts.where(~hot).drop(n_rows), on, how))
