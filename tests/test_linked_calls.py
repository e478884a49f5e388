"""Groups of calls that name each other, also long chains and large stars."""

import random

import pytest
from pyspark.sql import functions as F

import kerf.operators.joins as joins
from kerf.operators.calls import linked_calls
from kerf.session import shared_dir


def groups(pairs):
    calls = [[c if c not in ("", "0") else None for c in (None if x is None else x.strip(" ") for x in pair)] for pair in pairs]
    smallest = {c: c for pair in calls for c in pair if c is not None}
    changed = True
    while changed:
        changed = False
        for a, b in calls:
            if a is not None and b is not None and smallest[a] != smallest[b]:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
                changed = True
    sizes = list(smallest.values())
    return {(c, g, sizes.count(g)) for c, g in smallest.items()}


@pytest.mark.parametrize("hot", [10_000, 3])
def test_small_graphs_match_plain_python(spark, monkeypatch, hot):
    monkeypatch.setattr(joins, "LEAST_HOT", hot)
    monkeypatch.setattr(joins, "HOT_SHARE", 0.01)
    shared_dir(spark)
    rng = random.Random(1)
    names = ["", "0", " ", None, "é", "Z", "10", "9", *(f"{i}" for i in range(60))]
    pairs = [(rng.choice(names), rng.choice([*names, "0", "0", "7", "7"])) for _ in range(90)] + [(" 5 ", "5"), ("\t5", "6"), ("a", "b"), ("b", "a")]
    got = linked_calls(spark.createDataFrame([*pairs, *pairs[:9]], "callId string, oCallId string")).collect()
    assert len(got) == len({r.callId for r in got}) and {tuple(r) for r in got} == groups(pairs)


def test_chain_and_star(spark):
    shared_dir(spark)
    chain = spark.range(1000).select(F.format_string("c%05d", "id").alias("callId"), F.format_string("c%05d", F.col("id") + 1).alias("oCallId"))
    star = spark.range(100_000).select(F.format_string("s%06d", "id").alias("callId"), F.lit("shub").alias("oCallId"))
    got = linked_calls(chain.union(star)).groupBy("groupId", "n_calls").count().collect()
    assert {tuple(r) for r in got} == {("c00000", 1001, 1001), ("s000000", 100_001, 100_001)}
