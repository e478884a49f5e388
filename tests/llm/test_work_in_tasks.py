"""Links inside tasks and the groups that they make up, and what training brings to the driver."""

import tracemalloc

import numpy as np

from kerf.llm.language import ngram_buckets, train_language_model
from kerf.llm.near_duplicates import _links
from kerf.operators import components


def test_copies_take_few_comparisons():
    calls = []

    def linked(shared, size, sizes):
        calls.append(len(sizes))
        return 10 * shared >= 8 * (size + sizes - shared)

    sets = [np.arange(40) + k % 3 for k in range(300)] + [np.arange(1000, 1040)]
    found = list(_links(np.arange(301)[::-1], sets, linked))
    assert sorted(found) == [(k, 1) for k in range(2, 301)]
    assert len(calls) < 10


def test_stars_need_no_round(spark, monkeypatch):
    monkeypatch.setattr(components, "join_facts", None)
    edges = spark.createDataFrame([(5, 1), (1, 7), (5, 1), (9, 8), (3, 3), (None, 2)], "a long, b long")
    assert sorted(map(tuple, components.connected_components(edges).collect())) == [(5, 1), (7, 1), (9, 8)]


def test_paths_end_at_their_smallest_node(spark):
    order = [4, 9, 2, 7, 11, 0, 6, 12, 3, 10, 1, 8, 5]
    edges = spark.createDataFrame([*zip(order[:-1], order[1:], strict=True), (20, 21), (22, 21)], "a long, b long")
    found = components.connected_components(edges).collect()
    assert sorted(map(tuple, found)) == [*((k, 0) for k in range(1, 13)), (21, 20), (22, 20)]


def test_training_sample_stays_in_arrays(spark):
    letters = np.random.default_rng(1).integers(97, 123, (200, 500, 5))  # made-up words, so that texts hold many n-grams
    texts = [" ".join("".join(map(chr, w)) for w in words) for words in letters]
    n = sum(len(np.unique(next(ngram_buckets(t)))) for t in texts)
    docs = spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in enumerate(texts)], "doc_id long, text string, lang string").cache()
    docs.count()
    tracemalloc.start()
    try:
        assert train_language_model(docs).languages == ["a", "b"]
        assert tracemalloc.get_traced_memory()[1] < 40 * n  # Python numbers take twice that
    finally:
        tracemalloc.stop()
