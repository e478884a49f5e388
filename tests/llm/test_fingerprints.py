"""Fingerprints: which strings become anchors, how edits show, and who is compared with whom."""

import hashlib
import random

import numpy as np
import pytest

import kerf.llm.fingerprints as fingerprints
from kerf.llm.hashing import mix


def texts_of(rng, n):
    words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(900)}" for _ in range(400)]
    return [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 300))) for _ in range(n)]


def test_anchors_have_their_smallest_inner_string_at_an_edge():
    data = random.Random(2).randbytes(3000)
    at, _ = fingerprints.find_anchors(np.frombuffer(data, np.uint8))
    inner = mix(np.frombuffer(b"".join(data[i:i + 8] for i in range(len(data) - 7)), "<u8")).tolist()
    assert at.tolist() == [i for i in range(len(data) - 15) if min(inner[i:i + 9]) in (inner[i], inner[i + 8])]
    assert np.diff(at).max() <= 9


@pytest.mark.parametrize("step", [1 << 20, 100])
def test_fingerprints_hold_the_smallest_anchors_of_whole_texts(monkeypatch, step):
    expected = fingerprints.fingerprints([b"", b"x", b"For " * 200, *map(str.encode, texts_of(random.Random(3), 5))])
    monkeypatch.setattr(fingerprints, "STEP", step)
    got = fingerprints.fingerprints([b"", b"x", b"For " * 200, *map(str.encode, texts_of(random.Random(3), 5))])
    assert [a.tobytes() for a in got] == [a.tobytes() for a in expected]
    assert len(got[0]) == 0 < len(got[1]) and max(map(len, got)) <= fingerprints.KEPT


def test_every_row_is_compared_with_its_successor(spark, documents):
    texts = [None, "", "a", "äöü", "🙂", *texts_of(random.Random(5), 200), "same text here", "same text here", "long " * 50_000]
    got = fingerprints.compare_with_edits(documents(texts)).orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == list(range(len(texts)))
    plain = [t or "" for t in texts]
    for row, own, after in zip(got, plain, plain[1:] + plain[:1], strict=True):
        half = len(own) // 2
        edited = own[:len(own) - half] + after[:half]
        assert (row.n_chars, row.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert (row.fingerprint == row.edited_fingerprint) or own != edited
    long = [r for r in got[5:205] if r.n_chars > 200]
    assert 0.4 < sum(r.near_edited for r in long) / len(long) < 0.6 and min(r.near_edited for r in long) > max(r.near_next for r in long)
    assert got[205].near_next == 1 and got[205].fingerprint == got[206].fingerprint


def test_repeated_words_keep_their_weight():
    text = b"The start. " + b"For " * 4000 + " ".join(texts_of(random.Random(6), 20)).encode()[:14000]
    own, half, other = fingerprints.fingerprints([text, text[:15000] + b"Other words " * 1250, b"Nothing like that"])
    assert 0.2 < fingerprints.likeness(own, half) < 0.8 and fingerprints.likeness(own, other) == 0


def test_few_rows(spark, documents):
    assert fingerprints.compare_with_edits(documents([])).count() == 0
    alone = fingerprints.compare_with_edits(documents(["only one"])).collect()
    assert alone[0].near_next == 1
    twice = documents(["x y z", "other"])
    assert fingerprints.compare_with_edits(twice.union(twice)).count() == 4
    by_itself = fingerprints.fingerprint_documents(documents(["only one"])).collect()
    assert by_itself[0].fingerprint == alone[0].fingerprint
