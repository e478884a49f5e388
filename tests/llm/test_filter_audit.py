"""The filter audit against applying the filters one after another in every order."""

import random
import re
from itertools import permutations

import numpy as np

from kerf.llm.filter_audit import audit_filters, shapley_shares

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(rows):
    seen, out = set(), {}
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        words = WORD.findall(text)
        out[doc_id] = {name for name, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}.items() if failed}
        seen.add(text)
    return out


def expected_rows(rows, labels):
    failed, out, shares = failures(rows), {}, {}
    good, toxic = ({d for d, *marks in labels if marks[k] == 1} for k in (0, 1))
    for part in {lang or "" for _, _, lang in rows}:
        own = {d for d, _, lang in rows if (lang or "") == part}
        for order in permutations("ABCDE"):
            left = set(own)
            for step, name in enumerate(order, 1):
                hit = {d for d in own if name in failed[d]}
                gone = hit & left
                left -= gone
                shares[part, name] = shares.get((part, name), 0) + len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), len(hit - gone), sum(failed[d] == {name} for d in own), len(gone & good), len(gone & toxic)]
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_matches_applying_the_filters(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "A", "#", "# B " * 150, *(" ".join(rng.choices(words[:rng.choice([30, 300])], k=rng.choice([5, 150, 199, 200, 260]))) + rng.choice(["", " &", " ABCDEFGHIJKLMNOP" * 4])
                                                for _ in range(60))]
    texts += rng.choices(texts, k=60)
    rows = [(i, t, rng.choice(["aa", "bb", None])) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)]
    docs = spark.createDataFrame([(*r, 1, True, "x") for r in rows], "doc_id long, text string, lang string, n int, good boolean, part string")
    got = audit_filters(docs, spark.createDataFrame([*labels, labels[0]], "doc_id long, quality int, toxic int")).collect()
    assert len(got) == 3 * 120 * 5
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == expected_rows(rows, labels)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs, labels).count() == 0


def test_shares_are_exact_for_other_numbers_of_filters():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3):
        removed = [0, *rng.integers(0, 50, 2**n - 1).tolist()]
        orders = list(permutations(range(n)))
        shares = [0] * n
        for order in orders:
            before = 0
            for i in order:
                shares[i] += removed[before | 1 << i] - removed[before]
                before |= 1 << i
        assert [s * len(orders) for s in shapley_shares(removed)] == shares
