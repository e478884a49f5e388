"""Text operators against brute-force versions, on made-up texts with odd rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

import kerf.llm.repeated_text as repeated_text
from kerf.llm.language import identify_language, train_language_model
from kerf.llm.near_duplicates import SHARED, SKETCH, link_near_duplicates
from kerf.llm.pseudo_likelihood import REACH, WindowNetwork, build_vocabulary, count_words, network_side, score_documents, train_network
from kerf.llm.quality import apply_quality_rules
from kerf.llm.repeated_lines import delete_repeated_lines, repeated_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(sets, linked):
    smallest = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if smallest[b] < smallest[a] and linked(sets[a], sets[b]):
                    smallest[a], changed = smallest[b], True
    return smallest


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("rows", [1024, 5])
def test_near_duplicates_match_all_pairs(documents, monkeypatch, rows):
    monkeypatch.setattr("kerf.llm.near_duplicates.LIST_ROWS", rows)
    monkeypatch.setattr("kerf.llm.near_duplicates.FAMILY_SHINGLES", rows * 1000)
    rng = random.Random(1)
    texts = [None, "", " \n", "one two", "One\ttwo", "one two three four five"]
    for _ in range(6):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([12, 60, 200]))]
        texts += [edited(rng, base, rng.randrange(5)) for _ in range(8)]
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    expected = components(sets, lambda a, b: bool(a) and 100 * len(a & b) >= 85 * len(a | b))
    got = link_near_duplicates(documents(texts), percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}


def test_sketches_of_a_text_and_its_extended_copy_meet():
    missed = sum(math.comb(SKETCH, k) * 0.8 ** k * 0.2 ** (SKETCH - k) for k in range(SHARED))
    assert missed < 1e-7


@pytest.mark.parametrize("crowded", [4096, 2])
def test_repeated_text_matches_all_strings(documents, monkeypatch, crowded):
    monkeypatch.setattr(repeated_text, "CROWDED", crowded)
    rng = random.Random(2)
    bases = ["".join(rng.choice("abcdé ") for _ in range(600)) for _ in range(4)]
    texts = [None, "", "ab" * 300, "q" * 199, "q" * 200]
    for _ in range(40):
        cuts = [sorted(rng.sample(range(600), 2)) for _ in range(3)]
        texts.append("".join(rng.choice(bases)[a:b] + str(rng.random()) for a, b in cuts))
    data = [(t or "").encode() for t in texts]
    counts = Counter(t[i:i + 200] for t in data for i in range(len(t) - 199))
    expected = {}
    for k, t in enumerate(data):
        gone = [False] * len(t)
        for i in range(len(t) - 199):
            if counts[t[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        expected[k] = (len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone, strict=True) if not g))
    got = repeated_text.cut_repeated_text(documents(texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected


def test_repeated_text_moves_texts_once(spark, documents):
    rng = random.Random(6)
    base = "".join(rng.choice("abcdefg ") for _ in range(900))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more rows than one task can hold
    try:
        cut = repeated_text.cut_repeated_text(documents([f"{i} {base[50 * i:50 * i + 400]} {rng.random()}" for i in range(10)]))
        assert all(r.n_removed for r in cut.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = cut._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert re.search(r"ReusedExchange \[doc_id#\d+L?, text#\d+\]", plan)


def test_later_runs_of_lines_go(documents):
    texts = ["a\nb\n\nc", " a \n\nb\nd", "b\nc", "x\nx\nx\nx", None, "", "a"]
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in delete_repeated_lines(documents(texts)).collect()}
    assert got == {0: (3, 0, "a\nb\n\nc"), 1: (3, 2, "\nd"), 2: (2, 2, ""), 3: (4, 3, "x"), 4: (0, 0, None), 5: (0, 0, ""), 6: (1, 1, "")}


def test_repeated_lines_go_between_any_neighbours(documents):
    rng = random.Random(5)
    texts = ["alone", "alone", "p\nshared\nq", "r\n shared\ns", *("\n".join(rng.choice(["", " ", *map(str, range(60))]) for _ in range(9)) for _ in range(20))]
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        left = [s for s in text.split("\n") if not s.strip() or s.strip() not in seen and not seen.add(s.strip())]
        expected[k] = (text.count("\n") + 1 - len(left), "\n".join(left))
    assert {r.doc_id: (r.n_removed, r.text) for r in delete_repeated_lines(documents(texts)).collect()} == expected


def test_runs_of_repeated_lines_are_found_by_their_anchors(spark):
    rng = random.Random(11)
    run = rng.sample(range(10**6), 30)
    docs = [[1, 2, *run, 3], [4, *run, 5, 6], [*run[7:19], 7], [8, 9, *run[:3]], [10] * 9, []]
    lines = spark.createDataFrame(list(enumerate(docs)), "doc_id long, hashes array<long>")
    found = {r.doc_id: sorted(r.repeated) for r in repeated_runs(lines).collect()}
    assert found.pop(4) == list(range(1, 9))
    assert found == {1: list(range(1, 31)), 2: list(range(12))}


def test_repeated_lines_match_a_plain_scan(documents):
    rng = random.Random(12)
    blocks = [[f"line {rng.randrange(60)}" for _ in range(rng.randrange(1, 12))] for _ in range(12)]
    texts = ["\n".join(line for b in rng.choices(blocks, k=rng.randrange(4)) for line in [*b, f"own {rng.randrange(300)}", ""]) for _ in range(80)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        left = []
        for line in text.split("\n"):
            if not line or line not in seen:
                left.append(line)
            seen.add(line)
        expected[i] = "\n".join(left)
    assert {r.doc_id: r.text for r in delete_repeated_lines(documents(texts)).collect()} == expected


def test_quality_counts_and_verdict(documents):
    prose = "the small river runs past old houses and then it turns north to meet the sea"
    texts = [prose, None, "too short", " ".join(["one two three four five six"] * 5), " ".join(f"{w}##" for w in prose.split()), f"{prose}\n{prose}\n \nend"]
    rows = {r.doc_id: r for r in apply_quality_rules(documents(texts)).collect()}
    for i, text in enumerate(t or "" for t in texts):
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [s for s in text.split("\n") if WORD.search(s)]
        assert tuple(rows[i])[1:6] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
    assert [rows[i].kept for i in range(6)] == [True, False, False, False, False, False]
    assert rows[4].failed_rule == "symbols" and rows[5].base_failed


def test_language_of_held_out_texts(spark):
    words = {"aa": "kala mina toro pesu", "bb": "striv glomp dwarst knelf"}
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=20)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame([*rows, (80, None, "aa"), (81, "12 !", "bb"), (82, "", None)], "doc_id long, text string, lang string")
    model = train_language_model(docs.where("doc_id < 60"))
    got = {r.doc_id: r for r in identify_language(docs, model).collect()}
    assert all(got[i].lang_pred == lang and 0.5 < got[i].score <= 1 for i, _, lang in rows[60:])
    assert [(got[i].lang_pred, got[i].score) for i in (80, 81, 82)] == [("und", 0.0)] * 3
    assert {r.lang_pred for r in identify_language(docs, train_language_model(docs.limit(0))).collect()} == {"und"}


def test_usual_wording_scores_higher(documents):
    rng = random.Random(4)
    usual = [" ".join(["the cat sat on the mat and slept"] * 8) for _ in range(60)]
    shuffled = " ".join(rng.sample(usual[0].split(), 64))
    got = {r.doc_id: r for r in score_documents(documents([*usual, shuffled, None, " "])).collect()}
    assert got[0].per_word > got[60].per_word
    assert got[0].log_likelihood == pytest.approx(got[0].per_word * 64)
    assert (got[61].n_words, got[61].log_likelihood, got[61].per_word) == (0, 0.0, None) == tuple(got[62])[1:]


def test_scores_match_a_plain_computation(documents):
    """Every word has its probability given its neighbours, and rare ones also their share of their place."""
    usual, rng = [f"u{i}" for i in range(500)], random.Random(2)
    texts = [" ".join(usual)] * 3 + ["u1 u2 zebra u3 qzxwv u4", "zebra"] + [" ".join(f"r{rng.randrange(900)}" for _ in range(40)) for _ in range(30)]
    docs = documents(texts)
    words = build_vocabulary(count_words(docs))
    network = train_network(docs.select("text"), words)
    counts = Counter(w for t in texts for w in t.split())
    number = {w: int(words.stream([w.encode()])[0][2]) for w in counts}
    places = Counter()
    for w, n in counts.items():
        places[number[w]] += n
    assert sum(n > words.frequent for n in places) > 10
    output, by_group, bias, output_bias = (x.astype(float) for x in network.layers)

    def log_share(x, k):
        return x[k] - math.log(sum(math.exp(v) for v in x))

    expected = []
    for text in texts:
        line = [0, 0, *(number[w] for w in text.split()), 0, 0]
        total = 0.0
        for i, w in enumerate(text.split(), 2):
            hidden = bias + sum(table[line[i + k]] for table, k in zip(np.split(network.table, 4, axis=1), (-2, -1, 1, 2)))
            scores = [max(h, 0.1 * h) for h in hidden] @ output + output_bias
            group, place = divmod(line[i], words.side)
            total += log_share(scores[:words.side], group) + log_share(scores[words.side:] + by_group[group], place) + math.log(counts[w] / places[line[i]])
        expected.append(total)
    got = {r.doc_id: r.log_likelihood for r in score_documents(docs).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(expected, rel=1e-3)


def test_training_predicts_every_position(documents):
    docs = documents(["a b c d " * 16] * 60)
    words = build_vocabulary(count_words(docs))
    stream, places, *_ = words.stream([b"a b c d " * 16])
    gain = (train_network(docs, words).log_probabilities(stream) - WindowNetwork(words.side).log_probabilities(stream))[places - REACH]
    by_position = [gain[k::4].mean() for k in range(4)]
    assert min(by_position) > max(by_position) / 2


def test_numbered_words_grow_with_the_corpus():
    assert network_side(10**6) < network_side(10**8) < network_side(10**10)


def test_empty_tables(documents):
    none = documents(["x"]).limit(0)
    for job in (link_near_duplicates, repeated_text.cut_repeated_text, delete_repeated_lines, apply_quality_rules, score_documents):
        assert job(none).count() == 0, job.__name__


def test_crowded_anchors_take_one_python_step(spark):
    docs = spark.createDataFrame([(1, "x" * 300)], "doc_id long, text string")
    wanted = spark.createDataFrame([(1, 0, 210, 5, 7, 9)], "doc_id long, start long, length int, at int, anchor long, content long")
    reach = repeated_text._reach_by_strings(docs, wanted, 200)
    plan = reach._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 2  # one for the strings, one where they are counted
    assert reach.collect() == [(7, 9, 5, 205)]
