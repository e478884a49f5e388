"""Token and vector operators against the tokenizers library, exact round trips and brute force."""

import hashlib
import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from kerf.llm import vectors
from kerf.llm.packing import best_fit, pack_documents, reduce_by_dominance
from kerf.llm.pair_merges import encode_and_decode, token_digests
from kerf.llm.token_files import TokenFile, read_token_files, write_token_files
from kerf.llm.vectors import link_near_vectors

PARTS = ["a", "The", " ", "  ", "\n", "\t", ".", "'s", "12", "é", "é", "Σ", "🙂", "　", "\x85", "\x1c", "<|endoftext|>", "İ", "<", "̸", "ing"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return [None, "", " ", *("".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(300)), "word " * 3000]


def ids_of(path, texts):
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    return library, [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_files_hold_the_librarys_ids(documents, texts, byte_file, tmp_path):
    _, expected = ids_of(byte_file, texts)
    files = write_token_files(documents(texts).repartition(5), byte_file, f"file://{tmp_path}/tokens")
    start = 0
    for row, ids in zip(read_token_files(files).orderBy("doc_id").collect(), expected, strict=True):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4").tobytes()))
        start += len(ids) + 1
    with TokenFile(files.orderBy("first_id").first().path) as file:
        assert file.ids(2).tolist() == [*expected[2], 0]
        with pytest.raises(KeyError):
            file.ids(10**6)


def test_damaged_frames_are_noticed(documents, byte_file, tmp_path):
    path = write_token_files(documents(["some words"]), byte_file, str(tmp_path)).first().path
    data = bytearray(open(path, "rb").read())
    data[12] ^= 1
    with open(path, "wb") as f:
        f.write(data)
    with TokenFile(path) as file, pytest.raises(Exception):
        file.ids(0)


def test_pair_merges_match_the_library(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, expected = ids_of(path, texts)
    decoded = [library.decode(i, skip_special_tokens=False) for i in expected]
    rows = encode_and_decode(documents(texts), path).orderBy("doc_id").collect()
    assert [(r.ids, r.decoded) for r in rows] == list(zip(expected, decoded, strict=True))
    digest = token_digests(documents(texts), path).orderBy("doc_id").collect()[5]
    assert digest.ids_sha256 == hashlib.sha256(np.array(expected[5], "<u4").tobytes()).hexdigest()
    assert digest.decoded_sha256 == hashlib.sha256(decoded[5].encode()).hexdigest()


def fewest(items, capacity, bins=()):
    """The smallest number of bins, by trying everything."""
    if not items:
        return len(bins)
    first, rest = items[0], items[1:]
    tries = [fewest(rest, capacity, (*bins, first))]
    for i in {b: i for i, b in enumerate(bins) if b + first <= capacity}.values():
        tries.append(fewest(rest, capacity, (*bins[:i], bins[i] + first, *bins[i + 1:])))
    return min(tries)


def test_dominance_fixes_only_what_a_best_packing_has():
    rng = random.Random(6)
    for _ in range(200):
        capacity = rng.choice([10, 20, 50])
        items = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 7))), reverse=True)
        fixed, left = reduce_by_dominance(Counter(items), capacity)
        used = Counter(k for pattern, n in fixed + best_fit(left, capacity) for k in pattern * n)
        assert used == Counter(items)
        rest = [k for k, n in left.items() for _ in range(n)]
        assert sum(n for _, n in fixed) + fewest(rest, capacity) == fewest(items, capacity)


def test_dominance_fixes_three_pieces_together():
    assert reduce_by_dominance({5: 1, 3: 1, 2: 1}, 10) == ([((5, 3, 2), 1)], {})


def test_packing_keeps_every_token_once(documents, texts, byte_file):
    _, expected = ids_of(byte_file, texts)
    rows = pack_documents(documents(texts), byte_file).orderBy("doc_id", "piece").collect()
    for key, own in itertools.groupby(rows, lambda r: r.doc_id):
        ids, at = np.array([*expected[key], 2], "<u4"), 0
        for piece, r in enumerate(own):
            assert (r.piece, r.start) == (piece, at) and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        end = 0
        for r in own:
            assert r.offset == end
            end += r.length
        assert end <= 1024
    assert pack_documents(documents(["x"]).limit(0), byte_file).count() == 0


@pytest.mark.parametrize("rows", [4096, 40])
def test_vectors_match_all_pairs(spark, monkeypatch, rows):
    monkeypatch.setattr("kerf.llm.vectors.BLOCK_ROWS", rows)
    rng = np.random.default_rng(7)
    base = rng.normal(size=(20, 8))
    x = np.repeat(base, 10, axis=0) + rng.normal(size=(200, 8)) * np.repeat(rng.choice([0, 0.1, 0.3], 20), 10)[:, None]
    odd = [None, [], [0.0] * 8, [None, *[1.0] * 7], [float("nan")] * 8, [float("inf"), *[1.0] * 7], (3 * x[0]).tolist()]
    table = [*x.tolist(), *odd]
    unit = np.array([np.array(v) / np.linalg.norm(v) if i < 200 or i == 206 else np.full(8, np.nan) for i, v in enumerate(table)])
    links = unit @ unit.T >= 0.95
    component = np.arange(len(table))
    for _ in range(len(table)):
        component = np.minimum(component, np.where(links, component, len(table)).min(axis=1))
    got = link_near_vectors(spark.createDataFrame(list(enumerate(table)), "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    assert [r.component_id for r in got] == component.tolist()
    assert [r.n_links for r in got] == np.maximum(links.sum(axis=1) - 1, 0).tolist()
    assert link_near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_are_moved_once_however_many_blocks_meet(spark, monkeypatch):
    moved, deal = [], vectors.map_groups

    def watched(rows, *args, **kwargs):
        moved.append(rows.selectExpr(" + ".join(f"sum(length({c}))" for c, kind in rows.dtypes if kind == "binary")).first()[0])
        return deal(rows, *args, **kwargs)

    monkeypatch.setattr(vectors, "map_groups", watched)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 40)
    x = np.random.default_rng(8).normal(size=(600, 16))
    assert link_near_vectors(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")).where("kept").count() == 600
    assert sum(moved) < 1.5 * x.nbytes
