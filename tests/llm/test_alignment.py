"""Aligned tokens against the two libraries' own tokens, compared byte by byte."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from kerf.llm.alignment import Aligner, align_tokens, byte_tokens
from kerf.llm.perfect_hash import PerfectHash


@pytest.fixture(scope="module")
def piece_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def groups_of(text, first, second, tokens):
    """The groups of one text as lists of ids and links, token by token."""
    pieces = [bytes([int(t[3:5], 16)]) if second.is_byte(i) else t.replace("▁", " ").encode()
              for i in range(second.get_piece_size()) for t in [second.id_to_piece(i)]]
    whole = (" " + text).encode()
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    if not text or b"".join(tokens[i] for i in a) != whole or b"".join(pieces[i] for i in b) != whole:
        return [], [], 0, 0
    groups, links, i, j, at, to = [([], [])], [], 0, 0, 0, 0
    while i < len(a):
        end, other = at + len(tokens[a[i]]), to + len(pieces[b[j]])
        links.append((a[i], b[j]))
        if not groups[-1][0] or end_of_a:
            groups[-1][0].append(a[i])
        if not groups[-1][1] or end_of_b:
            groups[-1][1].append(b[j])
        end_of_a, end_of_b = end <= other, other <= end
        if end_of_a:
            i, at = i + 1, end
        if end_of_b:
            j, to = j + 1, other
        if end == other and i < len(a):
            groups.append(([], []))
    return groups, links, len(a), len(b)


def odd_texts():
    rng = random.Random(4)
    words = ["the", "Wörter", "naïve", "don't", "x.y", "<s>", "<|endoftext|>", "<0x0A>", "12345", "文字列です", "🙂🙂", "();\r", "a\tb", "é", "supercalifragilistic"]
    made = [rng.choice(["", " ", "\n"]).join(rng.choice([" ", "  ", "\n", "\r\n", "  ", "　", ""]) + rng.choice(words) for _ in range(rng.randrange(60))) for _ in range(60)]
    return [None, "", " ", "\n", "▁", "a▁b", "x\x00y", "   ", "the", "the", *made, "ab" * 3000, "word " * 2000]


@pytest.mark.parametrize("pairs", [1 << 23, 300])
def test_alignment_matches_the_libraries(documents, byte_file, piece_file, monkeypatch, pairs):
    monkeypatch.setattr("kerf.llm.alignment.SLICE_PAIRS", pairs)
    texts = odd_texts()
    first, second = Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    first.encode_special_tokens = True
    tokens = byte_tokens(byte_file)
    aligned = [groups_of(t or "", first, second, tokens) for t in texts]
    counts = Counter(pair for _, links, _, _ in aligned for pair in set(links))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    expected = {}
    for i, (groups, links, n_a, n_b) in enumerate(aligned):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        expected[i] = (n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), text)
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(documents(texts), byte_file, piece_file).collect()}
    assert got == expected


def test_repeated_rows_and_empty_tables(spark, documents, byte_file, piece_file, monkeypatch):
    monkeypatch.setattr("kerf.llm.alignment.SLICE_PAIRS", 2)
    rows = documents(["one two three", "four"])
    got = align_tokens(rows.union(rows), byte_file, piece_file).orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == [0, 0, 1, 1] and got[0] == got[1] and got[0].count_sum == 2 * got[0].n_links
    assert align_tokens(rows.limit(0), byte_file, piece_file).count() == 0


def test_perfect_hash_numbers_keys_densely():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 60, 50_000).astype(np.uint64))
    number = PerfectHash(keys)
    assert sorted(number(keys).tolist()) == list(range(len(keys))) and len(number) == len(keys)
    assert len(PerfectHash(keys[:0])) == 0 and PerfectHash(keys[:0])(keys[:3]).tolist() == [-1] * 3


def test_counting_pairs_needs_no_text_of_groups(byte_file, piece_file):
    plain, named = (Aligner(byte_file, piece_file, named) for named in (False, True))
    texts = [b"some words, twice: some words", "ﬁ".encode()]
    assert np.array_equal(plain(texts)[0], named(texts)[0]) and np.array_equal(plain.pairs, named.pairs)
    assert not plain.groups and len(named.groups) == len(named) == len(plain)
