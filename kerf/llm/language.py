"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts become hashed character n-grams of one to three characters, weighted
by TF-IDF.  Document frequencies come from every labelled text.  The weights
are fitted by follow-the-regularised-leader with elastic-net penalties on a
bounded sample of labelled texts per language, and a temperature fitted on a
part of the sample that the weights never saw makes the scores calibrated
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerf.llm.batches import pieces

UNDETERMINED = "und"
ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
SCALE = 1000.0  # term frequencies are per thousand n-grams
WINDOW = 1 << 20  # characters that are turned into n-grams at once

_OTHER = np.arange(128, dtype=np.uint32)
_OTHER[[i for i in range(128) if not chr(i).isalpha()]] = 0x20
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hashed n-grams of a text, window by window: one row per position, one column per order.

    Letters count in lower case; ASCII characters that are no letters count
    as a space.
    """
    for start in range(0, len(text), WINDOW):
        part = text[start:start + WINDOW + len(ORDERS) - 1].lower()
        codes = np.frombuffer(f"{part}  ".encode("utf-32-le", "replace"), dtype=np.uint32)
        codes = np.where(codes < 128, _OTHER[np.minimum(codes, 127)], codes)
        n = min(len(codes) - len(ORDERS) + 1, WINDOW)
        out = np.empty((n, len(ORDERS)), dtype=np.int64)
        value = np.zeros(n, dtype=np.uint32)
        for k in range(len(ORDERS)):
            value = (value ^ codes[k:k + n]) * _FACTORS[k]
            value ^= value >> np.uint32(15)
            out[:, k] = value % np.uint32(BUCKETS)
        yield out


@dataclass
class LanguageModel:
    """Weights by n-gram bucket and language, with the IDF weights multiplied in."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, text: str) -> np.ndarray:
        """The probability of each language for one whole text."""
        total, n = np.zeros(len(self.languages)), 0
        for buckets in ngram_buckets(text):
            n += len(buckets)
            counts = np.bincount(buckets.ravel(), minlength=BUCKETS)
            seen = np.flatnonzero(counts)
            total += counts[seen] @ self.weights[seen]
        return softmax((total * (SCALE / max(n, 1)) + self.bias) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, present = np.zeros(BUCKETS, dtype=np.int64), np.zeros(BUCKETS, dtype=bool)
    for batch in batches:
        for text in batch.column("text"):
            present[:] = False
            for buckets in ngram_buckets(text.as_py()):
                present[buckets.ravel()] = True
            total += present
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["bucket", "n"])


def _term_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen, values = [], []
        for text in batch.column("text"):
            counts, n = np.zeros(BUCKETS), 0
            for buckets in ngram_buckets(text.as_py()):
                counts += np.bincount(buckets.ravel(), minlength=BUCKETS)
                n += len(buckets)
            seen.append(np.flatnonzero(counts).astype(np.int32))
            values.append((counts[seen[-1]] * (SCALE / max(n, 1))).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), pa.array(seen, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))],
            ["lang", "buckets", "tf"])


def _arrays(lists: pa.ChunkedArray) -> Iterator[np.ndarray]:
    return (x.values.to_numpy() for x in lists)


def fit_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_labels: int, *, epochs: int = 4,
               alpha: float = 0.02, beta: float = 1.0, l1: float = 0.5, l2: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Follow the regularised leader over sparse rows (buckets, values); the last bucket is the bias."""
    z, n = np.zeros((BUCKETS + 1, n_labels)), np.zeros((BUCKETS + 1, n_labels))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.Generator(np.random.PCG64(7))
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = np.append(rows[i][0], BUCKETS), np.append(rows[i][1], 1.0)
            w = weights(at)
            slope = softmax(x @ w)
            slope[labels[i]] -= 1
            g = x[:, None] * slope
            grown = n[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    w = weights(slice(None))
    return w[:-1], w[-1]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back labels are most likely."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 20, 121)
    loss = [-np.log(np.maximum(softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def train_language_model(labelled: DataFrame, *, per_language: int = 1000) -> LanguageModel:
    """Fit a model on rows (doc_id, text, lang); rows with a null text or lang are left out.

    ``per_language`` bounds the sample that the weights are fitted on: about
    so many texts of each language, chosen by a hash of doc_id.  Document
    frequencies cover all rows.  Without any labelled row the model knows no
    language.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    found = (labelled.select("text").mapInArrow(_document_frequencies, "bucket int, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    idf = np.full(BUCKETS, np.log(1 + sum(counts.values())) + 1)
    idf[found["bucket"].to_numpy()] = np.log((1 + sum(counts.values())) / (1 + found["n"].to_numpy())) + 1

    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / counts[k]))]), F.col("lang"))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30)
    sample = labelled.where(chosen).select("lang", "text").mapInArrow(
        _term_frequencies, "lang string, buckets array<int>, tf array<float>").toArrow()
    sample = sample.take(np.argsort(sample["lang"].to_pylist(), kind="stable"))
    labels = np.searchsorted(languages, sample["lang"].to_pylist())
    # arrays throughout: as Python numbers the sample would take ten times the memory
    rows = [(b, v * idf[b].astype(np.float32).astype(np.float64)) for b, v in zip(_arrays(sample["buckets"]), _arrays(sample["tf"]), strict=True)]
    held = np.arange(len(rows)) % 5 == 4
    w, bias = fit_leader([r for r, h in zip(rows, held, strict=True) if not h], labels[~held], len(languages))
    logits = np.array([v @ w[b] + bias for (b, v), h in zip(rows, held, strict=True) if h]).reshape(-1, len(languages))
    return LanguageModel(languages, (w * idf[:, None]).astype(np.float32), bias, fit_temperature(logits, labels[held]))


def identify_language(docs: DataFrame, model: LanguageModel, held_out: Column | None = None) -> DataFrame:
    """Per row of (doc_id, text): doc_id, held_out, lang_pred, score (the probability of lang_pred).

    ``held_out`` is an expression over doc_id that marks rows kept from
    training (false by default).  A text that is null or has no letter, and
    any text if the model knows no language, is ``und`` with score 0.
    Nothing but the text decides; repeated rows give repeated results, and
    of equally likely languages the alphabetically first wins.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                names, scores = [], []
                for text, letters in zip(piece.column("text"), piece.column("letters"), strict=True):
                    if letters.as_py() and model.languages:
                        p = model.scores(text.as_py())
                        names.append(model.languages[int(p.argmax())])
                        scores.append(float(p.max()))
                    else:
                        names.append(UNDETERMINED)
                        scores.append(0.0)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), piece.column("held_out"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    ["doc_id", "held_out", "lang_pred", "score"])

    rows = docs.select("doc_id", (F.lit(False) if held_out is None else held_out).alias("held_out"), "text",
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    key = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {key}, held_out boolean, lang_pred string, score double")
