"""Score documents by masked pseudo-likelihood.

A small network predicts each word from the two words on either side of it;
a document's score is the sum of the log-probabilities of all its words.  The
network adds up one table row per neighbour, and predicts a word in two
steps: its group, then its place in the group.

The vocabulary comes from the counts of all words.  The most frequent words,
more of them the larger the corpus, have places of their own.  The others
share some of the places, dealt by their hashes, so their neighbours tell
of them too; a word's probability among those at its place is its share of
their occurrences.  The counts of these words can be too many for one machine,
so they are joined to the documents rather than sent to all tasks.

Training passes over the
whole corpus: each task starts from the same weights and learns from its own
documents, predicting the other half of all positions in each round, and the
weights are averaged by the words they have seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerf.llm.batches import pieces
from kerf.llm.words import word_hashes

HIDDEN = 32
LEAST_SIDE = 24
NEIGHBOURS = (-2, -1, 1, 2)
REACH = 2
EDGE = 0  # stands beyond both ends of a document
SHARED_PLACES = 32  # one place in so many is shared by words without one of their own
ROUNDS = 2  # each learns from one stretch of BATCH words in so many, together they learn from all
BATCH = 4096
FEW = 8
COUNTED = 1 << 20
_UPPER = np.uint64(33)


def network_side(n_words: int) -> int:
    """How many groups, and places in each, suit a corpus of so many words.

    Numbers then grow with the cube root of the corpus, and the work per word with its sixth root.
    """
    return max(LEAST_SIDE, int(np.ceil(4 * n_words ** (1 / 6))))


@dataclass
class Vocabulary:
    """Numbers for words: frequent ones have their own, others share one by their hash."""

    hashes: np.ndarray  # ascending
    numbers: np.ndarray
    side: int
    shared: np.ndarray  # by shared place, how often words without a number of their own occur

    @property
    def frequent(self) -> int:
        return self.side ** 2 - 1 - len(self.shared)

    def stream(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All words of some texts with two edges around each text: numbers, places of words, text and hash of each word."""
        hashes, at, _ = word_hashes(texts)
        numbers = self.frequent + 1 + (hashes >> _UPPER).astype(np.int64) % len(self.shared)
        if len(self.hashes):
            found = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            numbers = np.where(self.hashes[found] == hashes, self.numbers[found], numbers)
        text = np.repeat(np.arange(len(texts)), np.diff(at))
        places = np.arange(len(numbers)) + 2 * (text + 1)
        stream = np.full(len(numbers) + 2 * (len(texts) + 1), EDGE)
        stream[places] = numbers
        return stream, places, text, hashes


def _odds(x: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
    """The exponentials of scores, in their place, and each row's sums over groups and over places; scores beyond 80 count as 80."""
    np.clip(x, -80, 80, out=x)
    np.exp(x, out=x)
    return x, (x.reshape(-1, side) @ np.ones(side, x.dtype)).reshape(-1, 2)


class WindowNetwork:
    """All weights in one vector: per word a row for each neighbour it can be, the output layer for groups and places, biases of places by group, and two biases.

    It reads stretches of a stream without gaps: each word's row is then fetched
    and changed once for all the words that it stands beside.
    """

    def __init__(self, side: int, weights: np.ndarray | None = None):
        width = len(NEIGHBOURS) * HIDDEN
        shapes = [(side * side, width), (HIDDEN, 2 * side), (side, side), (HIDDEN,), (2 * side,)]
        cuts = np.cumsum([0, *(int(np.prod(s)) for s in shapes)])
        if weights is None:  # in whole rows of HIDDEN
            weights = np.random.Generator(np.random.PCG64(3)).normal(0, 0.1, -(-cuts[-1] // HIDDEN) * HIDDEN)
        self.side, self.weights = side, weights.astype(np.float32)
        self.table, *self.layers = [self.weights[a:b].reshape(s) for a, b, s in zip(cuts[:-1], cuts[1:], shapes, strict=True)]
        # squared slopes so far, by weight, and in the table by word and neighbour
        self._seen_table, self._seen_layers = np.full((side * side, len(NEIGHBOURS)), 1e-3, np.float32), [np.full_like(x, 1e-3) for x in self.layers]

    def _forward(self, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hidden layer of all but the REACH outer words at both ends, and the scores of all groups and then of all places in the word's own group."""
        output, by_group, bias, output_bias = self.layers
        rows, n = self.table.take(near, axis=0), len(near) - 2 * REACH
        hidden = np.tile(bias, (n, 1))
        for k, step in enumerate(NEIGHBOURS):
            hidden += rows[REACH + step:REACH + step + n, k * HIDDEN:(k + 1) * HIDDEN]
        np.maximum(hidden, np.float32(0.1) * hidden, out=hidden)
        scores = hidden @ output
        scores += output_bias
        scores[:, self.side:] += by_group.take(near[REACH:REACH + n] // self.side, axis=0)
        return hidden, scores

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """The log-probability of each number but the REACH outer ones at both ends, given its neighbours."""
        out = np.empty(len(stream) - 2 * REACH)
        for start in range(0, len(out), BATCH):
            near = stream[start:start + BATCH + 2 * REACH]
            _, scores = self._forward(near)
            row, words = np.arange(len(scores)), near[REACH:-REACH]
            odds, total = _odds(scores, self.side)
            out[start:start + BATCH] = np.log(odds[row, words // self.side] / total[:, 0] * (odds[row, self.side + words % self.side] / total[:, 1]))
        return out

    def learn(self, near: np.ndarray, rate: float = 0.1) -> int:
        """One step of gradient descent for all words but the REACH outer ones at both ends; returns how many they are.

        Rates go by weight, and in the table by word and neighbour (AdaGrad).
        """
        words = near[REACH:-REACH]
        real = words != EDGE
        n = int(real.sum())
        if not n:
            return 0
        hidden, off = self._forward(near)
        row, share = np.arange(len(words)), real / np.float32(n)  # edges teach nothing
        off, total = _odds(off, self.side)  # becomes the slopes of the scores
        off.reshape(len(words), 2, -1)[:] *= (share[:, None] / total)[:, :, None]
        off[row, words // self.side] -= share
        off[row, self.side + words % self.side] -= share
        back = off @ self.layers[0].T
        back *= np.where(hidden > 0, np.float32(1), np.float32(0.1))
        by_group = np.zeros_like(self.layers[1])
        rows, sums = _sum_rows(words // self.side, np.ascontiguousarray(off[:, self.side:]))
        by_group[rows] = sums
        for part, seen, slope in zip(self.layers, self._seen_layers, [(off.T @ hidden).T, by_group, back.sum(axis=0), off.sum(axis=0)], strict=True):
            seen += slope * slope
            part -= rate * slope / np.sqrt(seen)
        slopes = np.zeros((len(near), self.table.shape[1]), np.float32)
        for k, step in enumerate(NEIGHBOURS):
            slopes[REACH + step:REACH + step + len(words), k * HIDDEN:(k + 1) * HIDDEN] = back
        rows, sums = _sum_rows(near, slopes)  # other rows have no slope
        sums = sums.reshape(len(rows), len(NEIGHBOURS), HIDDEN)
        seen = self._seen_table[rows] + np.einsum("ijk,ijk->ij", sums, sums) / np.float32(HIDDEN)
        self._seen_table[rows] = seen
        sums *= (np.float32(rate) / np.sqrt(seen))[:, :, None]
        self.table[rows] -= sums.reshape(len(rows), -1)
        return n


def _sum_rows(at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of ``at`` and the sums of their rows.

    Most values occur a few times only: their first rows are added for all values at once.
    """
    if at.max() < 1 << 16:
        at = at.astype(np.uint16)  # sorted by radix, several times faster
    order = np.argsort(at, kind="stable")
    ranked = at[order]
    first = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    counts = np.diff(first, append=len(at))
    sums = rows.take(order[first], axis=0)
    for k in range(1, FEW):
        more = np.flatnonzero(counts > k)
        sums[more] += rows.take(order[first[more] + k], axis=0)
    many = np.flatnonzero(counts > FEW)
    if len(many):
        rest = order[np.arange(len(at)) - np.repeat(first, counts) >= FEW]
        sums[many] += np.add.reduceat(rows.take(rest, axis=0), np.cumsum(counts[many] - FEW) - (counts[many] - FEW), axis=0)
    return ranked[first], sums


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: (word, a 64-bit hash; n)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64)), pa.array(counts)], ["word", "n"])

        for batch in batches:
            for piece in pieces(batch):
                hashes = np.sort(word_hashes(piece.column("text").cast(pa.binary()).to_pylist())[0])
                first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
                seen, at = np.unique(np.concatenate((seen, hashes[first])), return_inverse=True)
                counts = np.bincount(at, np.concatenate((counts, np.diff(first, append=len(hashes)))), len(seen)).astype(np.int64)
                if len(seen) > COUNTED:
                    yield out()
                    seen, counts = seen[:0], counts[:0]
        yield out()

    return docs.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Number the most frequent of the counted words; of equally frequent ones those with the smaller hash."""
    side = network_side(counts.agg(F.sum("n")).first()[0] or 0)
    words = Vocabulary(np.zeros(0, np.uint64), np.zeros(0, np.int64), side, np.zeros(side * side // SHARED_PLACES, np.int64))
    place = F.shiftrightunsigned("word", int(_UPPER)) % len(words.shared)
    for row in counts.groupBy(place.alias("place")).agg(F.sum("n").alias("n")).collect():
        words.shared[row["place"]] = row["n"]
    top = counts.orderBy(F.desc("n"), "word").limit(words.frequent).toPandas()
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    np.subtract.at(words.shared, (hashes >> _UPPER).astype(np.int64) % len(words.shared), top["n"].to_numpy(np.int64))
    order = np.argsort(hashes)
    words.hashes, words.numbers = hashes[order], order + 1
    return words


def train_network(docs: DataFrame, words: Vocabulary) -> WindowNetwork:
    """Train on every word of every text, in passes that take turns at the positions."""
    network = WindowNetwork(words.side)
    columns = [f"w{k}" for k in range(HIDDEN)]
    for round_ in range(ROUNDS):
        start = network.weights

        def run(batches: Iterator[pa.RecordBatch], start: np.ndarray = start, round_: int = round_) -> Iterator[pa.RecordBatch]:
            own, n = WindowNetwork(words.side, start.copy()), 0
            for batch in batches:
                for piece in pieces(batch):
                    stream = words.stream(piece.column("text").cast(pa.binary()).to_pylist())[0]
                    for k in range(round_ * BATCH, len(stream) - 2 * REACH, ROUNDS * BATCH):
                        n += own.learn(stream[k:k + BATCH + 2 * REACH])
            if n:
                table = own.weights.reshape(-1, HIDDEN)
                rows = len(table)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(rows, dtype=np.int32)), pa.array(np.full(rows, n)), *(pa.array(c) for c in table.T.copy())],
                                                 ["row", "n", *columns])

        learned = docs.mapInArrow(run, "row int, n long, " + ", ".join(f"{c} float" for c in columns))
        mean = learned.groupBy("row").agg(*[(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in columns]).orderBy("row").toPandas()
        if len(mean):
            network = WindowNetwork(words.side, mean[columns].to_numpy().ravel())
    return network


def score_documents(docs: DataFrame) -> DataFrame:
    """Learn from all texts of (doc_id, text) and score each of them.

    Returns per row: doc_id, n_words, log_likelihood (the sum over all words
    of the log-probability given their neighbours), per_word (their mean; the
    higher, the more usual the text).  Words are runs of characters other than
    ASCII white space, in lower case.  A null text or one without words has
    0 words, log_likelihood 0 and a null per_word.  Repeated rows count each
    time and score alike; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counts = count_words(texts.select("text")).checkpoint()
    words = build_vocabulary(counts)
    weights = train_network(texts.select("text"), words).weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(words.side, weights)
        log_shared = np.log(np.maximum(words.shared, 1))
        for batch in batches:
            for piece in pieces(batch):
                stream, places, text, hashes = words.stream(piece.column("text").cast(pa.binary()).to_pylist())
                each, place = network.log_probabilities(stream)[places - REACH], stream[places] - words.frequent - 1
                rare = place >= 0
                each[rare] -= log_shared[place[rare]]
                ends = np.cumsum([0, *np.bincount(text[rare], minlength=piece.num_rows)])
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(np.bincount(text, minlength=piece.num_rows)), pa.array(np.bincount(text, each, piece.num_rows)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[rare].view(np.int64)))],
                    ["doc_id", "n_words", "known", "rare"])

    key = docs.schema["doc_id"].dataType.simpleString()
    scored = (texts.mapInArrow(run, f"doc_id {key}, n_words long, known double, rare array<long>")
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    # a word that occurs once adds log 1, so it need not be found
    joined = (scored.select("row", F.explode("rare").alias("word")).join(counts.where("n > 1").select("word", "n"), "word")
              .groupBy("row").agg(F.sum(F.log("n")).alias("counted")))
    total = F.col("known") + F.coalesce("counted", F.lit(0.0))
    return (scored.drop("rare").join(joined, "row", "left")
            .select("doc_id", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("per_word")))
