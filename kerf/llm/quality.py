"""Quality rules for documents, evaluated as a short-circuit cascade.

Every rule rejects documents on its own, so their order changes the cost but
not the verdict.  Each rule's cost and the share it rejects are measured on a
sample of the documents; the rules then run in descending order of rejection
per cost, and a document that one rule rejects is not looked at by the next.
Everything runs as SQL functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A named condition over text, words, lines and the base counts; true rejects the document."""

    name: str
    rejects: Column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, also where lambdas inside the body refer to it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.translate(text, SPACE, " " * len(SPACE)), " ", -1), "")


def lines_of(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACE)) != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of five words that the text holds twice or more, the first one included."""
    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(places, start, lambda a, at: F.struct((at + WINDOW).alias("end"), (a["n"] + at + WINDOW - F.greatest(at, a["end"])).alias("n")),
                           lambda a: a["n"])

    def places(windows: Column) -> Column:
        """Where windows with an equal one stand, ascending: equal ones are neighbours once sorted."""
        ranked = F.array_sort(F.transform(windows, lambda v, i: F.struct(v.alias("v"), i.alias("i"))))
        again = let(ranked, lambda s: F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["v"] == x["v"], F.lit(False)) | F.coalesce(F.get(s, k + 1)["v"] == x["v"], F.lit(False))))
        return F.array_sort(F.transform(again, lambda x: x["i"]))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(F.slice(h, 1, F.greatest(F.size(h) - WINDOW + 1, F.lit(0))),
                                                lambda v, i: F.xxhash64(v, *(F.get(h, i + k) for k in range(1, WINDOW)))))
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(places(w))))


def base_counts(docs: DataFrame) -> DataFrame:
    """Add to (doc_id, text): words, lines, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    split = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns({"words": words_of(F.col("text")), "lines": lines_of(F.col("text"))})
    solid = F.translate("text", SPACE, "")
    return split.select(
        "doc_id", "text", "words", "lines", F.size("words").cast("long").alias("n_words"), F.length(solid).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), repeated_words(F.col("words")).alias("n_repeat_words"))


def default_rules() -> list[Rule]:
    """Rules that running prose passes: each looks for one kind of text that is no prose."""
    n, n_lines = F.col("n_words"), F.size("lines")

    def share(items: str, test: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(items, test))

    return [
        Rule("word_length", (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n)),
        Rule("symbols", F.col("n_symbols") > 0.3 * n),
        Rule("duplicate_lines", F.col("n_dup_lines") > 0.5 * n_lines),
        Rule("few_letters", share("words", lambda w: w.rlike(r"\p{L}")) < 0.7 * n),
        Rule("capitals", share("words", lambda w: (F.length(w) > 1) & (F.upper(w) == w) & (F.lower(w) != w)) > 0.5 * n),
        Rule("bullets", share("lines", lambda s: F.btrim(s).rlike(r"^[-*•‣▪]")) > 0.9 * n_lines),
        Rule("cut_lines", share("lines", lambda s: F.btrim(s).rlike(r"(\.\.\.|…)$")) > 0.3 * n_lines),
    ]


def order_rules(counted: DataFrame, rules: list[Rule]) -> list[Rule]:
    """Sort rules by the share of rows that they reject per second, measured on the rows given."""
    rows = counted.persist()
    rows.count()

    def measure(rejects: Column) -> tuple[int, float]:
        start = time.perf_counter()
        n = rows.agg(F.count_if(rejects)).first()[0]
        return n, time.perf_counter() - start

    measure(F.lit(False))  # compiles what all the measurements share
    idle = measure(F.lit(False))[1]
    worth = {}
    for rule in rules:
        n, seconds = measure(rule.rejects)
        worth[rule.name] = n / max(seconds - idle, 1e-3)
    rows.unpersist()
    return sorted(rules, key=lambda r: -worth[r.name])


def apply_quality_rules(docs: DataFrame, rules: list[Rule] | None = None, *, sample_rows: int = 2000) -> DataFrame:
    """Judge whole texts of (doc_id, text).

    Returns per row: doc_id, n_words, word_chars (code points in words),
    n_symbols (characters of ``#*$%&|<>``), n_dup_lines (lines with a word
    that equal an earlier line), n_repeat_words (words in five-word windows
    found twice or more), base_failed (under 10 words, or over a fifth of
    them repeated), kept, and failed_rule (a rule that rejected it; null if
    kept or base_failed).  ``sample_rows`` bounds the rows on which rules are
    measured, chosen by a hash of doc_id.  Null texts count as empty and
    fail; repeated rows are judged alike; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    rules = default_rules() if rules is None else rules
    total = docs.count()
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < (1 << 30) * min(1.0, sample_rows / max(total, 1))
    ordered = order_rules(base_counts(docs.where(chosen)), rules)
    failed = F.coalesce(*[F.when(r.rejects, F.lit(r.name)) for r in ordered]) if ordered else F.lit(None).cast("string")
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = base_counts(docs).withColumn("base_failed", base_failed).withColumn("failed_rule", F.when(~F.col("base_failed"), failed))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.col("failed_rule").isNull()).alias("kept"), "failed_rule")
