"""Delete lines that the corpus has already had, alone or in runs.

Runs of repeated lines are found by winnowing.  Of every few lines in a row
the one with the smallest hash is an anchor, so equal runs have equal anchors.
Each anchor is matched with the first place that has it, and the match is
extended line by line both ways, as far as the next anchor may be; anchors
follow each other so closely that their matches cover the whole run.

Shorter repeats, down to a single line, may hold no anchor.  So the lines that
no run has taken are looked up one by one; the first place of every line is
among them.  Tasks combine equal lines before they send anything, so a line
that is everywhere costs no more than others.  Everything runs as SQL
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerf.llm.quality import SPACE, let
from kerf.operators.joins import join_facts

#: Every run of so many lines has an anchor.
WINDOW = 4


def _alike(a: Column, b: Column) -> Column:
    """How many hashes two short arrays have in common from their start."""
    n = F.lit(0)
    for k in reversed(range(WINDOW - 1)):
        n = F.when(F.get(a, F.lit(k)) == F.get(b, F.lit(k)), n + 1).otherwise(0)
    return n


def repeated_runs(lines: DataFrame) -> DataFrame:
    """Lines in runs that an earlier place has too, found by their anchors.

    ``lines`` has doc_id and ``hashes``, the hashes of a document's lines in
    order.  Returns doc_id and ``repeated``, the positions (from 0) of such
    lines.  Every repeated run of WINDOW lines or more whose first copy the
    anchors lead to is covered; no first place of a line is ever returned.
    """
    def smallest(i: Column) -> Column:
        window = F.slice("hashes", i + 1, F.lit(WINDOW))
        return (i + F.array_position(window, F.array_min(window)) - 1).cast("int")

    at = F.array_distinct(F.transform(F.sequence(F.lit(0), F.size("hashes") - WINDOW), smallest))
    anchors = (lines.where(F.size("hashes") >= WINDOW).select("doc_id", "hashes", F.explode(at).alias("at"))
               .select(F.get("hashes", "at").alias("hash"), F.struct(
                   "doc_id", "at", F.reverse(F.slice("hashes", F.greatest(F.col("at") - WINDOW + 2, F.lit(1)), F.least("at", F.lit(WINDOW - 1)))).alias("before"),
                   F.slice("hashes", F.col("at") + 2, F.lit(WINDOW - 1)).alias("after")).alias("place")))
    first = anchors.groupBy("hash").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").checkpoint()
    later = join_facts(anchors, first, ["hash"], "n").where("struct(place.doc_id, place.at) > struct(first.doc_id, first.at)")
    run = F.sequence(F.col("place.at") - _alike(F.col("place.before"), F.col("first.before")), F.col("place.at") + _alike(F.col("place.after"), F.col("first.after")))
    return later.select("place.doc_id", F.explode(run).alias("at")).groupBy("doc_id").agg(F.collect_set("at").alias("repeated"))


def delete_repeated_lines(docs: DataFrame) -> DataFrame:
    """Delete every line that an earlier place has already.

    Lines are compared without white space at their ends; lines without a
    word are skipped and stay.  Of equal lines the one at the smallest
    (doc_id, line) stays.  Returns per document: doc_id, n_lines (with a
    word), n_removed, text (the lines left, joined as before).  doc_id must
    be a unique long; a null text stays null with no lines; an empty text
    stays empty; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    raw = F.split("text", "\n", -1)
    lines = F.transform(raw, lambda s, i: F.struct(i.alias("place"), F.btrim(s, F.lit(SPACE)).alias("line")))
    hashed = F.transform(F.filter(lines, lambda s: s["line"] != ""), lambda s: F.struct(s["place"].alias("place"), F.xxhash64(s["line"]).alias("hash")))
    stored = docs.select("doc_id", hashed.alias("s")).select("doc_id", F.col("s.place").alias("places"), F.col("s.hash").alias("hashes")).where(F.size("hashes") > 0).checkpoint()
    every = F.sequence(F.lit(0), F.size("hashes") - 1)
    alone = stored.join(repeated_runs(stored), "doc_id", "left").withColumn("at", F.array_except(every, F.coalesce("repeated", F.array().cast("array<int>"))))
    single = F.transform("at", lambda i: F.struct(F.get("places", i).alias("place"), F.get("hashes", i).alias("hash")))
    first = (alone.select("doc_id", F.explode(single).alias("s")).groupBy("s.hash")
             .agg(F.min(F.struct("doc_id", "s.place")).alias("first")).select("first.*"))
    new = first.groupBy("doc_id").agg(F.collect_list("place").alias("new"))

    worded = F.filter(F.transform(raw, lambda s, i: F.when(F.btrim(s, F.lit(SPACE)) != "", i)), lambda i: i.isNotNull())
    none = F.array().cast("array<int>")
    judged = (docs.join(new, "doc_id", "left").withColumn("places", F.coalesce(worded, none))
              .withColumn("gone", F.array_except("places", F.coalesce("new", none))))
    left = F.array_except(F.sequence(F.lit(0), F.size(raw) - 1), "gone")
    text = F.array_join(let(raw, lambda lines: F.transform(left, lambda i: F.get(lines, i))), "\n")
    return judged.select("doc_id", F.size("places").cast("long").alias("n_lines"), F.size("gone").cast("long").alias("n_removed"),
                         F.when(F.size("gone") == 0, F.col("text")).otherwise(text).alias("text"))
