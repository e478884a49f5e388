"""Batch document jobs over ``doc_texts`` (document bodies as JSON text).

The offline document collection is a folder of JSON lines, one stored
document per line with its ``_id``.  Each write adds a folder of its own, and
of a document written several times the latest one counts.
"""

from __future__ import annotations

import datetime as _dt
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerf.operators import documents as D
from kerf.session import new_location
from kerf.sinks.files import write_json_lines
from kerf.sources.tables import read_or_empty, read_table
from kerf.streaming.sinks import batch_folder, latest_by_key, read_batches

# Ingest clock of the stamping jobs when none is given (UTC).
DEFAULT_CLOCK = _dt.datetime(2026, 4, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)


def _clock(clock) -> Column:
    """The stamp as a timestamp literal; naive datetimes are taken as UTC,
    so the instant does not depend on the session time zone."""
    c = clock or DEFAULT_CLOCK
    if isinstance(c, _dt.datetime):
        return F.lit(c if c.tzinfo else c.replace(tzinfo=_dt.timezone.utc))
    return F.to_timestamp(F.lit(c))


def parsed_bodies(spark: SparkSession, tables: str) -> DataFrame:
    return D.parse_documents(read_table(spark, tables, "doc_texts"), "body")


def _write_lines(lines: DataFrame, collection: str) -> int:
    """Add lines to a collection as one write; return how many it holds of them."""
    folder = batch_folder(collection, time.time_ns())
    write_json_lines(lines, folder, mode="errorifexists")
    return read_or_empty(lines.sparkSession, folder, "value string", "text").count()


def _read_lines(spark: SparkSession, collection: str, stamped: bool) -> DataFrame:
    """The latest document per ``_id`` of a collection."""
    lines = read_batches(spark, collection, "value string", "text").withColumnRenamed("value", "doc")
    return latest_by_key(D.read_stored_lines(lines, stamped=stamped), ["_id"]).select("_id", "log_time", "doc")


@dataclass
class BatchWrite:
    """Outcome of one batch write to a document collection."""
    collection: str
    written: int
    stored: int
    bad: DataFrame


def write_collection(bodies: DataFrame, collection: str) -> BatchWrite:
    """Append good documents (``doc_no`` as ``_id``) to a JSON-lines collection.

    The parsed batch is checkpointed first, so the documents written and the
    bad bodies reported come from one parse of the input.  A line holds the
    body as its member ``doc``, so a body's own ``_id`` stays.  ``stored``
    counts what this write left in the collection.
    """
    from kerf.session import shared_dir

    spark = bodies.sparkSession
    shared_dir(spark)
    parsed = D.parse_documents(bodies, "body").checkpoint(eager=True)
    good = parsed.where(F.col("doc").isNotNull())
    body = F.concat(F.lit('{"doc":'), D.doc_json(F.col("doc")), F.lit("}"))
    stored = _write_lines(good.select(D.stored_line(F.col("doc_no"), body).alias("doc")), collection)
    written = good.count()
    bad = parsed.where(F.col("doc").isNull()).select("doc_no", "body", "reason")
    return BatchWrite(collection, written, stored, bad)


def documents_batch_write(spark: SparkSession, tables: str, collection: str | None = None) -> DataFrame:
    """Parse bodies, append them to a collection in one batch, read it back.

    Prints how many bodies were bad, by reason.  Raises when the stored count
    differs from the written count.
    """
    target = collection or new_location(spark, "collection")
    result = write_collection(read_table(spark, tables, "doc_texts"), target)
    if result.written != result.stored:
        raise RuntimeError(f"stored {result.stored} documents, wrote {result.written}")
    for reason, n in result.bad.groupBy("reason").count().collect():
        print(f"bad bodies: {n} ({reason})")
    body = F.to_json(F.try_variant_get(F.try_parse_json("doc"), "$.doc", "variant"))
    return _read_lines(spark, target, stamped=False).select(F.col("_id").alias("doc_no"), body.alias("doc"))


def stamp_documents(spark: SparkSession, tables: str, clock=None) -> DataFrame:
    """Good bodies with ``log_time`` set to ``clock`` (any old value replaced)."""
    p = parsed_bodies(spark, tables).where(F.col("doc").isNotNull())
    return p.select("doc_no", F.inline(F.array(D.stamp(F.col("doc"), _clock(clock)))))


def documents_to_json_lines(spark: SparkSession, tables: str, folder: str | None = None,
                            clock=None) -> DataFrame:
    """Stamped documents written as JSON lines (``_id``, ``log_time`` as an
    extended-JSON date, members), then read back and counted.  ``doc_no``
    takes the place of a document's own ``_id``."""
    target = folder or new_location(spark, "doc-lines")
    written = Observation("stamped")
    stamped = stamp_documents(spark, tables, clock)
    members = F.to_json(D.without_member(F.try_parse_json("doc"), "_id"))
    lines = stamped.select(D.stored_line(F.col("doc_no"), members, F.col("log_time")).alias("doc"))
    n_new = _write_lines(lines.observe(written, F.count(F.lit(1)).alias("rows")), target)
    if n_new != written.get["rows"]:
        raise RuntimeError(f"folder grew by {n_new} lines, wrote {written.get['rows']}")
    return _read_lines(spark, target, stamped=True)
