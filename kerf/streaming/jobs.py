"""Stream jobs over broker records.

Each job takes a streaming DataFrame with the broker record columns (Kafka,
or record files; see :mod:`kerf.streaming.topics`) plus output and
checkpoint folders, runs until the available input is consumed
(``availableNow``) unless told otherwise, and returns what a reader of the
output sees.

Keyed outputs (documents, flattened items, quarantine, the message ledger)
are written per micro-batch with ``foreachBatch`` into a folder named by the
batch id (one partitioned write per batch), replacing any earlier attempt of
that batch; readers resolve a
record seen in several batches (a redelivery) to its latest copy.  Every
write of a batch finishes before the batch commits, so a stopped or killed
query loses nothing and, restarted from its checkpoint, duplicates nothing.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerf.functions.envelope import ARRAY_KEY
from kerf.functions.text import numeric_text_above, utf8_text
from kerf.operators import messages as M
from kerf.operators.documents import without_member
from kerf.operators.machines import telemetry_times
from kerf.sources.tables import read_or_empty
from kerf.streaming.sinks import (JsonLinesRowWriter, ProgressCounter, await_with_reports, batch_folder,
                                  latest_by_key, observe_rows, read_batches, read_row_files, start_append,
                                  to_row_writer, write_batch)

def decoded(records: DataFrame, with_key: bool = True) -> DataFrame:
    """Record identity, timestamp, and key/value decoded as UTF-8 text."""
    cols = [F.col("topic"), F.col("partition"), F.col("offset"), F.col("timestamp")]
    if with_key:
        cols.append(utf8_text(F.col("key")).alias("key"))
    cols.append(utf8_text(F.col("value")).alias("value"))
    return records.select(*cols)


# ------------------------------------------------------------ append & show


def append_messages_to_files(records: DataFrame, folder: str, checkpoint: str, runs: int = 1,
                             report_every_s: float = 60.0, report: Callable[[str], None] = print,
                             counter: ProgressCounter | None = None) -> DataFrame:
    """Append decoded records to Parquet files (exactly once), then read back.

    A running count of appended rows is reported every ``report_every_s``
    seconds from committed batches.  ``runs`` > 1 restarts the query from
    the same checkpoint, which must and does add no rows.
    """
    spark = records.sparkSession
    counter = counter or ProgressCounter("appended")
    spark.streams.addListener(counter)
    try:
        for _ in range(runs):
            q = start_append(observe_rows(decoded(records), counter.name), folder, checkpoint)
            await_with_reports(q, report_every_s, lambda: report(f"appended rows: {counter.totals.get('rows', 0)}"))
    finally:
        spark.streams.removeListener(counter)
    return read_or_empty(spark, folder, "topic string, partition int, offset bigint, timestamp timestamp, key string, value string")


def collect_telemetry_times(records: DataFrame, folder: str, checkpoint: str, topic: str = M.TELEMETRY_TOPIC) -> DataFrame:
    """Append what each telemetry record of a machine says (see ``telemetry_times``) to files, exactly once.

    Returns all that the files hold, copies removed.  Reports along a
    machine's time read this small table, so a record that comes days late
    takes its own place in them.
    """
    told = telemetry_times(records, topic)
    start_append(told, folder, checkpoint).awaitTermination()
    return read_or_empty(records.sparkSession, folder, told.schema).distinct()


def show_batches(records: DataFrame, checkpoint: str, columns: Sequence[str] = ("topic", "partition", "offset", "value"),
                 keep: str | None = None, rows: int = 20, available_now: bool = True,
                 interval: str | None = None) -> DataFrame | None:
    """Print every micro-batch of decoded records on the console.

    With ``keep`` set, each printed batch is also kept in that folder, and
    the union of all batches is returned.
    """
    spark = records.sparkSession
    view = decoded(records).select(*columns)

    def each(batch: DataFrame, batch_id: int) -> None:
        n = batch.count()
        print(f"-------- batch {batch_id}: {n} rows, {min(n, rows)} shown" + (f", all kept in {keep}" if keep else ""))
        batch.show(rows, truncate=False)
        if keep:
            write_batch(batch, keep, batch_id)

    w = view.writeStream.outputMode("append").foreachBatch(each).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else (w.trigger(processingTime=interval) if interval else w)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    if keep:
        return read_batches(spark, keep, view.schema).select(*columns)
    return None


# --------------------------------------------------------------- documents


def _up_to_first_bad(rows: DataFrame, bad: DataFrame) -> DataFrame:
    """The rows of each topic partition up to the smallest offset that it has in ``bad``."""
    key = ["topic", "partition"]
    ends = bad.groupBy(*key).agg(F.min("offset").alias("_end"))  # one row per partition of the topic
    return rows.join(F.broadcast(ends), key, "left").where("_end is null or offset <= _end").drop("_end")


@dataclass
class DocumentStore:
    """Folders of the message-to-document stream.

    Each micro-batch writes one row per distinct record into
    ``<folder>/batch_id=<n>/kind=<doc|bad>``: good records carry the stored
    document, bad ones the raw value and a reason, and every row its number
    of copies in the batch (the ledger the counts come from).

    ``deliver`` is called with each batch's documents (_id, log_time, doc)
    before the batch commits, to store them elsewhere too, for example with
    :func:`kerf.sinks.documents.write_documents` in any format.  A retried
    batch is delivered again, so the target should replace by ``_id``.

    With ``on_error="fail"`` the first bad record of a topic partition ends
    that partition's load: it is kept with its reason, and nothing after it is
    stored, in later runs either.  ``"quarantine"`` keeps bad records aside and
    goes on.
    """
    folder: str
    checkpoint: str
    deliver: Callable[[DataFrame], None] | None = None
    on_error: str = "quarantine"
    totals: dict[int, tuple[int, int, int]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.on_error not in ("fail", "quarantine"):
            raise ValueError(f"on_error is 'fail' or 'quarantine', not {self.on_error!r}")

    def _stored(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.folder, "kind string, _id string, topic string, partition int, offset bigint, doc string, "
                            "log_time timestamp, value binary, reason string, copies bigint")

    def _records(self, spark: SparkSession) -> DataFrame:
        stored = self._stored(spark)
        return stored if self.on_error == "quarantine" else _up_to_first_bad(stored, stored.where(F.col("kind") == "bad"))

    def documents(self, spark: SparkSession) -> DataFrame:
        """Stored documents, one per ``_id`` (latest write wins)."""
        df = self._records(spark).where(F.col("kind") == "doc")
        return latest_by_key(df, ["_id"]).select("_id", "topic", "partition", "offset", "doc", "log_time")

    def bad(self, spark: SparkSession) -> DataFrame:
        df = self._records(spark).where(F.col("kind") == "bad")
        return latest_by_key(df, M.RECORD_KEY).select("topic", "partition", "offset", "value", "reason")

    def counts(self, spark: SparkSession) -> DataFrame:
        """Final totals from the durable per-batch rows: rows read (copies
        included), distinct records, and distinct good and bad records."""
        per = self._records(spark).groupBy(*M.RECORD_KEY).agg(
            F.sum("copies").alias("copies"), F.max(F.col("kind") == "doc").alias("good"))
        return per.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_records"),
            F.count(F.when(F.col("good"), 1)).alias("n_good"),
            F.count(F.when(~F.col("good"), 1)).alias("n_bad"))

    def running(self) -> tuple[int, int, int]:
        """Rows, good and bad copies of the batches committed in this run."""
        t = list(self.totals.values())
        return tuple(sum(x[i] for x in t) for i in range(3)) if t else (0, 0, 0)


def documents_writer(store: DocumentStore, topic: str = M.TELEMETRY_TOPIC,
                     clock: _dt.datetime | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: parse, stamp and store one micro-batch.

    Every batch gets one ingest time (the driver's clock when the batch is
    written, or ``clock``).  Copies inside the batch collapse to one row per
    record; documents, bad records and copy counts go out in a single
    partitioned write, and the batch totals are observed on that write, so
    the batch is read and parsed once.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        stamp = clock or _dt.datetime.now(_dt.timezone.utc)
        if stamp.tzinfo is None:
            stamp = stamp.replace(tzinfo=_dt.timezone.utc)
        parsed = M.parse_telemetry(batch.where(F.col("topic") == topic))
        good = F.col("doc").isNotNull()
        rows = parsed.select(
            *M.RECORD_KEY,
            F.when(good, F.to_json(without_member(F.col("doc"), "log_time"))).alias("doc"),
            F.when(~good, F.col("value")).alias("value"),
            F.col("reason"))
        # Copies are identical rows: grouping on every column counts them
        # with a hash aggregate.
        per = rows.groupBy(*M.RECORD_KEY, "doc", "value", "reason").agg(F.count(F.lit(1)).alias("copies"))
        if store.on_error == "fail":
            earlier = store._stored(batch.sparkSession).where((F.col("batch_id") < batch_id) & (F.col("kind") == "bad"))
            per = _up_to_first_bad(per, per.where(F.col("doc").isNull()).select(*M.RECORD_KEY).union(earlier.select(*M.RECORD_KEY)))
        out = per.select(
            F.when(F.col("doc").isNotNull(), "doc").otherwise("bad").alias("kind"),
            F.concat_ws("-", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("_id"),
            *M.RECORD_KEY, "doc",
            F.when(F.col("doc").isNotNull(), F.lit(stamp)).alias("log_time"),
            "value", "reason", "copies")
        obs = Observation(f"documents-{batch_id}")
        out = out.observe(obs, F.sum("copies").alias("rows"),
                          F.sum(F.when(F.col("kind") == "doc", F.col("copies"))).alias("good"))
        out.write.mode("overwrite").partitionBy("kind").parquet(batch_folder(store.folder, batch_id))
        m = obs.get
        n, g = int(m.get("rows") or 0), int(m.get("good") or 0)
        if store.deliver is not None:
            written = store._records(batch.sparkSession).where((F.col("batch_id") == batch_id) & (F.col("kind") == "doc"))
            store.deliver(written.select("_id", "log_time", "doc"))
        store.totals[batch_id] = (n, g, n - g)

    return each


def start_documents_stream(records: DataFrame, store: DocumentStore, topic: str = M.TELEMETRY_TOPIC,
                           available_now: bool = True, interval: str | None = None,
                           clock: _dt.datetime | None = None):
    """Start the message-to-document stream into ``store``."""
    w = (records.writeStream.foreachBatch(documents_writer(store, topic, clock))
         .option("checkpointLocation", store.checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval or "0 seconds")
    return w.start()


def topic_to_documents(records: DataFrame, store: DocumentStore, report_every_s: float = 60.0,
                       report: Callable[[str], None] = print) -> DataFrame:
    """Stream telemetry records into documents until the input is consumed.

    Reports the running message count of this run every ``report_every_s``
    seconds.  The last report counts what the store holds, earlier runs
    included and copies left out, and is checked against the documents.
    """
    spark = records.sparkSession
    q = start_documents_stream(records, store)

    def say():
        rows, good, bad = store.running()
        report(f"{_dt.datetime.now():%Y-%m-%d %H:%M:%S} messages={rows} good={good} bad={bad}")

    await_with_reports(q, report_every_s, say)
    docs = store.documents(spark)
    n_docs = docs.count()
    total = store.counts(spark).first()
    if n_docs != total["n_good"]:
        raise RuntimeError(f"stored {n_docs} documents but counted {total['n_good']} good records")
    report(f"{_dt.datetime.now():%Y-%m-%d %H:%M:%S} stored documents={n_docs} bad={total['n_bad']}")
    return docs


def strict_topic_load(records: DataFrame, store: DocumentStore, report: Callable[[str], None] = print) -> DataFrame:
    """Store each partition's documents up to its first bad record, and name that record.

    ``store`` has ``on_error="fail"``.  A broker sends the records of a partition
    in order of offset; if files bring later ones first, these are stored but
    left out wherever the store is read.  Returns per partition n_stored, and failed_offset and reason of the
    record that ended its load (null if none did).
    """
    if store.on_error != "fail":
        raise ValueError('a strict load needs a store with on_error="fail"')
    documents = topic_to_documents(records, store, report=report).groupBy("partition").agg(F.count("*").alias("n_stored"))
    failed = store.bad(records.sparkSession).groupBy("partition").agg(F.min_by(F.struct("offset", "reason"), "offset").alias("failed"))
    return documents.join(failed, "partition", "full").select(
        "partition", F.coalesce("n_stored", F.lit(0)).alias("n_stored"), F.col("failed.offset").alias("failed_offset"), F.col("failed.reason").alias("reason"))


def resume_documents_stream(records: DataFrame, store: DocumentStore, stop_after_batches: int = 2,
                            timeout_s: float = 600.0, report: Callable[[str], None] = print) -> DataFrame:
    """Run the document stream, stop it after some committed batches, then
    restart it from the same checkpoint until the input is consumed."""
    spark = records.sparkSession
    q = start_documents_stream(records, store, available_now=False, interval="0 seconds")
    started = time.monotonic()
    while q.isActive and len(store.totals) < stop_after_batches:
        if time.monotonic() - started > timeout_s:
            q.stop()
            raise TimeoutError(f"fewer than {stop_after_batches} batches committed in {timeout_s:.0f} s")
        time.sleep(0.2)
    q.stop()
    q.awaitTermination()
    return topic_to_documents(records, store, report=report)


def count_messages(records: DataFrame, store: DocumentStore, report_every_s: float = 60.0,
                   report: Callable[[str], None] = print) -> DataFrame:
    """Run the document stream and return its final message totals."""
    topic_to_documents(records, store, report_every_s, report)
    return store.counts(records.sparkSession)


# --------------------------------------------------------- envelope records


@dataclass
class EnvelopeTable:
    """Folder of the envelope-record stream: per batch, ``kind=item`` rows
    (flattened items) beside ``kind=bad`` rows (rejected records)."""
    folder: str
    checkpoint: str

    def rows(self, spark: SparkSession, names: Sequence[str]) -> DataFrame:
        """Item rows with the columns ``names``."""
        schema = T.StructType.fromDDL("kind string, partition int, offset bigint, item_pos int")
        for name in names:
            schema = schema.add(name, "string")
        df = read_batches(spark, self.folder, schema).where(F.col("kind") == "item")
        return latest_by_key(df, ["partition", "offset", "item_pos"]).select(*schema.names[1:])

    def bad(self, spark: SparkSession) -> DataFrame:
        schema = "kind string, partition int, offset bigint, value binary, reason string"
        df = read_batches(spark, self.folder, schema).where(F.col("kind") == "bad")
        return latest_by_key(df, ["partition", "offset"]).select("partition", "offset", "value", "reason")


def envelopes_writer(table: EnvelopeTable, envelope_names: Sequence[str], item_names: Sequence[str],
                     topic: str = M.CUTPARAM_TOPIC, array_key: str = ARRAY_KEY,
                     keep_item: Callable[[Callable], Column] | None = None):
    """``foreachBatch`` function flattening the envelope records of one batch.

    One generator turns each record into its item rows (good records) or a
    single quarantine row (bad records); copies inside the batch collapse,
    and both kinds go out in one partitioned write.
    """
    names = [*envelope_names, *item_names]

    def each(batch: DataFrame, batch_id: int) -> None:
        p = M.parse_envelope_messages(batch.where(F.col("topic") == topic), array_key)
        item_rows = F.transform("items", lambda it, i: F.struct(
            F.lit("item").alias("kind"), i.alias("item_pos"),
            *[F.try_element_at("envelope", F.lit(n)).alias(n) for n in envelope_names],
            *[F.try_element_at(it, F.lit(n)).alias(n) for n in item_names],
            F.lit(None).cast("binary").alias("value"), F.lit(None).cast("string").alias("reason")))
        bad_row = F.array(F.struct(
            F.lit("bad").alias("kind"), F.lit(None).cast("int").alias("item_pos"),
            *[F.lit(None).cast("string").alias(n) for n in names],
            F.col("value").alias("value"), F.col("reason").alias("reason")))
        rows = p.select("partition", "offset", F.inline(F.when(F.col("good"), item_rows).otherwise(bad_row)))
        if keep_item is not None:
            rows = rows.where((F.col("kind") == "bad") | keep_item(F.col))
        rows.distinct().write.mode("overwrite").partitionBy("kind").parquet(batch_folder(table.folder, batch_id))

    return each


def envelopes_to_table(records: DataFrame, table: EnvelopeTable, envelope_names: Sequence[str],
                       item_names: Sequence[str], runs: int = 1,
                       keep_item: Callable[[Callable], Column] | None = None) -> DataFrame:
    """Stream envelope records into flat item rows (and a quarantine beside
    them); ``runs`` > 1 restarts from the checkpoint, adding nothing."""
    for _ in range(runs):
        q = (records.writeStream
             .foreachBatch(envelopes_writer(table, envelope_names, item_names, keep_item=keep_item))
             .option("checkpointLocation", table.checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
    return table.rows(records.sparkSession, [*envelope_names, *item_names])


def items_above(column: str = "CompleteRate", threshold: float = 20) -> Callable[[Callable], Column]:
    """Item filter for :func:`envelopes_to_table`: numeric text above a threshold."""
    return lambda col: numeric_text_above(col(column), threshold)


# ---------------------------------------------------------------- row sink


def custom_row_sink(records: DataFrame, folder: str, checkpoint: str, writer=None) -> DataFrame:
    """Hand every decoded record to a row writer on the executors.

    The default writer stores JSON lines per partition and epoch under
    ``folder``; the rows it wrote are read back.
    """
    spark = records.sparkSession
    w = writer or JsonLinesRowWriter(folder)
    q = to_row_writer(decoded(records).drop("timestamp"), w, checkpoint)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return read_row_files(spark, folder, "topic string, partition int, offset bigint, key string, value string")


__all__ = [
    "DocumentStore", "EnvelopeTable", "append_messages_to_files", "collect_telemetry_times", "count_messages",
    "custom_row_sink", "decoded", "documents_writer", "envelopes_to_table", "envelopes_writer",
    "items_above", "resume_documents_stream", "show_batches", "start_documents_stream",
    "strict_topic_load", "topic_to_documents",
]
