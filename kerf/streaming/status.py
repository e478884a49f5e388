"""One current document per machine, kept up to date from the telemetry stream."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerf.operators.documents import without_member
from kerf.operators.machines import RECORD_ORDER, text_member
from kerf.operators.messages import TELEMETRY_TOPIC, parse_telemetry
from kerf.streaming.sinks import BATCH_COL, batch_folder, read_batches

STATUS = "_id string, timestamp timestamp, partition int, offset bigint, doc string, log_time timestamp"


@dataclass
class StatusCollection:
    """The newest document of each machine, and how it reaches a database.

    Each micro-batch writes the documents that are newer than those stored to
    ``<folder>/batch_id=<n>``.  Every ``snapshot_every`` batches the whole
    collection is written, so readers need the folders since then only, and
    older ones may be deleted.

    ``deliver`` gets the same documents (_id, timestamp, partition, offset,
    doc, log_time) before the batch commits, for example to write them with
    :func:`kerf.sinks.documents.write_documents` in any format.  It should
    replace by ``_id``; a document never comes after a newer one of its
    machine, and after a restart the last batch comes again.
    """
    folder: str
    checkpoint: str
    deliver: Callable[[DataFrame], None] | None = None
    snapshot_every: int = 50

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The collection: one row per machine, as of all batches or of those ``before`` one."""
        rows = read_batches(spark, self.folder, STATUS)
        if before is None:
            before = (rows.agg(F.max(BATCH_COL)).first()[0] or 0) + 1
        snapshot = max(before - 1, 0) // self.snapshot_every * self.snapshot_every
        return newest(rows.where(F.col(BATCH_COL).between(snapshot, before - 1)))


def newest(rows: DataFrame) -> DataFrame:
    """The newest row of each ``_id``: latest timestamp, then largest partition, then largest offset."""
    columns = [*RECORD_ORDER, "doc", "log_time"]
    best = rows.groupBy("_id").agg(F.max_by(F.struct(*columns), F.struct(*RECORD_ORDER)).alias("newest"))
    return best.select("_id", *[f"newest.{c}" for c in columns])


def status_writer(store: StatusCollection, topic: str = TELEMETRY_TOPIC) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: store the documents of one micro-batch that are newer than the stored ones."""
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_telemetry(batch.where(F.col("topic") == topic)).where(F.col("doc").isNotNull())
        documents = parsed.select(
            text_member(F.col("doc"), "$.machine").alias("_id"), *RECORD_ORDER, F.to_json(without_member(F.col("doc"), "log_time")).alias("doc"),
            F.lit(_dt.datetime.now(_dt.timezone.utc)).alias("log_time")).where(F.col("_id").isNotNull())
        stored = store.current(spark, before=batch_id)
        merged = newest(documents.unionByName(stored))
        if batch_id % store.snapshot_every:
            merged = merged.join(stored.select("_id", *RECORD_ORDER), ["_id", *RECORD_ORDER], "left_anti")
        merged.write.mode("overwrite").parquet(batch_folder(store.folder, batch_id))
        if store.deliver is not None:
            store.deliver(spark.read.schema(STATUS).parquet(batch_folder(store.folder, batch_id)))

    return each


def keep_machine_status(records: DataFrame, store: StatusCollection, topic: str = TELEMETRY_TOPIC, interval: str | None = None) -> DataFrame:
    """Run the stream into ``store`` until the input is consumed, or for ever every ``interval``, and return the collection."""
    stream = records.writeStream.foreachBatch(status_writer(store, topic)).option("checkpointLocation", store.checkpoint)
    query = (stream.trigger(processingTime=interval) if interval else stream.trigger(availableNow=True)).start()
    query.awaitTermination()
    return store.current(records.sparkSession)
