"""Streaming sinks: append files, console, keyed per-batch stores, row writers.

Replay safety rests on two mechanisms:

* the file sink keeps a commit log under the checkpoint, so a restarted
  query never adds a batch twice (exactly-once append);
* ``foreachBatch`` writers put each micro-batch in its own folder named by
  batch id and overwrite it, so a retried batch replaces its own output.
  Readers resolve records seen in several batches by key (latest batch
  wins), which is the replace-by-``_id`` semantics of a document store.
"""

from __future__ import annotations

import json
import re
import sys
import time
import uuid
from collections.abc import Callable

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from kerf.sources.tables import read_or_empty

BATCH_COL = "batch_id"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_append(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 available_now: bool = True, interval: str | None = None,
                 name: str | None = None) -> StreamingQuery:
    """Append every micro-batch to files under ``path`` (exactly once).

    A checkpoint is required: the file sink's commit log is what makes a
    restart add no rows.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required for a durable sink")
    w = (df.writeStream.outputMode("append").format(fmt)
         .option("path", path).option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    return _trigger(w, available_now, interval).start()


def to_console(df: DataFrame, checkpoint: str | None = None, rows: int = 20, truncate: bool = False,
               available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Print every micro-batch (append mode) on the driver's console."""
    w = (df.writeStream.outputMode("append").format("console")
         .option("numRows", rows).option("truncate", str(truncate).lower()))
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch into its own folder, replacing a failed attempt."""
    df.write.mode("overwrite").format(fmt).save(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType | str, fmt: str = "parquet") -> DataFrame:
    """All per-batch folders under ``root`` with a ``batch_id`` column.

    The schema is given, so a stream that has written no row yet reads as an
    empty table.
    """
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    return read_or_empty(spark, root, T.StructType([*fields, T.StructField(BATCH_COL, T.LongType())]), fmt)


def latest_by_key(df: DataFrame, key: list[str], order: str = BATCH_COL) -> DataFrame:
    """One row per key: the one from the latest batch (replace by key).

    Keys that occur in several batches (redeliveries) are found from the key
    columns alone; usually few, they then remove their older rows.  Within a
    batch a key is unique.
    """
    seen = df.groupBy(*key).agg(F.min(order).alias("_first"), F.max(order).alias("_last"))
    again = seen.where("_first < _last").drop("_first")
    return df.join(again, key, "left").where(F.col("_last").isNull() | (F.col(order) == F.col("_last"))).drop("_last")


class ProgressCounter(StreamingQueryListener):
    """Running totals of an observed metric over committed micro-batches.

    Attach the metric with :func:`observe_rows`; progress events are posted
    only after a batch commits, and each (query, batch) is counted once, so a
    retried batch is not counted twice.  Totals are a few numbers on the
    driver.
    """

    def __init__(self, name: str):
        self.name = name
        self.totals: dict[str, int] = {}
        self._seen: set[tuple[str, int]] = set()

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        p = event.progress
        metrics = p.observedMetrics.get(self.name)
        key = (str(p.id), p.batchId)
        if metrics is None or key in self._seen:
            return
        self._seen.add(key)
        for k, v in metrics.asDict().items():
            self.totals[k] = self.totals.get(k, 0) + int(v or 0)

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass


def observe_rows(df: DataFrame, name: str) -> DataFrame:
    """Attach a per-batch row count, named ``name``, to a streaming DataFrame."""
    return df.observe(name, F.count(F.lit(1)).alias("rows"))


def await_with_reports(query: StreamingQuery, every_s: float, report: Callable[[], None],
                       timeout_s: float | None = None) -> None:
    """Block until ``query`` ends, calling ``report`` every ``every_s`` seconds."""
    started = time.monotonic()
    while not query.awaitTermination(every_s):
        report()
        if timeout_s is not None and time.monotonic() - started > timeout_s:
            query.stop()
            break
    report()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


class JsonLinesRowWriter:
    """Example row writer for ``writeStream.foreach``: one JSON-lines file
    per (partition, epoch) under a shared folder, given as a path or a URI.

    ``open`` runs once per partition and epoch on an executor, ``process``
    once per row, ``close`` once at the end.  A task that runs again replaces
    its own file.  A restarted stream may cut an unfinished epoch into other
    partitions, so each writer has its own ``run`` folder in an epoch and
    :func:`read_row_files` takes the latest: make a new writer per start.
    On failure the writer removes the file it created in that attempt.
    """

    def __init__(self, folder: str):
        self.folder = re.sub("^file:/(?=[^/])", "file:///", folder)
        self.run = time.time_ns()
        self._fh = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._fs, root = fs.FileSystem.from_uri(self.folder)
        folder = f"{root}/epoch={epoch_id}/run={self.run}"
        self._fs.create_dir(folder)
        self._path = f"{folder}/part-{partition_id:05d}.jsonl"
        self._tmp = f"{folder}/_{partition_id:05d}-{uuid.uuid4().hex}"  # readers skip names with this first character
        self._fh = self._fs.open_output_stream(self._tmp)
        return True

    def process(self, row) -> None:
        self._fh.write((json.dumps(row.asDict(), ensure_ascii=False, default=str) + "\n").encode())

    def close(self, error) -> None:
        if self._fh is None:
            return
        self._fh.close()
        if error is None:
            self._fs.move(self._tmp, self._path)
        else:
            self._fs.delete_file(self._tmp)


def read_row_files(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows that :class:`JsonLinesRowWriter` stored: of each epoch, its latest run."""
    rows = read_or_empty(spark, folder, f"{schema}, epoch bigint, run bigint", "json")
    last = rows.groupBy("epoch").agg(F.max("run").alias("run"))
    return rows.join(last, ["epoch", "run"], "left_semi").drop("epoch", "run")


def to_row_writer(df: DataFrame, writer, checkpoint: str, available_now: bool = True,
                  interval: str | None = None) -> StreamingQuery:
    """Hand every streamed row to ``writer`` (open/process/close) on the executors.

    The writer object is serialised to the executors.  When its class comes
    from this package, the defining module travels by value, so executors
    need not have the package installed.
    """
    module = type(writer).__module__
    if module.startswith("kerf."):
        cloudpickle.register_pickle_by_value(sys.modules[module])
    w = df.writeStream.foreach(writer).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()
