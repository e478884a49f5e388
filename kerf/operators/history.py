"""One dated history per machine from cut logs, telemetry and machine documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerf.functions.envelope import declared_envelopes
from kerf.functions.text import utc_seconds
from kerf.operators.lines import dedupe_resent_envelopes
from kerf.operators.machines import telemetry_times, text_member
from kerf.operators.messages import TELEMETRY_TOPIC
from kerf.sources.tables import read_or_empty

#: Folders of a stored history; a machine's rows lie in one of them.
SLOTS = 64
#: Files that the rows of a folder are spread over, as one machine may send a large share of all rows.
FILES_PER_SLOT = 4
SCHEMA = "machine string, at timestamp, source string, kind string, ref string, slot int"
COLUMNS = ["machine", "at", "source", "kind", "ref"]


def machine_events(lines: DataFrame, records: DataFrame, bodies: DataFrame, topic: str = TELEMETRY_TOPIC) -> DataFrame:
    """Everything dated that happened at a machine: machine, at, source, kind and ref.

    From log ``lines`` the StartTime and EndTime of each envelope (re-sent ones
    once), from topic ``records`` each telemetry document, and from parsed
    ``bodies`` (doc_no, doc) each document with a time ``at``.  ``source`` and
    ``ref`` say where a row comes from and tell rows apart.  What has no machine
    or no valid time is left out.
    """
    cuts = declared_envelopes(dedupe_resent_envelopes(lines), ["MachineID", "StartTime", "EndTime"], keep=["path", "line_no"])
    times = F.inline(F.array(*[F.struct(F.lit(name).alias("kind"), F.timestamp_seconds(utc_seconds(F.col(name))).alias("at")) for name in ("StartTime", "EndTime")]))
    logged = cuts.select("path", "line_no", F.col("MachineID").alias("machine"), times).withColumns(
        {"source": F.lit("log"), "ref": F.concat_ws(":", "path", "line_no", "kind")})
    told = telemetry_times(records, topic).select(
        "machine", F.col("timestamp").alias("at"), F.lit("telemetry").alias("source"), F.col("event").alias("kind"),
        F.concat_ws("-", F.lit(topic), "partition", "offset").alias("ref")).distinct()
    noted = bodies.select(
        text_member(F.col("doc"), "$.machine").alias("machine"), F.timestamp_seconds(utc_seconds(text_member(F.col("doc"), "$.at"))).alias("at"),
        F.lit("document").alias("source"), text_member(F.col("doc"), "$.kind").alias("kind"), F.col("doc_no").cast("string").alias("ref"))
    return logged.select(*COLUMNS).union(told).union(noted).where("machine is not null and at is not null")


def _slot(machine):
    return F.pmod(F.xxhash64(machine), F.lit(SLOTS)).cast("int")


def add_to_history(events: DataFrame, folder: str) -> None:
    """Append the ``events`` that the history in ``folder`` lacks, so a second run adds nothing."""
    known = read_or_empty(events.sparkSession, folder, SCHEMA).select("source", "ref")
    new = events.join(known, ["source", "ref"], "left_anti").select(*COLUMNS, _slot(F.col("machine")).alias("slot"))
    spread = new.repartition("slot", F.pmod(F.xxhash64("ref"), F.lit(FILES_PER_SLOT)))
    spread.sortWithinPartitions("slot", "machine", "at").write.mode("append").partitionBy("slot").parquet(folder)


def read_history(spark: SparkSession, folder: str, machine: str | None = None) -> DataFrame:
    """The stored history; of one ``machine`` only its folder is read."""
    stored = read_or_empty(spark, folder, SCHEMA)
    if machine is not None:
        stored = stored.where((F.col("slot") == _slot(F.lit(machine))) & (F.col("machine") == machine))
    return stored.select(*COLUMNS)
