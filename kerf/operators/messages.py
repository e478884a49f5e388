"""Broker records (Kafka record schema): decode, dedupe, count, parse.

A record is identified by ``(topic, partition, offset)``; a redelivered
copy repeats the whole record.  Work that only needs a few facts per record
derives them from every stored row first and removes copies afterwards, so
the shuffle never carries payload bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerf.functions.envelope import ARRAY_KEY, parse_envelopes
from kerf.functions.text import is_utf8, utf8_text
from kerf.operators.documents import parse_documents, without_member
from kerf.operators.envelopes import name_positions

RECORD_KEY = ["topic", "partition", "offset"]

TELEMETRY_TOPIC = "mc.telemetry"
CUTPARAM_TOPIC = "mc.cutparam"

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def decode_messages(records: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text (ill-formed sequences become
    U+FFFD), with ``value_ok`` telling whether the value bytes were valid."""
    return records.select(
        "topic", "partition", "offset", "timestamp",
        utf8_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("value"),
        is_utf8(F.col("value")).alias("value_ok"))


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per record identity.

    Copies repeat the whole record, so removing identical rows is enough;
    that plans as a hash aggregate combined map-side.
    """
    return records.distinct()


def counts_by_partition(records: DataFrame) -> DataFrame:
    """Per topic and partition: rows, distinct records, offset range and
    distinct records with a null key or value.

    Two partial aggregates: per record (copies combined map-side), then per
    partition, so a partition holding most of the traffic is still combined
    before the shuffle.
    """
    per_record = records.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col("key").isNull().cast("int")).alias("_nk"),
        F.max(F.col("value").isNull().cast("int")).alias("_nv"))
    return per_record.groupBy("topic", "partition").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("_nk").cast("bigint").alias("n_null_key"),
        F.sum("_nv").cast("bigint").alias("n_null_value"))


# --------------------------------------------------------------- telemetry


def _value_text(records: DataFrame) -> DataFrame:
    """Add ``text`` (the value decoded, null unless valid UTF-8)."""
    return records.withColumn("text", F.when(is_utf8(F.col("value")), F.col("value").cast("string")))


def parse_telemetry(records: DataFrame) -> DataFrame:
    """Every row with ``doc`` (variant, null when bad) and ``reason``.

    A value is good when it is valid UTF-8 holding one JSON object with
    unique names; names may be unquoted or single-quoted.
    """
    p = parse_documents(_value_text(records), "text")
    reason = (F.when(F.col("value").isNull(), F.lit("null value"))
              .when(F.col("text").isNull(), F.lit("invalid UTF-8"))
              .otherwise(F.col("reason")))
    return p.withColumn("reason", F.when(F.col("doc").isNull(), reason))


def _typeof(v):
    return F.schema_of_variant(v)


def telemetry_fields(parsed: DataFrame) -> DataFrame:
    """Main scalar fields of parsed telemetry documents.

    ``machine``/``event`` when JSON strings; ``rpm`` when an integer;
    ``gas_kpa`` when a number; ``n_load`` when an array; ``has_alarm`` when
    ``alarm`` is an object.
    """
    d = F.col("doc")
    machine = F.try_variant_get(d, "$.machine", "variant")
    event = F.try_variant_get(d, "$.event", "variant")
    rpm = F.try_variant_get(d, "$.readings.rpm", "variant")
    kpa = F.try_variant_get(d, "$.readings.gas.kPa", "variant")
    load = F.try_variant_get(d, "$.readings.load", "variant")
    alarm = F.try_variant_get(d, "$.alarm", "variant")
    num_type = _typeof(kpa)
    return parsed.select(
        "partition", "offset",
        F.when(_typeof(machine) == "STRING", F.try_variant_get(machine, "$", "string")).alias("machine"),
        F.when(_typeof(event) == "STRING", F.try_variant_get(event, "$", "string")).alias("event"),
        F.when(_typeof(rpm).isin(*INTEGER_TYPES), F.try_variant_get(rpm, "$", "bigint")).alias("rpm"),
        F.when(num_type.isin(*INTEGER_TYPES, "FLOAT", "DOUBLE") | num_type.startswith("DECIMAL"),
               F.try_variant_get(kpa, "$", "double")).alias("gas_kpa"),
        F.when(F.try_variant_get(load, "$", "array<variant>").isNotNull(),
               F.size(F.try_variant_get(load, "$", "array<variant>"))).cast("int").alias("n_load"),
        F.coalesce(_typeof(alarm).startswith("OBJECT"), F.lit(False)).alias("has_alarm"),
    )


def telemetry_documents(records: DataFrame, topic: str = TELEMETRY_TOPIC) -> DataFrame:
    """Distinct good telemetry records with their parsed document.

    Copies are removed on the raw records (the documents carry the payload
    anyway), then each distinct record is parsed once.
    """
    t = records.where(F.col("topic") == topic).select(*RECORD_KEY, "value").distinct()
    return parse_telemetry(t).where(F.col("doc").isNotNull())


def telemetry_field_table(records: DataFrame, topic: str = TELEMETRY_TOPIC) -> DataFrame:
    """Main fields of distinct good telemetry records.

    Every stored row is parsed and reduced to its few fields first; copies
    give identical rows, which are removed without shipping payloads.
    """
    t = records.where(F.col("topic") == topic)
    return telemetry_fields(parse_telemetry(t).where(F.col("doc").isNotNull())).distinct()


def quarantine_telemetry(records: DataFrame, topic: str = TELEMETRY_TOPIC) -> DataFrame:
    """Distinct telemetry records that cannot become documents, raw bytes kept."""
    t = records.where(F.col("topic") == topic)
    return (parse_telemetry(t).where(F.col("doc").isNull())
            .select("topic", "partition", "offset", "value", "reason").distinct())


def document_ids(parsed: DataFrame, stamp_name: str = "log_time") -> DataFrame:
    """``_id`` (topic-partition-offset) and document text of parsed records.

    The text leaves out a top-level ``stamp_name`` member: the stored
    document's stamp replaces it.
    """
    return parsed.select(
        F.concat_ws("-", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("_id"),
        "topic", "partition", "offset", F.to_json(without_member(F.col("doc"), stamp_name)).alias("doc"))


# ------------------------------------------------------- envelope messages


def parse_envelope_messages(records: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """Envelope records parsed with the log-line rules.

    Null values and invalid UTF-8 are bad; otherwise the decoded text gets
    the columns of :func:`kerf.functions.envelope.parse_envelopes`.
    """
    text = _value_text(records)
    p = parse_envelopes(text.withColumn("text", F.coalesce(F.col("text"), F.lit(""))), "text", array_key)
    reason = (F.when(F.col("value").isNull(), F.lit("null value"))
              .when(~is_utf8(F.col("value")), F.lit("invalid UTF-8"))
              .when(F.col("blank"), F.lit("empty value"))
              .otherwise(F.col("reason")))
    good = F.col("good") & ~F.col("blank") & F.col("value").isNotNull()
    return (p.withColumn("good", good)
            .withColumn("reason", F.when(~good, reason))
            .withColumn("layout", F.when(good, F.col("layout")).otherwise(F.lit("bad"))))


def envelope_layouts(records: DataFrame, topic: str = CUTPARAM_TOPIC) -> DataFrame:
    """Distinct envelope records counted by layout (``bad`` included)."""
    p = parse_envelope_messages(records.where(F.col("topic") == topic))
    facts = p.select("partition", "offset", "layout").distinct()
    return facts.groupBy("layout").agg(F.count(F.lit(1)).alias("n_records"))


def envelope_message_names(records: DataFrame, topic: str = CUTPARAM_TOPIC) -> DataFrame:
    """Field names of good envelope records: how many records carry each, and
    its smallest position among the keys of one envelope (array key counted)
    or of one item."""
    p = parse_envelope_messages(records.where(F.col("topic") == topic)).where(F.col("good"))
    pos = name_positions(p.withColumnRenamed("partition", "path").withColumnRenamed("offset", "line_no"))
    per_record = pos.select(
        "path", "line_no", "source", "name",
        F.when(F.col("source") == "envelope", F.col("top_pos")).otherwise(F.col("pos")).alias("p"),
    ).groupBy("path", "line_no", "source", "name").agg(F.min("p").alias("p"))
    return per_record.groupBy("source", "name").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("p").cast("int").alias("first_pos"))


def events_by_machine(fields: DataFrame) -> DataFrame:
    """Per machine and event: distinct good telemetry records and alarms."""
    return fields.groupBy("machine", "event").agg(
        F.count(F.lit(1)).alias("n_records"), F.count(F.when(F.col("has_alarm"), 1)).alias("n_alarms"))


# Offsets per block of the running-maximum computation: a window task never
# holds more records than this, however large a topic partition grows.
LATENESS_BLOCK = 1 << 20


def late_records(records: DataFrame, block: int = LATENESS_BLOCK) -> DataFrame:
    """Per topic partition: distinct records, late records and the largest lag.

    A record is late when its timestamp is earlier than the latest timestamp
    of any record with a smaller offset in the same topic partition; its lag
    is that difference in seconds.  The running maximum is computed per
    fixed block of offsets (window tasks hold one block) and combined with
    the maxima of earlier blocks, which form a small per-partition table.
    """
    part = ["topic", "partition"]
    recs = (records.select(*part, "offset", "timestamp").distinct()
            .withColumn("_blk", F.floor(F.col("offset") / F.lit(block))))
    blocks = recs.groupBy(*part, "_blk").agg(F.max("timestamp").alias("_bmax"))
    before = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = blocks.select(*part, "_blk", F.max("_bmax").over(before).alias("_prior"))
    inside = Window.partitionBy(*part, "_blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    running = recs.join(prior, [*part, "_blk"]).select(
        *part, "timestamp",
        F.greatest(F.col("_prior"), F.max("timestamp").over(inside)).alias("_seen"))
    lag = F.unix_micros(F.col("_seen")) - F.unix_micros(F.col("timestamp"))
    return running.groupBy(*part).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(lag > 0, 1)).alias("n_late"),
        F.coalesce(F.max(F.when(lag > 0, lag)) / F.lit(1e6), F.lit(0.0)).alias("max_lag_s"))


def alarm_codes_by_day(records: DataFrame, topic: str = TELEMETRY_TOPIC) -> DataFrame:
    """Per record day (UTC) and alarm code: distinct good telemetry records
    whose ``alarm`` member is an object (``code`` null when it is not a
    JSON string).

    Every stored row is reduced to (record, day, code) before copies are
    removed, so no payload is shuffled; the day comes from the epoch, so it
    does not depend on the session time zone.
    """
    p = parse_telemetry(records.where(F.col("topic") == topic)).where(F.col("doc").isNotNull())
    alarm = F.try_variant_get(F.col("doc"), "$.alarm", "variant")
    code = F.try_variant_get(alarm, "$.code", "variant")
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    facts = p.where(F.coalesce(_typeof(alarm).startswith("OBJECT"), F.lit(False))).select(
        *RECORD_KEY, day.alias("day"),
        F.when(_typeof(code) == "STRING", F.try_variant_get(code, "$", "string")).alias("code")).distinct()
    return facts.groupBy("day", "code").agg(F.count(F.lit(1)).alias("n_records"))
