"""How machines are used: busy time, silences, and the cut before an alarm.

One machine may send a large share of all rows.  Each report therefore first
reduces the rows of a machine to a few facts per hour or day, which is a
partial aggregate, and only then looks along the machine's time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerf.functions.envelope import declared_envelopes
from kerf.functions.text import utc_seconds
from kerf.operators.messages import TELEMETRY_TOPIC, parse_telemetry
from kerf.operators.timelines import count_before, with_latest, with_neighbour

DAY = 86400


def text_member(doc: Column, path: str) -> Column:
    """A member of a parsed document if it is a JSON string."""
    member = F.try_variant_get(doc, path, "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))


def silences(records: DataFrame, hours: int = 6, topic: str = TELEMETRY_TOPIC) -> DataFrame:
    """Stretches of more than ``hours`` (at least 1) in which a machine sent no telemetry.

    Returns machine, silent_from and silent_until, the times of the documents
    around the stretch.  A machine that is silent up to the latest document
    of all machines has no silent_until.
    """
    docs = parse_telemetry(records.where(F.col("topic") == topic)).where(F.col("doc").isNotNull())
    sent = docs.select(text_member(F.col("doc"), "$.machine").alias("machine"), "timestamp").where(F.col("machine").isNotNull())
    hourly = sent.groupBy("machine", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("silent_from"))
    latest = hourly.agg(F.max("silent_from")).scalar()
    following = F.lead("first").over(Window.partitionBy("machine").orderBy("hour"))
    gaps = hourly.select("machine", "silent_from", following.alias("silent_until")).withColumn("latest", latest)
    length = F.unix_micros(F.coalesce("silent_until", "latest")) - F.unix_micros("silent_from")
    return gaps.where(length > hours * 3_600_000_000).drop("latest")


def busy_days(lines: DataFrame) -> DataFrame:
    """Per MachineID and day (UTC), the seconds in which at least one cut ran.

    A cut runs from StartTime up to EndTime of its envelope.  Cuts are split
    at midnight, and of those that start in the same second the longest
    counts, so a machine's day has a bounded number of rows.
    """
    cuts = declared_envelopes(lines, ["MachineID", "StartTime", "EndTime"]).select(
        "MachineID", utc_seconds(F.col("StartTime")).alias("a"), utc_seconds(F.col("EndTime")).alias("b"))
    days = cuts.where(F.col("MachineID").isNotNull() & (F.col("b") > F.col("a"))).select(
        "MachineID", "a", "b", F.explode(F.sequence(F.floor(F.col("a") / DAY), F.floor((F.col("b") - 1) / DAY))).alias("day"))
    start = F.greatest(F.col("a") - F.col("day") * DAY, F.lit(0))
    longest = days.groupBy("MachineID", "day", start.alias("start")).agg(
        F.max(F.least(F.col("b") - F.col("day") * DAY, F.lit(DAY))).alias("end"))
    before = Window.partitionBy("MachineID", "day").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest(F.col("start"), F.coalesce(F.max("end").over(before), F.lit(0)))
    return (longest.withColumn("new", F.greatest(new, F.lit(0))).groupBy("MachineID", "day").agg(F.sum("new").alias("busy_s"))
            .select("MachineID", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "busy_s"))


def alarms_with_last_cut(records: DataFrame, lines: DataFrame, topic: str = TELEMETRY_TOPIC) -> DataFrame:
    """Each alarm with the cut that its machine had started last.

    Returns partition, offset, timestamp, machine, code, CutID and StartTime
    (both null if there was no cut before).  Of cuts that start at the same
    time the smallest CutID counts.  Alarms and cuts meet within a machine's
    day; the last cut of earlier days is carried forward from one row per day.
    """
    docs = parse_telemetry(records.where(F.col("topic") == topic)).where(F.col("doc").isNotNull())
    alarm = F.try_variant_get("doc", "$.alarm", "variant")
    alarms = docs.where(F.schema_of_variant(alarm).startswith("OBJECT")).select(
        "partition", "offset", "timestamp", text_member(F.col("doc"), "$.machine").alias("machine"),
        text_member(F.col("doc"), "$.alarm.code").alias("code")).distinct()
    starts = declared_envelopes(lines, ["MachineID", "CutID", "StartTime"]).withColumn("at", utc_seconds(F.col("StartTime")))
    cuts = starts.where(F.col("MachineID").isNotNull() & F.col("CutID").isNotNull() & F.col("at").isNotNull()).groupBy(
        F.col("MachineID").alias("machine"), "at").agg(F.min("CutID").alias("CutID"), F.min("StartTime").alias("StartTime"))

    day = F.floor(F.col("at") / DAY).alias("day")
    cut = F.struct("at", "CutID", "StartTime").alias("cut")
    events = cuts.select("machine", "at", day, F.lit(0).alias("kind"), cut).unionByName(
        alarms.withColumn("at", F.unix_seconds("timestamp")).select("*", day, F.lit(1).alias("kind")), allowMissingColumns=True)
    # a cut at the second of an alarm comes first; alarms without a machine are spread by their offset
    within = Window.partitionBy("machine", "day", F.when(F.col("machine").isNull(), F.col("offset"))).orderBy("at", "kind")
    daily = events.groupBy("machine", "day").agg(F.max("cut").alias("last"))
    earlier = Window.partitionBy("machine").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = daily.where(F.col("machine").isNotNull()).select("machine", "day", F.max("last").over(earlier).alias("carried"))
    matched = events.withColumn("same_day", F.last("cut", ignorenulls=True).over(within)).where("kind = 1").join(
        carried, ["machine", "day"], "left").withColumn("cut", F.coalesce("same_day", "carried"))
    return matched.select("partition", "offset", "timestamp", "machine", "code", "cut.CutID", "cut.StartTime")


RECORD_ORDER = ["timestamp", "partition", "offset"]


def telemetry_times(records: DataFrame, topic: str = TELEMETRY_TOPIC) -> DataFrame:
    """What each good telemetry record of a machine says happened, without its payload.

    Returns machine, timestamp, partition, offset, event, has_alarm and code
    (the alarm's, if it is a JSON string).  Works on streams too; copies of a
    record give equal rows.
    """
    docs = parse_telemetry(records.where(F.col("topic") == topic)).where(F.col("doc").isNotNull())
    alarm = F.schema_of_variant(F.try_variant_get("doc", "$.alarm", "variant")).startswith("OBJECT")
    return docs.select(
        text_member(F.col("doc"), "$.machine").alias("machine"), *RECORD_ORDER, text_member(F.col("doc"), "$.event").alias("event"),
        F.coalesce(alarm, F.lit(False)).alias("has_alarm"), F.when(alarm, text_member(F.col("doc"), "$.alarm.code")).alias("code"),
    ).where(F.col("machine").isNotNull())


def alarm_sequences(records: DataFrame, hours: int = 24, topic: str = TELEMETRY_TOPIC) -> DataFrame:
    """Alarms that another follows within ``hours``, before the machine has finished a cut.

    Returns machine, partition, offset, timestamp and code of the alarm, and
    next_partition, next_offset, next_timestamp and next_code of the other.
    """
    told = telemetry_times(records, topic).where(F.col("has_alarm") | (F.col("event") == "CUT_END")).distinct()
    after = with_neighbour(told, "machine", RECORD_ORDER, [*RECORD_ORDER, "code", "has_alarm"], "next", following=True)
    wait = F.unix_micros("next.timestamp") - F.unix_micros("timestamp")
    return after.where(F.col("has_alarm") & F.col("next.has_alarm") & (wait <= hours * 3_600_000_000)).select(
        "machine", "partition", "offset", "timestamp", "code", *[F.col(f"next.{c}").alias(f"next_{c}") for c in ("partition", "offset", "timestamp", "code")])


def alarm_sessions(told: DataFrame, minutes: int = 10) -> DataFrame:
    """Bursts of a machine's alarms with less than ``minutes`` between successive ones.

    ``told`` has the columns of :func:`telemetry_times`, copies removed.
    Returns machine, first_at, last_at and n_alarms.
    """
    alarms = with_neighbour(told.where("has_alarm"), "machine", RECORD_ORDER, ["timestamp"], "before")
    quiet = F.unix_micros("timestamp") - F.unix_micros("before.timestamp") >= minutes * 60_000_000
    first = F.when(F.col("before").isNull() | quiet, F.col("timestamp"))
    return with_latest(alarms, "machine", RECORD_ORDER, first, "first_at").groupBy("machine", "first_at").agg(
        F.max("timestamp").alias("last_at"), F.count("*").alias("n_alarms"))


def state_changes(told: DataFrame) -> DataFrame:
    """Unbroken runs of the same event in a machine's telemetry.

    ``told`` has the columns of :func:`telemetry_times`, copies removed;
    documents without an event are ignored.  Returns per run machine, event,
    partition, offset and since (of its first document), until (since of the
    next run, null for the last) and n_documents.
    """
    docs = with_neighbour(told.where("event is not null"), "machine", RECORD_ORDER, ["event"], "before")
    first = F.when(F.col("before").isNull() | (F.col("before.event") != F.col("event")), F.struct(*RECORD_ORDER))
    runs = with_latest(docs, "machine", RECORD_ORDER, first, "start").groupBy("machine", "event", "start").agg(F.count("*").alias("n_documents"))
    runs = runs.select("machine", "event", "start.*", "n_documents")
    return with_neighbour(runs, "machine", RECORD_ORDER, ["timestamp"], "next", following=True).select(
        "machine", "event", "partition", "offset", F.col("timestamp").alias("since"), F.col("next.timestamp").alias("until"), "n_documents")


def maintenance_effect(bodies: DataFrame, records: DataFrame, days: int = 7, topic: str = TELEMETRY_TOPIC) -> DataFrame:
    """A machine's alarms in the ``days`` before and after each maintenance.

    ``bodies`` holds parsed documents (doc_no, doc).  Returns doc_no, machine,
    at, n_before, n_after (which includes the moment itself) and comparable:
    whether there is telemetry from before the first of these days and from
    after the last.
    """
    work = bodies.where(text_member(F.col("doc"), "$.kind") == "maintenance").select(
        "doc_no", text_member(F.col("doc"), "$.machine").alias("machine"), utc_seconds(text_member(F.col("doc"), "$.at")).alias("done"))
    edges = work.where("machine is not null and done is not null").select("*", F.explode(F.array(*[F.lit(d) for d in (-days, 0, days)])).alias("edge"))
    edges = edges.withColumn("at", F.timestamp_seconds(F.col("done") + F.col("edge") * DAY))
    alarms = telemetry_times(records, topic).where("has_alarm").select("machine", "partition", "offset", F.col("timestamp").alias("at")).distinct()
    counted = count_before(edges, alarms, "machine", "at", "n")

    def until(edge: int) -> Column:
        return F.max(F.when(F.col("edge") == edge, F.col("n")))

    good = parse_telemetry(records.where(F.col("topic") == topic)).where(F.col("doc").isNotNull())
    told = good.agg(F.struct(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))).scalar()
    around = (F.timestamp_seconds(F.col("done") - days * DAY) >= F.col("told.first")) & (F.timestamp_seconds(F.col("done") + days * DAY) <= F.col("told.last"))
    return counted.groupBy("doc_no", "machine", "done").agg(
        (until(0) - until(-days)).alias("n_before"), (until(days) - until(0)).alias("n_after")).withColumn("told", told).select(
        "doc_no", "machine", F.timestamp_seconds("done").alias("at"), "n_before", "n_after", F.coalesce(around, F.lit(False)).alias("comparable"))
