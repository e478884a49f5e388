"""Positional call records: string arrays named by a declared field list.

A record is identified by ``(source, line_no)``; rows sharing both are
copies from a re-landed dump file.  A record can be named when its array is
not null and has at most as many elements as there are names; shorter
arrays and null elements give null columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerf.functions.text import utc_seconds
from kerf.operators.components import connected_components
from kerf.operators.joins import join_facts

RECORD_KEY = ["source", "line_no"]

# The declared names of a switch call record, by position.
CALL_RECORD_NAMES = ["callId", "oCallId", "callTime", "duration", "calltype", "swId"]


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per record identity.

    Rows sharing the identity are whole copies, so removing identical rows
    is enough; that plans as a hash aggregate combined map-side.
    """
    return records.distinct()


def _n_fields(fields: str = "fields"):
    return F.when(F.col(fields).isNotNull(), F.size(fields)).cast("int")


def name_positions(records: DataFrame, names: Sequence[str], fields: str = "fields") -> DataFrame:
    """Name array positions: column ``i`` takes element ``i`` (text unchanged).

    Records whose array is null or longer than ``names`` give no row; see
    :func:`quarantine_bad_records`.
    """
    ok = F.col(fields).isNotNull() & (F.size(fields) <= len(names))
    return dedupe_records(records).where(ok).select(
        *RECORD_KEY, *[F.get(F.col(fields), i).alias(n) for i, n in enumerate(names)])


def quarantine_bad_records(records: DataFrame, names: Sequence[str], fields: str = "fields") -> DataFrame:
    """Records that cannot be named, with array length and a reason."""
    n = _n_fields(fields)
    reason = (F.when(F.col(fields).isNull(), F.lit("fields array is null"))
              .when(F.size(fields) > len(names),
                    F.concat(F.lit(f"more than {len(names)} fields: "), F.size(fields).cast("string"))))
    return (dedupe_records(records).select(*RECORD_KEY, n.alias("n_fields"), fields, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def arity_profile(records: DataFrame, fields: str = "fields") -> DataFrame:
    """Distinct records counted by array length and presence of null elements.

    Each stored row is reduced to its two facts before repeated records are
    removed, so the shuffle carries no array text.
    """
    facts = records.select(
        *RECORD_KEY,
        _n_fields(fields).alias("n_fields"),
        F.when(F.col(fields).isNotNull(), F.exists(fields, lambda x: x.isNull())).alias("has_null"),
    ).distinct()
    return facts.groupBy("n_fields", "has_null").agg(F.count(F.lit(1)).alias("n_records"))


def legs_per_call(named: DataFrame) -> DataFrame:
    """Per ``callId``: distinct call-record legs and distinct switches.

    The switch count is an exact distinct count, planned as two partial
    aggregates, so a call id shared by very many records never gathers its
    switches in one buffer.
    """
    return named.groupBy("callId").agg(
        F.count(F.lit(1)).alias("n_legs"), F.countDistinct("swId").alias("n_switches"))


def linked_calls(named: DataFrame) -> DataFrame:
    """Groups of calls that name each other, directly or through further calls.

    ``named`` has the columns callId and oCallId of named call records.
    Spaces around an id are no part of it; null, empty text and ``0`` name no
    call.  Returns a row per call named in either column: callId, groupId (the
    smallest callId of its group by code points) and n_calls, the size of the
    group.
    """
    def call(name: str):
        text = F.trim(F.col(name))
        return F.when(~text.isin("", "0"), text).alias(name)

    pairs = named.select(call("callId"), call("oCallId")).distinct().checkpoint()
    calls = pairs.select(F.explode(F.array("callId", "oCallId")).alias("callId")).where(F.col("callId").isNotNull()).distinct()
    groups = connected_components(pairs.where("callId is not null and oCallId is not null").select(F.col("callId").alias("a"), F.col("oCallId").alias("b")))
    members = calls.join(groups.withColumnRenamed("node", "callId"), "callId", "left").select("callId", F.coalesce("component", "callId").alias("groupId")).checkpoint()
    sizes = members.groupBy("groupId").agg(F.count("*").alias("n_calls")).checkpoint()
    return join_facts(members, sizes.withColumn("n", F.col("n_calls")), ["groupId"], "n").select("callId", "groupId", "n_calls")


DAY = 86400


def peak_legs(named: DataFrame) -> DataFrame:
    """Per switch and day (UTC), the most call legs in progress at once and when that was first so.

    A leg lasts from callTime up to callTime plus duration, of 1 to 86400
    seconds; past midnight it counts on both days.  Records without a switch, a
    valid time or such a duration are ignored.  Legs are first reduced to the
    change per second, so a busy switch has at most 86400 rows a day.
    """
    length = F.when(F.col("duration").rlike(r"\A[0-9]+\z"), F.col("duration").try_cast("bigint"))
    legs = named.select("swId", utc_seconds(F.col("callTime")).alias("start"), length.alias("length")).where(
        F.col("swId").isNotNull() & F.col("start").isNotNull() & F.col("length").between(1, DAY))
    first, end = F.floor(F.col("start") / DAY), F.col("start") + F.col("length")
    days = legs.select("swId", "start", end.alias("end"), F.explode(F.sequence(first, F.floor((end - 1) / DAY))).alias("day"))
    midnight = F.col("day") * DAY
    steps = days.select("swId", "day", F.inline(F.array(
        F.struct(F.greatest(F.col("start"), midnight).alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"))))).where(F.col("at") < midnight + DAY)
    seconds = steps.groupBy("swId", "day", "at").agg(F.sum("step").alias("step"))
    so_far = Window.partitionBy("swId", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max(F.struct(F.col("n"), -F.col("at")))
    return seconds.withColumn("n", F.sum("step").over(so_far)).groupBy("swId", "day").agg(peak.alias("peak")).select(
        "swId", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("peak.n").alias("n_peak"), F.timestamp_seconds(-F.col("peak.col2")).alias("peak_at"))
