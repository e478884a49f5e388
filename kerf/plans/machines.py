"""Reports on machines over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerf.functions.text import numeric_value, utc_seconds
from kerf.operators import machines as M
from kerf.operators.changes import change_points
from kerf.operators.flat import flatten
from kerf.operators.history import add_to_history, machine_events, read_history
from kerf.plans.documents import parsed_bodies
from kerf.session import new_location, shared_dir
from kerf.sources.tables import read_table


def machine_silences(spark: SparkSession, tables: str) -> DataFrame:
    """Stretches of over six hours without telemetry, to find lost connections and dead machines."""
    return M.silences(read_table(spark, tables, "topic_messages"), hours=6)


def machine_busy_days(spark: SparkSession, tables: str) -> DataFrame:
    """Seconds per machine and day in which a cut ran, to see how well machines are used."""
    return M.busy_days(read_table(spark, tables, "log_lines"))


def alarms_with_last_cut(spark: SparkSession, tables: str) -> DataFrame:
    """Each alarm with the cut its machine had started last, to find cuts that raise alarms."""
    return M.alarms_with_last_cut(read_table(spark, tables, "topic_messages"), read_table(spark, tables, "log_lines"))


def alarm_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Alarms followed by another within a day and before a finished cut: faults reset but not mended."""
    return M.alarm_sequences(read_table(spark, tables, "topic_messages"), hours=24)


def value_change_points(spark: SparkSession, tables: str) -> DataFrame:
    """Times at which the level of a program's ItemValue shifts: worn tools and changed settings."""
    shared_dir(spark)
    flat = flatten(read_table(spark, tables, "log_lines"), ["StartTime"], ["Program", "ItemValue"])
    values = flat.select(F.col("Program").alias("group"), utc_seconds(F.col("StartTime")).alias("at"), numeric_value(F.col("ItemValue")).alias("value"))
    found = change_points(values.dropna())
    return found.select(F.col("group").alias("Program"), F.timestamp_seconds("at").alias("shift_at"), "mean_before", "mean_after")


def _good_bodies(spark: SparkSession, tables: str) -> DataFrame:
    return parsed_bodies(spark, tables).where(F.col("doc").isNotNull())


def maintenance_effect(spark: SparkSession, tables: str) -> DataFrame:
    """A machine's alarms in the week before and after each maintenance, to see whether the work helped."""
    return M.maintenance_effect(_good_bodies(spark, tables), read_table(spark, tables, "topic_messages"), days=7)


def machine_timeline(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Cut logs, telemetry and machine documents as one dated history per machine.

    The history is kept in ``folder``, where a later run adds only what is new;
    :func:`kerf.operators.history.read_history` reads one machine's part.
    """
    target = folder or new_location(spark, "machine-history")
    events = machine_events(read_table(spark, tables, "log_lines"), read_table(spark, tables, "topic_messages"), _good_bodies(spark, tables))
    add_to_history(events, target)
    return read_history(spark, target)
