"""Batch jobs over switch call records (``call_records`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerf.operators import calls as C
from kerf.session import new_location, shared_dir
from kerf.sources.tables import field_list, read_table

# Expected-result SQL (DuckDB dialect) for the call-record jobs.

# Distinct records, arrays unchanged.
DISTINCT_CALL_RECORDS_SQL = "SELECT DISTINCT source, line_no, fields FROM call_records"

# Records named by position (1-based list indexing; out of range gives NULL).
NAMED_CALL_RECORDS_SQL = """
SELECT source, line_no, fields[1] AS callId, fields[2] AS oCallId, fields[3] AS callTime,
       fields[4] AS duration, fields[5] AS calltype, fields[6] AS swId
FROM (SELECT DISTINCT source, line_no, fields FROM call_records) AS r
WHERE fields IS NOT NULL AND len(fields) <= 6
"""

# Records that cannot be named: null arrays and arrays longer than six.
BAD_CALL_RECORDS_SQL = """
SELECT source, line_no, CAST(len(fields) AS INTEGER) AS n_fields, fields,
       CASE WHEN fields IS NULL THEN 'fields array is null'
            ELSE 'more than 6 fields: ' || CAST(len(fields) AS VARCHAR) END AS reason
FROM (SELECT DISTINCT source, line_no, fields FROM call_records) AS r
WHERE fields IS NULL OR len(fields) > 6
"""

# Distinct records by array length and presence of null elements.
CALL_RECORD_ARITY_SQL = """
SELECT CAST(len(fields) AS INTEGER) AS n_fields,
       CASE WHEN fields IS NULL THEN NULL ELSE len(list_filter(fields, lambda x: x IS NULL)) > 0 END AS has_null,
       count(*) AS n_records
FROM (SELECT DISTINCT source, line_no, fields FROM call_records) AS r
GROUP BY ALL
"""

# Per call id: legs (distinct named records) and distinct switches.
CALL_LEGS_SQL = f"""
SELECT callId, count(*) AS n_legs, count(DISTINCT swId) AS n_switches
FROM ({NAMED_CALL_RECORDS_SQL}) AS n
GROUP BY callId
"""


def _records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "call_records")


def _named(spark: SparkSession, tables: str) -> DataFrame:
    return C.name_positions(_records(spark, tables), field_list(spark, tables, "call_record"))


def call_records_to_table(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Positional arrays named by the declared ``call_record`` field list.

    Records that cannot be named are written to the new folder ``quarantine``
    with a reason.
    """
    quarantine_bad_call_records(spark, tables).write.parquet(quarantine or new_location(spark, "bad-call-records"))
    return _named(spark, tables)


def call_legs_per_call(spark: SparkSession, tables: str) -> DataFrame:
    """Per call id, distinct call-record legs and switches."""
    return C.legs_per_call(_named(spark, tables))


def linked_calls(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of calls that refer to each other, to follow a whole chain of calls."""
    shared_dir(spark)
    return C.linked_calls(_named(spark, tables))


def switch_peak_calls(spark: SparkSession, tables: str) -> DataFrame:
    """The most call legs in progress at once per switch and day, to see where capacity runs short."""
    return C.peak_legs(_named(spark, tables))


def quarantine_bad_call_records(spark: SparkSession, tables: str) -> DataFrame:
    return C.quarantine_bad_records(_records(spark, tables), field_list(spark, tables, "call_record"))


def dedupe_call_records(spark: SparkSession, tables: str) -> DataFrame:
    return C.dedupe_records(_records(spark, tables)).select("source", "line_no", "fields")


def call_record_arity_profile(spark: SparkSession, tables: str) -> DataFrame:
    return C.arity_profile(_records(spark, tables))
