"""Batch jobs over captured broker records (``topic_messages`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerf.operators import messages as M
from kerf.sources.tables import read_table

# Expected-result SQL (DuckDB dialect) for the record-level jobs.

# One row per distinct (topic, partition, offset); copies are identical.
DISTINCT_RECORDS_SQL = "SELECT DISTINCT * FROM topic_messages"

# Per topic and partition: rows, distinct records, offset range, null keys/values.
PARTITION_COUNTS_SQL = """
WITH r AS (
  SELECT topic, "partition", "offset", count(*) AS c,
         max(CASE WHEN key IS NULL THEN 1 ELSE 0 END) AS nk,
         max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS nv
  FROM topic_messages GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       CAST(sum(nk) AS BIGINT) AS n_null_key, CAST(sum(nv) AS BIGINT) AS n_null_value
FROM r GROUP BY topic, "partition"
"""


def _records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "topic_messages")


def decode_messages(spark: SparkSession, tables: str) -> DataFrame:
    return M.decode_messages(_records(spark, tables))


def dedupe_redelivered_messages(spark: SparkSession, tables: str) -> DataFrame:
    return M.dedupe_records(_records(spark, tables))


def message_counts_by_partition(spark: SparkSession, tables: str) -> DataFrame:
    return M.counts_by_partition(_records(spark, tables))


def parse_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Main scalar fields of good telemetry documents, one row per record."""
    return M.telemetry_field_table(_records(spark, tables))


def quarantine_bad_messages(spark: SparkSession, tables: str) -> DataFrame:
    return M.quarantine_telemetry(_records(spark, tables))


def telemetry_events_by_machine(spark: SparkSession, tables: str) -> DataFrame:
    """Per machine and event type, distinct good telemetry records and alarms."""
    return M.events_by_machine(M.telemetry_field_table(_records(spark, tables)))


def late_records_by_partition(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic partition, records whose timestamp is behind an earlier offset's."""
    return M.late_records(_records(spark, tables))


def alarm_codes_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per record day and alarm code, distinct good telemetry records with that alarm."""
    return M.alarm_codes_by_day(_records(spark, tables))


def topic_layout_profile(spark: SparkSession, tables: str) -> DataFrame:
    return M.envelope_layouts(_records(spark, tables))


def topic_discover_columns(spark: SparkSession, tables: str) -> DataFrame:
    return M.envelope_message_names(_records(spark, tables))
