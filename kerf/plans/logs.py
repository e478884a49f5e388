"""Batch jobs over the landed cut-parameter log table.

Every job takes the Spark session and the folder holding the stored tables
(``log_lines.parquet``, ``field_lists.parquet``) and returns a DataFrame.
Jobs that write (CSV, catalog tables) write under the session's shared
folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerf.functions.text import numeric_value
from kerf.operators import envelopes as E
from kerf.operators import flat as FL
from kerf.operators import lines as L
from kerf.operators import quoted_index
from kerf.operators import summaries as S
from kerf.operators.columns import column_types as _types
from kerf.session import new_location
from kerf.sinks.files import read_csv, save_table, write_csv
from kerf.sources.logs import scan_log_lines as _scan
from kerf.sources.tables import field_list, read_table

# Default window of the scan job: one week of March 2026, cut-parameter files.
SCAN_START, SCAN_END, SCAN_GLOB = "2026-03-05", "2026-03-11", "cutparam-*.log"

# The analytical query of the flat table, as SQL over the view ``cutparam``:
# items whose completion rate exceeds 20, compared as numbers.
# Trimmed text must be a plain decimal number, finite, and above 20.
CUT_PARAMS_ABOVE_20_SQL = r"""
WITH t AS (
  SELECT *, regexp_replace(CompleteRate, '^\\s+|\\s+$', '') AS rate_text FROM cutparam
)
SELECT path, line_no, item_pos, MachineID, CutID, Program, ItemValue, CompleteRate
FROM t
WHERE rate_text RLIKE '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'
  AND try_cast(rate_text AS DOUBLE) > 20
  AND try_cast(rate_text AS DOUBLE) < double('Infinity')
"""

# Expected-result SQL (DuckDB dialect, tables as views under their names) for the
# jobs whose answer plain SQL can state exactly.

# One row per distinct (path, line_no), day and text unchanged.
DISTINCT_LINES_SQL = "SELECT DISTINCT path, line_no, dt, value FROM log_lines"

# Dense 0-based number of each distinct line within its file.
RECORD_NUMBERS_SQL = """
SELECT path, line_no,
       CAST(row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS BIGINT) AS record_no
FROM (SELECT DISTINCT path, line_no FROM log_lines) AS l
"""

# Lines of the default scan window and file-name pattern, as stored.
SCAN_WINDOW_SQL = r"""
SELECT dt, path, line_no, value FROM log_lines
WHERE dt BETWEEN DATE '2026-03-05' AND DATE '2026-03-11'
  AND regexp_matches(path, '(^|/)cutparam-[^/]*\.log$')
"""

# Each distinct non-blank text: first (path, line_no) and distinct lines carrying it.
RESENT_TEXTS_SQL = r"""
WITH l AS (
  SELECT DISTINCT path, line_no, value FROM log_lines
  WHERE NOT regexp_matches(value, '^[ \t\n\r\f\v]*$')
)
SELECT path, line_no, value, n_copies FROM (
  SELECT path, line_no, value,
         count(*) OVER (PARTITION BY value) AS n_copies,
         row_number() OVER (PARTITION BY value ORDER BY path, line_no) AS rk
  FROM l) AS r
WHERE rk = 1
"""


def log_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "log_lines")


def cutparam_names(spark: SparkSession, tables: str) -> tuple[list[str], list[str]]:
    """Envelope and item names of the flat table, from ``field_lists``."""
    env = field_list(spark, tables, "cutparam_header") + field_list(spark, tables, "cutparam_trailer")
    return env, field_list(spark, tables, "cutparam_item")


def flat_table(spark: SparkSession, tables: str) -> DataFrame:
    """The flat cut-parameter table (thirteen columns) over all days."""
    env, items = cutparam_names(spark, tables)
    return FL.flatten(log_lines(spark, tables), env, items)


def scan_log_lines(spark: SparkSession, tables: str, start=SCAN_START, end=SCAN_END,
                   name_glob=SCAN_GLOB) -> DataFrame:
    """Log lines of a day range and file-name pattern, unchanged."""
    return _scan(log_lines(spark, tables), start, end, name_glob)


def parse_envelopes(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """One row per good line: envelope map, item maps, item count.

    Bad lines are written to the new folder ``quarantine`` with a reason.
    """
    lines = log_lines(spark, tables)
    E.quarantine_bad_lines(lines).write.parquet(quarantine or new_location(spark, "bad-lines"))
    return E.envelopes_table(lines)


def quarantine_bad_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every rejected line with its text and a reason."""
    return E.quarantine_bad_lines(log_lines(spark, tables))


def envelope_headers(spark: SparkSession, tables: str) -> DataFrame:
    return E.envelope_headers(log_lines(spark, tables))


def envelope_trailers(spark: SparkSession, tables: str) -> DataFrame:
    return E.envelope_trailers(log_lines(spark, tables))


def merge_header_trailer(spark: SparkSession, tables: str) -> DataFrame:
    return E.merge_header_trailer(log_lines(spark, tables))


def item_rows(spark: SparkSession, tables: str) -> DataFrame:
    return E.item_rows(log_lines(spark, tables))


def field_pairs(spark: SparkSession, tables: str) -> DataFrame:
    return E.field_pairs(log_lines(spark, tables))


def envelope_segments(spark: SparkSession, tables: str) -> DataFrame:
    return E.envelope_segments(log_lines(spark, tables))


def join_envelopes_items(spark: SparkSession, tables: str) -> DataFrame:
    """Envelope fields and items stored apart, joined back on their line."""
    env, its = E.split_envelopes_items(log_lines(spark, tables), ["MachineID", "CutID", "Status"],
                                       ["Program", "CompleteRate"])
    return E.join_envelopes_items(env, its).select(
        "path", "line_no", "item_pos", "MachineID", "CutID", "Status", "Program", "CompleteRate")


def discover_columns(spark: SparkSession, tables: str) -> DataFrame:
    return E.discover_columns(log_lines(spark, tables))


def flatten_discovered(spark: SparkSession, tables: str) -> DataFrame:
    return FL.flatten_discovered(log_lines(spark, tables))


def flatten_declared(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten by the declared ``cutparam`` field list."""
    return FL.flatten_declared(log_lines(spark, tables), field_list(spark, tables, "cutparam"))


def cut_params_above_20(spark: SparkSession, tables: str) -> DataFrame:
    """The analytical query: five cut-parameter columns of items above 20."""
    flat = FL.flatten(log_lines(spark, tables), ["MachineID", "CutID"],
                      ["Program", "ItemValue", "CompleteRate"])
    return FL.where_above(flat, "CompleteRate", 20).select(
        "path", "line_no", "item_pos", *FL.CUTPARAM_REPORT)


def threshold_filter(spark: SparkSession, tables: str, column: str = "ItemValue",
                     threshold: float = 500) -> DataFrame:
    """Flat rows whose ``column`` text is a number above ``threshold``."""
    flat = flat_table(spark, tables)
    return FL.where_above(flat, column, threshold).select(
        "path", "line_no", "item_pos", "MachineID", column)


def sql_over_view(spark: SparkSession, tables: str, sql: str = CUT_PARAMS_ABOVE_20_SQL,
                  view: str = "cutparam") -> DataFrame:
    """Register the flat table as ``view`` and run caller SQL over it."""
    return FL.query_view(spark, flat_table(spark, tables), view, sql)


def items_above_20_by_machine(spark: SparkSession, tables: str) -> DataFrame:
    return FL.items_above_by_machine(flat_table(spark, tables), "CompleteRate", 20)


def rows_to_documents(spark: SparkSession, tables: str) -> DataFrame:
    """One JSON document per row of the analytical query."""
    return FL.to_documents(cut_params_above_20(spark, tables))


def first_rows(spark: SparkSession, tables: str) -> DataFrame:
    flat = flat_table(spark, tables).select("path", "line_no", "item_pos", "MachineID", "CutID", "CompleteRate")
    return FL.first_rows(flat, 20)


def rows_in_source_order(spark: SparkSession, tables: str) -> DataFrame:
    flat = flat_table(spark, tables).select("path", "line_no", "item_pos", "MachineID", "CutID", "CompleteRate")
    return FL.in_source_order(flat)


def dedupe_relanded_lines(spark: SparkSession, tables: str) -> DataFrame:
    return L.dedupe_lines(log_lines(spark, tables)).select("path", "line_no", "dt", "value")


def dedupe_resent_envelopes(spark: SparkSession, tables: str) -> DataFrame:
    return L.dedupe_resent_envelopes(log_lines(spark, tables))


def number_records(spark: SparkSession, tables: str) -> DataFrame:
    return L.number_records(log_lines(spark, tables))


def layout_profile(spark: SparkSession, tables: str) -> DataFrame:
    return E.layout_profile(log_lines(spark, tables))


def layout_profile_by_file(spark: SparkSession, tables: str) -> DataFrame:
    return E.layout_profile_by_file(log_lines(spark, tables))


def item_count_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return E.item_count_histogram(log_lines(spark, tables))


def count_flat_rows(spark: SparkSession, tables: str) -> DataFrame:
    return E.count_flat_rows(log_lines(spark, tables))


def lines_per_day(spark: SparkSession, tables: str) -> DataFrame:
    return E.lines_per_day(log_lines(spark, tables))


def column_drift_by_day(spark: SparkSession, tables: str) -> DataFrame:
    return E.column_drift_by_day(log_lines(spark, tables))


def export_flat_csv(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Write the flat table as header-less CSV into a new folder; read it back and compare."""
    flat = flat_table(spark, tables)
    target = path or new_location(spark, "flat-csv")
    row = F.xxhash64(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\u0000")) for c in flat.columns])
    sums = [F.count(F.lit(1)).alias("rows"), F.sum(row.cast("decimal(20,0)")).alias("sum")]
    written = Observation("exported")
    write_csv(flat.observe(written, *sums), target)
    back = read_csv(spark, target, flat.schema)
    if back.agg(*sums).first().asDict() != written.get:
        raise RuntimeError(f"the export in {target} does not read back as written")
    return back


def save_flat_table(spark: SparkSession, tables: str, name: str | None = None) -> DataFrame:
    """Save the flat table as a new managed table; read it back by name."""
    return save_table(flat_table(spark, tables), name or f"cutparam_flat_{uuid.uuid4().hex[:12]}")


def bad_lines_by_reason(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and reason, distinct bad log lines."""
    return E.bad_lines_by_reason(log_lines(spark, tables))


def program_item_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per cutting program, flat items and statistics of numeric ItemValue text."""
    flat = FL.flatten(log_lines(spark, tables), [], ["Program", "ItemValue"])
    return FL.item_value_stats(flat, "Program", "ItemValue")


def machine_daily_items(spark: SparkSession, tables: str) -> DataFrame:
    """Per machine and log day, flat items and items with CompleteRate above 20."""
    flat = FL.flatten(log_lines(spark, tables), ["MachineID"], ["CompleteRate"], keep=("path", "line_no", "dt"))
    return FL.machine_daily_items(flat, "CompleteRate", 20)


def column_types(spark: SparkSession, tables: str) -> DataFrame:
    """The narrowest type for all values of each flat-table column, and what stands in its way."""
    return _types(log_lines(spark, tables))


def bad_line_templates(spark: SparkSession, tables: str) -> DataFrame:
    """Bad log lines by their common wording, to see which faults recur."""
    return E.bad_line_templates(log_lines(spark, tables))


def program_value_quantiles(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Median and 99th percentile of each program's ItemValue over the seven days up to each day.

    One summary per program and day is stored in the new ``folder``; the
    quantiles come from the summaries alone.
    """
    flat = FL.flatten(log_lines(spark, tables), [], ["Program", "ItemValue"], keep=("path", "line_no", "dt"))
    values = flat.select(F.col("Program").alias("group"), "dt", numeric_value(F.col("ItemValue")).alias("value")).dropna()
    target = folder or new_location(spark, "value-summaries")
    S.daily_summaries(values).write.parquet(target)
    found = S.moving_quantiles(spark.read.parquet(target), 7, [0.5, 0.99])
    return found.select(F.col("group").alias("Program"), "dt", "n_values", F.col("quantiles")[0].alias("p50"), F.col("quantiles")[1].alias("p99"))


# Cuts looked up when none are named.
FIND_CUTS = tuple(f"C{n}" for n in range(10000000010, 10000000020))


def find_cut(spark: SparkSession, tables: str, cuts: tuple[str, ...] = FIND_CUTS, folder: str | None = None) -> DataFrame:
    """Every log line about the given cuts, good or bad, from the files that may hold them.

    The lines and their index are stored in the new ``folder``; later searches
    for any cut can use them with :func:`kerf.operators.quoted_index.find_lines`.
    """
    target = folder or new_location(spark, "line-index")
    quoted_index.store_lines(log_lines(spark, tables), target)
    return quoted_index.find_lines(spark, target, cuts).select(F.col("found").alias("CutID"), "dt", "path", "line_no", "value")
