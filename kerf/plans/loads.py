"""Loading cut-parameter logs into the flat table.

``load_logs`` is the whole batch path for one run: scan the requested days,
flatten, quarantine bad lines, save a managed table, export it as CSV and
check the two agree.  ``load_log_day`` is the incremental form: one ``dt``
at a time into a ``dt``-partitioned table, where loading a day again
replaces that day instead of adding to it.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerf.operators.envelopes import quarantine_bad_lines, shape_facts
from kerf.operators.flat import flatten
from kerf.plans.logs import cutparam_names, log_lines
from kerf.session import new_location, shared_dir
from kerf.sinks.files import read_csv, save_table, write_csv
from kerf.sources.logs import scan_log_lines
from kerf.sources.tables import read_or_empty

FLAT_KEY = ["path", "line_no", "item_pos"]
LEDGER = "dt date, loaded_at timestamp, n_lines bigint, digest bigint"


@dataclass
class LoadResult:
    table: str
    csv: str
    quarantine: str
    n_rows: int
    n_bad: int


def load_logs(lines: DataFrame, envelope_names: Sequence[str], item_names: Sequence[str],
              table: str, out_dir: str, start=None, end=None) -> LoadResult:
    """Flatten the log lines of [start, end] into managed table ``table``.

    Writes the bad lines (text and reason) to ``out_dir/quarantine`` and the
    table as header-less CSV to ``out_dir/csv``; both the table and the CSV
    folder must not exist yet.  The CSV is exported from the saved table, so
    the flatten runs once; the quarantine is a second, narrow pass.  Raises
    unless the rows flattened (counted while writing), the table read back
    and the CSV read back agree.
    """
    spark = lines.sparkSession
    scoped = scan_log_lines(lines, start, end)
    written = Observation("flattened")
    flat = flatten(scoped, envelope_names, item_names).observe(written, F.count(F.lit(1)).alias("rows"))
    saved = save_table(flat, table)
    n_written = written.get["rows"]
    csv_path = f"{out_dir}/csv"
    write_csv(saved, csv_path)
    q_path = f"{out_dir}/quarantine"
    quarantine_bad_lines(scoped).write.mode("errorifexists").parquet(q_path)
    n_table = saved.count()
    n_csv = read_csv(spark, csv_path, saved.schema).count()
    if not n_written == n_table == n_csv:
        raise RuntimeError(f"flattened {n_written} rows; table {table} holds {n_table}, its CSV export {n_csv}")
    n_bad = spark.read.parquet(q_path).count()
    return LoadResult(table, csv_path, q_path, n_table, n_bad)


def logs_to_table(spark: SparkSession, tables: str, start=None, end=None,
                  table: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Batch load of the stored log lines (all days unless a range is given).

    Returns the saved table read back by name.
    """
    env, items = cutparam_names(spark, tables)
    name = table or f"cutparam_{uuid.uuid4().hex[:12]}"
    result = load_logs(log_lines(spark, tables), env, items, name, out_dir or new_location(spark, "load"),
                       start, end)
    return spark.table(result.table)


def logs_to_table_from_files(spark: SparkSession, root: str, start=None, end=None, table: str | None = None,
                             out_dir: str | None = None, name_glob: str = "cutparam-*.log",
                             envelope_names: Sequence[str] | None = None,
                             item_names: Sequence[str] | None = None) -> DataFrame:
    """Batch load straight from landed log files under ``root/dt=YYYY-MM-DD/``.

    Only the ``dt`` folders inside [start, end] are listed and read; lines
    are numbered per file as they are read.  Column names default to the
    cut-parameter envelope and item fields.  Returns the saved table.
    """
    from kerf.operators.flat import CUTPARAM_ENVELOPE, CUTPARAM_ITEM
    from kerf.sources.logs import read_log_lines

    lines = read_log_lines(spark, root, start, end, name_glob)
    name = table or f"cutparam_{uuid.uuid4().hex[:12]}"
    result = load_logs(lines, envelope_names or CUTPARAM_ENVELOPE, item_names or CUTPARAM_ITEM, name,
                       out_dir or new_location(spark, "load"))
    return spark.table(result.table)


def strict_file_load(spark: SparkSession, tables: str, table: str | None = None, on_error: str = "fail",
                     quarantine: str | None = None) -> DataFrame:
    """Load each log file whole or not at all into the new managed table ``table``.

    With ``on_error="fail"`` a file with a bad line puts no row there; with
    ``"quarantine"`` its good lines are loaded and bad ones go to the new
    folder ``quarantine``.  Returns per file: path, loaded, n_items (rows in
    the table), n_bad (distinct bad lines) and first_bad_line.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError(f"on_error is 'fail' or 'quarantine', not {on_error!r}")
    shared_dir(spark)
    lines = log_lines(spark, tables)
    bad = F.col("n_bad") > 0
    files = shape_facts(lines).withColumn("bad", ~F.col("blank") & ~F.col("good")).groupBy("path").agg(
        F.count_if("bad").alias("n_bad"), F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_bad_line")).checkpoint()
    if on_error == "fail":
        lines = lines.join(files.where(bad).select("path"), "path", "left_anti")
    else:
        quarantine_bad_lines(lines).write.parquet(quarantine or new_location(spark, "bad-lines"))
    saved = save_table(flatten(lines, *cutparam_names(spark, tables)), table or f"cutparam_{uuid.uuid4().hex[:12]}")
    loaded = ~bad if on_error == "fail" else F.lit(True)
    return files.join(saved.groupBy("path").agg(F.count("*").alias("n_items")), "path", "left").select(
        "path", loaded.alias("loaded"), F.coalesce("n_items", F.lit(0)).alias("n_items"), "n_bad", "first_bad_line")


# ------------------------------------------------------------ incremental


def load_log_day(lines: DataFrame, day: _dt.date, envelope_names: Sequence[str], item_names: Sequence[str],
                 table_dir: str, quarantine_dir: str, ledger_dir: str, content: tuple[int, int]) -> None:
    """Load one ``dt`` into the ``dt``-partitioned flat table at ``table_dir``.

    The day's partition folder (and its quarantine folder) is overwritten as
    a whole, so a rerun or a run after an interruption replaces the day's
    rows; an empty result still clears the partition.  When both writes
    finish, a row is appended to the ledger of loaded days, with the day's
    ``content`` as :func:`day_contents` gives it.
    """
    spark = lines.sparkSession
    day_lines = lines.where(F.col("dt") == F.lit(day))
    flat = flatten(day_lines, envelope_names, item_names)
    part = f"{table_dir}/dt={day.isoformat()}"
    flat.write.mode("overwrite").parquet(part)
    bad = quarantine_bad_lines(day_lines).drop("dt")
    bad.write.mode("overwrite").parquet(f"{quarantine_dir}/dt={day.isoformat()}")
    entry = spark.createDataFrame([(day, _dt.datetime.now(_dt.timezone.utc), *content)], LEDGER)
    entry.coalesce(1).write.mode("append").parquet(ledger_dir)


NO_LINES = (0, 0)


def day_contents(lines: DataFrame) -> dict[_dt.date, tuple[int, int]]:
    """Per ``dt``, the number of distinct lines and a checksum of them that does not depend on their order."""
    hashes = lines.select("dt", F.xxhash64("path", "line_no", "value").alias("h")).distinct()
    days = hashes.groupBy("dt").agg(F.count("*"), F.bit_xor("h")).collect()
    return {day: (n, digest) for day, n, digest in days}


def loaded_days(spark: SparkSession, ledger_dir: str) -> dict[_dt.date, tuple[int, int]]:
    """Days recorded as loaded, with the content that each had at its last load."""
    days = read_or_empty(spark, ledger_dir, LEDGER).groupBy("dt").agg(F.max_by(F.struct("n_lines", "digest"), "loaded_at"))
    return {day: tuple(content) for day, content in days.collect()}


def daily_log_load(spark: SparkSession, tables: str, root: str | None = None,
                   days: Sequence[_dt.date] | None = None) -> DataFrame:
    """Load new and changed days of the log table in ascending order, one ``dt`` at a time.

    A day is loaded if it is not in the ledger, or again if its lines have
    changed since, as when a file lands late or is corrected; a day that is
    gone from the logs loses its rows.  ``days`` names days to load in any
    case.  Returns the partitioned table read back, ``dt``
    last.
    """
    env, items = cutparam_names(spark, tables)
    lines = log_lines(spark, tables)
    base = root or new_location(spark, "daily")
    table_dir, q_dir, ledger = f"{base}/table", f"{base}/quarantine", f"{base}/loaded"
    present = day_contents(lines)
    if days is None:
        done = loaded_days(spark, ledger)
        days = sorted(day for day in present.keys() | done if present.get(day, NO_LINES) != done.get(day))
    for day in days:
        load_log_day(lines, day, env, items, table_dir, q_dir, ledger, present.get(day, NO_LINES))
    schema = ", ".join(["path string", "line_no bigint", "item_pos int"]
                       + [f"`{n}` string" for n in [*env, *items]] + ["dt date"])
    return read_or_empty(spark, table_dir, schema)
