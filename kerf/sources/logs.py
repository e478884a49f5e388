"""Scanning landed cut-parameter logs.

Logs land as text files under ``<root>/dt=YYYY-MM-DD/<name>.log``.  The
``dt`` directory is a partition column, so a day range becomes a partition
filter and only the requested days are listed and read.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def glob_regex(pattern: str) -> str:
    """Java regex matching a whole file name against a shell-style glob."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def file_name(path_col: str = "path"):
    """Last component of a path column."""
    return F.regexp_extract(F.col(path_col), r"([^/]*)$", 1)


def _day(d) -> _dt.date | None:
    if d is None or isinstance(d, _dt.date):
        return d
    return _dt.date.fromisoformat(str(d))


def scan_log_lines(lines: DataFrame, start=None, end=None, name_glob: str | None = None) -> DataFrame:
    """Rows of a log-line table whose day lies in [start, end] and whose file
    name matches ``name_glob``.  Nothing is added, trimmed or dropped
    otherwise: blank lines and repeated rows pass through.

    The day bounds are plain comparisons on ``dt``, so they reach the scan as
    pushed filters (partition pruning on a ``dt``-partitioned table, row-group
    skipping on a flat one).
    """
    out = lines
    if _day(start) is not None:
        out = out.where(F.col("dt") >= F.lit(_day(start)))
    if _day(end) is not None:
        out = out.where(F.col("dt") <= F.lit(_day(end)))
    if name_glob:
        out = out.where(file_name("path").rlike(glob_regex(name_glob)))
    return out.select("dt", "path", "line_no", "value")


def read_log_files(spark: SparkSession, root: str, start=None, end=None,
                   name_glob: str = "*.log") -> DataFrame:
    """Read raw log text files landed under ``root/dt=YYYY-MM-DD/``.

    Returns ``dt``, ``path`` and ``value`` (one row per text line) plus the
    scan's ``_metadata``.  Only the ``dt`` partitions inside [start, end] are
    listed; ``name_glob`` is applied by the file lister.  Text files carry no
    row index, so line numbers are a separate step
    (:func:`kerf.operators.lines.number_file_lines`, or :func:`read_log_lines`).
    """
    df = (spark.read.option("pathGlobFilter", name_glob)
          .option("basePath", root).text(root))
    if _day(start) is not None:
        df = df.where(F.col("dt") >= F.lit(_day(start)))
    if _day(end) is not None:
        df = df.where(F.col("dt") <= F.lit(_day(end)))
    return df.select(F.col("dt").cast("date").alias("dt"),
                     F.col("_metadata.file_path").alias("path"), "value", "_metadata")


def read_log_lines(spark: SparkSession, root: str, start=None, end=None,
                   name_glob: str = "*.log") -> DataFrame:
    """Landed log files as a log-line table: ``dt``, ``path``, ``line_no``, ``value``."""
    from kerf.operators.lines import number_file_lines

    raw = read_log_files(spark, root, start, end, name_glob)
    return number_file_lines(raw).select("dt", "path", "line_no", "value")
