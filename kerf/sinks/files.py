"""CSV export, managed tables and JSON-lines folders, each with a read-back.

CSV options are chosen so text survives a round trip exactly: no trimming,
RFC 4180 quote doubling (a backslash is plain text), multi-line values, a
null written as an unquoted empty field and an empty string as ``""``.
On read, the null marker is a text that no value equals, so an unquoted empty field is
null and a quoted empty field stays an empty string.  Only a line feed ends a
record, so carriage returns inside values survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_WRITE = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
CSV_READ = dict(CSV_WRITE, multiLine="true", nullValue="\u0000kerf null\u0000", mode="FAILFAST")


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header-less CSV files into a new folder.

    Fails if the folder already exists (``errorifexists``).
    """
    df.write.mode("errorifexists").options(**CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a folder written by :func:`write_csv`; columns bind by position."""
    return spark.read.schema(schema).options(**CSV_READ).csv(path)


def save_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Create managed catalog table ``name`` from ``df`` and read it back.

    Fails if the table exists, leaving the existing table untouched.
    """
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)
    return df.sparkSession.table(name)


def write_json_lines(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write one JSON document per line from a single string column ``doc``.

    The text is written as is (no re-encoding), so documents keep the exact
    form produced upstream.
    """
    df.select("doc").write.mode(mode).option("compression", "none").text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a JSON-lines folder as a ``doc`` text column."""
    return spark.read.text(path).withColumnRenamed("value", "doc")
