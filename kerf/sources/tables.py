"""Stored tables: one Parquet dataset per table name under a folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet") -> DataFrame:
    """The files under ``path``; no rows if nothing has been written there yet."""
    try:
        return spark.read.format(fmt).schema(schema).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def field_list(spark: SparkSession, folder: str, list_name: str) -> list[str]:
    """Declared field names of one ``field_lists`` row, split on single spaces.

    ``field_lists`` is a fixed catalogue of a handful of rows; only the one
    matching string is brought to the driver, to build the plan's columns.
    """
    rows = (read_table(spark, folder, "field_lists")
            .where(F.col("list_name") == F.lit(list_name))
            .select("schema_string").limit(2).collect())
    if len(rows) != 1 or rows[0][0] is None:
        raise ValueError(f"field list {list_name!r} is missing or repeated")
    return rows[0][0].split(" ")
