"""Which types the values of the flat table's columns would fit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerf.functions.envelope import ARRAY_KEY, parse_envelopes
from kerf.functions.text import utc_seconds
from kerf.operators.lines import dedupe_lines

TYPES = ["boolean", "bigint", "double", "timestamp", "string"]


def value_type(text: Column) -> Column:
    """The first of ``TYPES`` that a text fits without trimming; null for null.

    Numbers are written as in JSON: bigint without fraction and exponent and
    within 64 bits, double if finite.  Timestamps read ``YYYY-MM-DD HH:MM:SS``.
    """
    whole = text.rlike(r"\A-?(0|[1-9][0-9]*)\z") & text.try_cast("bigint").isNotNull()
    number = text.rlike(r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z")
    return (F.when(text.isin("true", "false"), "boolean").when(whole, "bigint")
            .when(number & (F.abs(text.try_cast("double")) < float("inf")), "double")
            .when(utc_seconds(text).isNotNull(), "timestamp").when(text.isNotNull(), "string"))


def column_types(lines: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """Per flat-table column, the narrowest type for all its values and how many values fit each type.

    Columns are named as by :func:`kerf.operators.envelopes.discover_columns`.
    ``type`` is the one type that occurs, double for bigint with double, string
    for other mixtures, and null for a column without values.
    """
    good = parse_envelopes(dedupe_lines(lines), array_key=array_key).where("good")

    def fields(source: str, values: Column) -> Column:
        return F.transform(F.map_entries(values), lambda e: F.struct(F.lit(source).alias("source"), e["key"].alias("name"), e["value"].alias("value")))

    values = good.select(F.inline(F.concat(fields("envelope", F.col("envelope")), F.flatten(F.transform("items", lambda item: fields("item", item))))))
    typed = values.select("source", "name", value_type(F.col("value")).alias("type"))
    counts = typed.groupBy("source", "name").agg(*[F.count_if(F.col("type") == t).alias(f"n_{t}") for t in TYPES])
    # from here on there is one row per field name
    clash = (F.col("source") == "item") & (F.min("source").over(Window.partitionBy("name")) == "envelope")
    named = counts.select(F.when(clash, F.concat(F.lit("item_"), "name")).otherwise(F.col("name")).alias("column_name"), *[f"n_{t}" for t in TYPES])
    columns = named.groupBy("column_name").agg(*[F.sum(f"n_{t}").alias(f"n_{t}") for t in TYPES])
    found = F.array_compact(F.array(*[F.when(F.col(f"n_{t}") > 0, t) for t in TYPES]))
    merged = F.when(F.size(found) <= 1, F.get(found, F.lit(0))).when(found == F.array(F.lit("bigint"), F.lit("double")), "double").otherwise("string")
    return columns.select("column_name", merged.alias("type"), *[f"n_{t}" for t in TYPES])
