"""The flat cut-parameter table and the queries over it.

The flat table has one row per ``RowsData`` item of every good, distinct
log line: ``path``, ``line_no``, ``item_pos``, then envelope fields and item
fields as nullable text.  Its plan is scan, line dedupe (one shuffle),
strict parse, explode and project -- the parse, explode and project run in
the same stage after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerf.functions.envelope import ARRAY_KEY, flatten_declared_fields, flatten_envelope_first, parse_envelopes
from kerf.functions.text import numeric_text_above, numeric_value
from kerf.operators.envelopes import COLUMN_ORDER, column_order_keys, good_lines, name_positions
from kerf.operators.lines import dedupe_lines, number_in_source_order

# Names of the cut-parameter envelope and item fields, in table order.
CUTPARAM_ENVELOPE = ["MachineID", "CutID", "StartTime", "EndTime", "Status", "Operator"]
CUTPARAM_ITEM = ["Program", "ItemValue", "CompleteRate", "ParamNo"]
# The analytical projection of the flat table.
CUTPARAM_REPORT = ["MachineID", "CutID", "Program", "ItemValue", "CompleteRate"]

SOURCE_ORDER = ["path", "line_no", "item_pos"]


def flatten(lines: DataFrame, envelope_names: Sequence[str] = CUTPARAM_ENVELOPE,
            item_names: Sequence[str] = CUTPARAM_ITEM, array_key: str = ARRAY_KEY,
            keep: Sequence[str] = ("path", "line_no")) -> DataFrame:
    """Flat table from log lines with declared envelope and item names.

    Envelope names are read from the envelope, item names from the items,
    each bound by exact name; a name absent from a line is null.
    """
    return flatten_declared_fields(dedupe_lines(lines), envelope_names, item_names,
                                   array_key=array_key, keep=list(keep))


def flatten_declared(lines: DataFrame, names: Sequence[str], array_key: str = ARRAY_KEY) -> DataFrame:
    """Flatten with one declared name list for both sections.

    Each name is taken from the envelope when the envelope has it, else from
    the item (an item name equal to an envelope name is ignored).
    """
    return flatten_envelope_first(dedupe_lines(lines), names, array_key=array_key, keep=["path", "line_no"])


def flatten_discovered(lines: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """Flatten into one column per name discovered anywhere in the data.

    A first pass derives the ordered names (as :func:`discover_columns`);
    only that name list, the schema of the result, reaches the driver.  The
    second pass reads exactly those names with the declared-field parse; an
    item name that clashes with an envelope name is ``item_<name>``.  Column
    names do not depend on case, so a name that equals an earlier column but
    for case (``note`` after ``Note``, or a field ``path``) ends in ``_2``.
    """
    good = parse_envelopes(lines, array_key=array_key).where(F.col("good"))
    keyed = column_order_keys(name_positions(good, array_key))
    names = keyed.collect()
    # Same order as Spark's ascending sort: nulls first, names by code point.
    names.sort(key=lambda r: tuple((r[c] is not None, r[c] if r[c] is not None else 0) for c in COLUMN_ORDER))
    env = [r["name"] for r in names if r["source"] == "envelope"]
    items = [r for r in names if r["source"] == "item"]
    # With the names known, the declared-field fast path reads them.
    flat = flatten_declared_fields(dedupe_lines(lines), env, [r["name"] for r in items], array_key=array_key,
                                   keep=["path", "line_no"])
    return flat.toDF(*distinct_names([*SOURCE_ORDER, *env, *(r["column_name"] for r in items)]))


def distinct_names(names: Sequence[str]) -> list[str]:
    """Column names that differ by more than case; later ones get a number."""
    seen: dict[str, str] = {}
    for name in names:
        new, k = name, 2
        while new.lower() in seen:
            new, k = f"{name}_{k}", k + 1
        seen[new.lower()] = new
    return list(seen.values())


def where_above(flat: DataFrame, column: str, threshold: float) -> DataFrame:
    """Rows whose text in ``column`` is a finite number above ``threshold``."""
    return flat.where(numeric_text_above(F.col(column), threshold))


def select_fields(flat: DataFrame, names: Sequence[str]) -> DataFrame:
    """Project named columns (exact names, backtick-safe)."""
    return flat.select(*[F.col(f"`{n}`") for n in names])


def query_view(spark: SparkSession, flat: DataFrame, view: str, sql: str) -> DataFrame:
    """Register ``flat`` as temporary view ``view`` and run ``sql`` over it."""
    flat.createOrReplaceTempView(view)
    return spark.sql(sql)


def items_above_by_machine(flat: DataFrame, column: str = "CompleteRate", threshold: float = 20) -> DataFrame:
    """Per machine (null included): item count and items above the threshold.

    A partial aggregate, so a machine sending a large share of all items is
    combined map-side before the shuffle.
    """
    hit = numeric_text_above(F.col(column), threshold)
    return flat.groupBy("MachineID").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count(F.when(hit, 1)).alias("n_above"))


def to_documents(flat: DataFrame, key: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """One JSON document per row: every column as a member, nulls left out."""
    return flat.select(*key, F.to_json(F.struct(*[F.col(f"`{c}`") for c in flat.columns])).alias("doc"))


def first_rows(flat: DataFrame, n: int = 20, order: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """The first ``n`` rows in source order with ``row_pos`` 0..n-1.

    A top-n (each task keeps its best ``n``, then one merge of at most
    ``n`` rows per task), never a full sort.
    """
    top = flat.orderBy(*order).limit(n)
    rest = [c for c in flat.columns if c not in order]
    # At most n rows: sorting them as one array is bounded by the limit.
    ranked = top.agg(F.sort_array(F.collect_list(F.struct(*order, *rest))).alias("_rows"))
    return ranked.select(F.posexplode("_rows").alias("row_pos", "_r")).select(
        F.col("row_pos").cast("bigint").alias("row_pos"), *[F.col("_r")[c].alias(c) for c in flat.columns])


def in_source_order(flat: DataFrame) -> DataFrame:
    """All rows in source order with ``row_pos``, their 0-based position
    (see :func:`kerf.operators.lines.number_in_source_order`)."""
    return number_in_source_order(flat, "row_pos")


def machine_daily_items(flat: DataFrame, column: str = "CompleteRate", threshold: float = 20) -> DataFrame:
    """Per machine and day: items and items whose ``column`` exceeds the
    threshold (partial aggregate, so a busy machine is combined map-side)."""
    hit = numeric_text_above(F.col(column), threshold)
    return flat.groupBy("MachineID", "dt").agg(
        F.count(F.lit(1)).alias("n_items"), F.count(F.when(hit, 1)).alias("n_above"))


def item_value_stats(flat: DataFrame, group: str = "Program", column: str = "ItemValue") -> DataFrame:
    """Per ``group`` value: items, items whose ``column`` reads as a finite
    number, and the minimum, maximum and mean of those numbers (a partial
    aggregate, so a busy program is combined map-side)."""
    num = numeric_value(F.col(column))
    return flat.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_items"), F.count(num).alias("n_numeric"),
        F.min(num).alias("min_value"), F.max(num).alias("max_value"), F.avg(num).alias("mean_value"))
