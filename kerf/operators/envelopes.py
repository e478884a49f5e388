"""Envelope operators over log lines: validate, split, flatten, profile.

All of them start from :func:`kerf.functions.envelope.parse_envelopes`,
which tells good lines from bad ones and exposes header, trailer and items.

Jobs that only count or list names never need a line's text after parsing,
so they parse every stored row first (a narrow step) and remove repeated
lines afterwards on small per-line facts: the shuffle then carries a few
bytes per line instead of the whole text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerf.functions.envelope import (ARRAY_KEY, TEXT_MAP, bad_lines, declared_envelopes, flatten_declared_fields,
                                     item_maps, line_layouts, line_shape, parse_envelopes)
from kerf.operators.lines import LINE_KEY, dedupe_lines, number_rows

def parsed_lines(lines: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """Distinct lines with their parsed envelope (blank lines dropped)."""
    return parse_envelopes(dedupe_lines(lines), array_key=array_key).where(~F.col("blank"))


def good_lines(lines: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """Distinct good lines with their parsed envelope."""
    return parsed_lines(lines, array_key).where(F.col("good"))


def envelopes_table(lines: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """One row per good line: envelope map, item maps and item count."""
    return good_lines(lines, array_key).select(
        "path", "line_no", "envelope", "items", "n_items")


def quarantine_bad_lines(lines: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """Every distinct non-blank line the flatten rejects, with a reason."""
    # copies of re-landed lines go after the parse, so only bad lines are shuffled
    return bad_lines(lines, array_key=array_key).select("dt", "path", "line_no", "value", "reason").distinct()


def _section_pairs(keys: Column, envelope: Column, section: str) -> Column:
    return F.transform(keys, lambda k, i: F.struct(
        F.lit(section).alias("section"), F.lit(-1).alias("item_pos"), i.alias("pos"),
        k.alias("name"), F.try_element_at(envelope, k).alias("value")))


def envelope_headers(lines: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """One row per header field (names written before the item array)."""
    g = good_lines(lines, array_key)
    return g.select("path", "line_no", F.posexplode("header_keys").alias("pos", "name"), "envelope").select(
        "path", "line_no", F.col("pos").cast("int").alias("pos"), "name",
        F.try_element_at("envelope", F.col("name")).alias("value"))


def envelope_trailers(lines: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """One row per trailer field (names written after the item array)."""
    g = good_lines(lines, array_key)
    return g.select("path", "line_no", F.posexplode("trailer_keys").alias("pos", "name"), "envelope").select(
        "path", "line_no", F.col("pos").cast("int").alias("pos"), "name",
        F.try_element_at("envelope", F.col("name")).alias("value"))


def merge_header_trailer(lines: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """Header and trailer merged into one field map per line, with its layout.

    Good lines have unique names, so the merge cannot collide; lines with no
    field besides the item array give no row.
    """
    g = good_lines(lines, array_key).where(F.size("envelope") > 0)
    return g.select("path", "line_no", "layout", F.col("envelope").alias("fields"))


def merge_parts(headers: DataFrame, trailers: DataFrame) -> DataFrame:
    """Merge separately stored header and trailer fields into one map per line.

    Both inputs hold ``(path, line_no, pos, name, value)`` rows (as made by
    :func:`envelope_headers` and :func:`envelope_trailers`).  Lines present
    in either part give a row (a full merge, not an inner join); ``layout``
    says which parts the line had.  A line's fields are gathered in one
    group, which is bounded by that line's field count.
    """
    parts = (headers.select("path", "line_no", "name", "value", F.lit(1).alias("_h"), F.lit(0).alias("_t"))
             .unionByName(trailers.select("path", "line_no", "name", "value", F.lit(0).alias("_h"),
                                          F.lit(1).alias("_t"))))
    merged = parts.groupBy("path", "line_no").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("fields"),
        F.max("_h").alias("_h"), F.max("_t").alias("_t"))
    layout = F.when((F.col("_h") == 1) & (F.col("_t") == 1), "both").when(F.col("_h") == 1, "header") \
        .otherwise("trailer")
    return merged.select("path", "line_no", layout.alias("layout"), "fields")


def item_rows(lines: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """One row per item of every good line, in array order, as a
    name-to-text map."""
    return item_maps(dedupe_lines(lines), array_key=array_key, keep=LINE_KEY)


def field_pairs(lines: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """Every name/value pair of every good line with section and position.

    ``section`` is header, trailer or item; ``item_pos`` is the item index
    (-1 outside items); ``pos`` is the name's order inside its section.
    """
    g = good_lines(lines, array_key)
    env_pairs = F.concat(_section_pairs(F.col("header_keys"), F.col("envelope"), "header"),
                         _section_pairs(F.col("trailer_keys"), F.col("envelope"), "trailer"))
    item_pairs = F.flatten(F.transform(F.col("items"), lambda m, j: F.transform(
        F.map_entries(m), lambda e, i: F.struct(
            F.lit("item").alias("section"), j.alias("item_pos"), i.alias("pos"),
            e.getField("key").alias("name"), e.getField("value").alias("value")))))
    return g.select("path", "line_no", F.inline(F.concat(env_pairs, item_pairs))).select(
        "path", "line_no", "section", F.col("item_pos").cast("int").alias("item_pos"),
        F.col("pos").cast("int").alias("pos"), "name", "value")


def _object_text(values: Column, texts: Column) -> Column:
    """JSON text of a map of typed values.  Nested objects and arrays are taken
    from ``texts``, which has them as written: typed values sort their names."""
    def member(k: Column, v: Column) -> Column:
        name = F.regexp_replace(F.to_json(F.create_map(k, F.lit(0))), r"^\{|0\}$", "")
        plain = F.coalesce(F.to_json(v), F.lit("null"))
        return F.concat(name, F.when(plain.rlike(r"^[\[{]"), F.try_element_at(texts, k)).otherwise(plain))

    members = F.transform(F.map_entries(values), lambda e: member(e["key"], e["value"]))
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def envelope_segments(lines: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """Each good line as segments of JSON text: header, trailer, then items.

    ``seg_pos`` 0 is the header object, 1 the trailer object (``{}`` when
    absent), then one object per item.  Values keep their JSON types; names
    keep their written order, also in nested objects.
    """
    g = parse_envelopes(dedupe_lines(lines), array_key=array_key, typed=True).where(F.col("good"))
    texts = F.from_json("value", TEXT_MAP)
    item_texts = F.from_json("value", T.StructType([T.StructField(array_key, T.ArrayType(TEXT_MAP))])).getField(array_key)
    g = g.select("*", F.inline(F.array(F.struct(texts.alias("_texts"), item_texts.alias("_item_texts")))))
    header = _object_text(F.map_filter("envelope", lambda k, _: F.array_contains("header_keys", k)), F.col("_texts"))
    trailer = _object_text(F.map_filter("envelope", lambda k, _: F.array_contains("trailer_keys", k)), F.col("_texts"))
    items = F.transform("items", lambda m, i: _object_text(m, F.get("_item_texts", i)))
    return g.select("path", "line_no", F.posexplode(F.concat(F.array(header, trailer), items))
                    .alias("seg_pos", "seg")).select(
        "path", "line_no", F.col("seg_pos").cast("int").alias("seg_pos"), "seg")


def join_envelopes_items(envelopes: DataFrame, items: DataFrame) -> DataFrame:
    """Repeat envelope fields on every item of the same line (inner join).

    For envelope and item parts stored apart.  Both sides are keyed by
    ``(path, line_no)``; a line without items gives no row.  Envelopes are
    one row per line, so the join never multiplies items.  Both sides are
    shuffled: Spark guesses the size of parsed JSON far too small, and would
    send a large table through the driver to all tasks.
    """
    return items.join(envelopes.hint("merge"), on=LINE_KEY, how="inner")


def split_envelopes_items(lines: DataFrame, envelope_names: Sequence[str], item_names: Sequence[str],
                          array_key: str = ARRAY_KEY) -> tuple[DataFrame, DataFrame]:
    """Envelope part (one row per good line) and item part (one row per item)
    of the good lines, as two tables, each read with the declared-field
    parse."""
    distinct = dedupe_lines(lines)
    env = declared_envelopes(distinct, envelope_names, array_key=array_key, keep=LINE_KEY)
    its = flatten_declared_fields(distinct, [], item_names, array_key=array_key, keep=LINE_KEY)
    return env, its


# ---------------------------------------------------------------- profiles


def line_facts(lines: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """Per distinct line: dt, blank, good and layout.

    Rows are parsed before repeated lines are removed, so the shuffle moves
    only these few columns.  Copies of a line are identical and parse alike.
    """
    p = line_layouts(lines, array_key=array_key)
    facts = p.select("dt", "path", "line_no", "blank", "good", "layout")
    # Copies give identical facts: removing identical rows is a hash aggregate.
    return facts.distinct()


def layout_profile(lines: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """Distinct non-blank lines counted by layout (header/trailer/both/none/bad)."""
    f = line_facts(lines, array_key).where(~F.col("blank"))
    return f.groupBy("layout").agg(F.count(F.lit(1)).alias("n_lines"))


def layout_profile_by_file(lines: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """Distinct lines per file and layout; blank lines counted as ``blank``."""
    f = line_facts(lines, array_key).withColumn(
        "layout", F.when(F.col("blank"), F.lit("blank")).otherwise(F.col("layout")))
    return f.groupBy("path", "layout").agg(F.first("dt").alias("dt"), F.count(F.lit(1)).alias("n_lines")) \
        .select("dt", "path", "layout", "n_lines")


def shape_facts(lines: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """Per distinct line: dt, blank, good and item count (two JSON passes)."""
    s = line_shape(lines, array_key=array_key)
    return s.select("dt", "path", "line_no", "blank", "good", "n_items").distinct()


def item_count_histogram(lines: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """Number of good distinct lines per item count."""
    f = shape_facts(lines, array_key).where(F.col("good"))
    return f.groupBy("n_items").agg(F.count(F.lit(1)).alias("n_lines"))


def count_flat_rows(lines: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """Total items over good distinct lines: the flat table's row count."""
    f = shape_facts(lines, array_key).where(F.col("good"))
    return f.agg(F.coalesce(F.sum("n_items"), F.lit(0)).cast("bigint").alias("n_rows"))


def lines_per_day(lines: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """Per day: stored rows, distinct lines, blank, bad and flattened items."""
    p = line_shape(lines, array_key=array_key).select(
        "dt", "path", "line_no", "blank", "good", "n_items")
    per_line = p.groupBy("path", "line_no").agg(
        F.first("dt").alias("dt"), F.count(F.lit(1)).alias("_copies"),
        F.first("blank").alias("blank"), F.first("good").alias("good"), F.first("n_items").alias("n_items"))
    return per_line.groupBy("dt").agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("blank"), 1)).alias("n_blank"),
        F.count(F.when(~F.col("blank") & ~F.col("good"), 1)).alias("n_bad"),
        F.coalesce(F.sum(F.when(F.col("good"), F.col("n_items"))), F.lit(0)).cast("bigint").alias("n_items"),
    )


def _names_by_source(p: DataFrame, array_key: str) -> DataFrame:
    """(source, name) pairs of good lines, one per line and name."""
    env_names = F.transform(F.filter("keys", lambda k: k != array_key),
                            lambda k: F.struct(F.lit("envelope").alias("source"), k.alias("name")))
    item_names = F.transform(F.array_distinct(F.flatten(F.transform("items", lambda m: F.map_keys(m)))),
                             lambda k: F.struct(F.lit("item").alias("source"), k.alias("name")))
    return p.select("dt", "path", "line_no", F.inline(F.concat(env_names, item_names)))


def column_drift_by_day(lines: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """Per day, source (envelope/item) and name: good distinct lines having it."""
    p = parse_envelopes(lines, array_key=array_key).where(F.col("good"))
    pairs = _names_by_source(p, array_key).distinct()
    return pairs.groupBy("dt", "source", "name").agg(F.count(F.lit(1)).alias("n_lines"))


def name_positions(p: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """(source, section, name, pos) of every name of parsed good envelopes.

    ``section`` is header/trailer for envelope names, item for item names;
    ``pos`` is the position inside that section (for items, inside the
    item); ``top_pos`` is the position among all top-level names, array key
    included (null for item names).  Items of a line that have the same names
    in the same order are listed once.
    """
    hdr = F.transform("header_keys", lambda k, i: F.struct(
        F.lit("envelope").alias("source"), F.lit("header").alias("section"), k.alias("name"),
        i.alias("pos"), F.array_position("keys", k).cast("int").alias("top_pos")))
    trl = F.transform("trailer_keys", lambda k, i: F.struct(
        F.lit("envelope").alias("source"), F.lit("trailer").alias("section"), k.alias("name"),
        i.alias("pos"), F.array_position("keys", k).cast("int").alias("top_pos")))
    item_keys = F.array_distinct(F.transform("items", lambda m: F.map_keys(m)))
    its = F.flatten(F.transform(item_keys, lambda keys: F.transform(keys, lambda k, i: F.struct(
        F.lit("item").alias("source"), F.lit("item").alias("section"), k.alias("name"),
        i.alias("pos"), F.lit(None).cast("int").alias("top_pos")))))
    return p.select("path", "line_no", F.inline(F.concat(hdr, trl, its))).withColumn(
        "top_pos", F.col("top_pos") - 1)


def discover_columns(lines: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """Ordered flat-table column names derived from every good line.

    Envelope names come first: header names (seen before the array anywhere)
    then trailer names, each by smallest position in its section, then name;
    item names follow by smallest position inside an item, then name.  An
    item name equal to an envelope name becomes ``item_<name>``.

    Minimum positions do not change when a line repeats, so no line dedupe
    (and no shuffle of line text) is needed; the aggregate is tiny.
    """
    keyed = column_order_keys(name_positions(parse_envelopes(lines, array_key=array_key).where(F.col("good")),
                                             array_key))
    numbered = number_rows(keyed, list(COLUMN_ORDER), "_pos")
    return numbered.select((F.col("_pos") + 1).cast("int").alias("col_no"), "column_name", "source", "name")


# Sort key of discovered names: envelope before item, header before trailer,
# smallest position in the section, then the name itself.
COLUMN_ORDER = ("_r1", "_r2", "_r3", "name")


def column_order_keys(pos: DataFrame) -> DataFrame:
    """One row per (source, name) with its sort key and column name.

    A single partial aggregate per name covers both sources, so the clash
    test (an item name that is also an envelope name) needs no join.
    """
    sec, src, p = F.col("section"), F.col("source"), F.col("pos")
    agg = pos.groupBy("name").agg(
        F.max((src == "envelope").cast("int")).alias("_env"),
        F.max((src == "item").cast("int")).alias("_item"),
        F.max((sec == "header").cast("int")).alias("_hdr"),
        F.min(F.when(sec == "header", p)).alias("_hpos"),
        F.min(F.when(sec == "trailer", p)).alias("_tpos"),
        F.min(F.when(sec == "item", p)).alias("_ipos"),
    )
    env_row = F.struct(
        F.lit(0).alias("_r1"), F.when(F.col("_hdr") == 1, 0).otherwise(1).alias("_r2"),
        F.when(F.col("_hdr") == 1, F.col("_hpos")).otherwise(F.col("_tpos")).alias("_r3"),
        F.lit("envelope").alias("source"), F.col("name").alias("column_name"))
    item_row = F.struct(
        F.lit(1).alias("_r1"), F.lit(0).alias("_r2"), F.col("_ipos").alias("_r3"),
        F.lit("item").alias("source"),
        F.when(F.col("_env") == 1, F.concat(F.lit("item_"), F.col("name"))).otherwise(F.col("name"))
        .alias("column_name"))
    rows = F.filter(F.array(F.when(F.col("_env") == 1, env_row), F.when(F.col("_item") == 1, item_row)),
                    lambda r: r.isNotNull())
    return agg.select("name", F.inline(rows)).select("_r1", "_r2", "_r3", "name", "source", "column_name")


def bad_lines_by_reason(lines: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """Per day and reason: distinct bad lines, to see which fault dominates."""
    facts = bad_lines(lines, array_key=array_key).select("dt", "path", "line_no", "reason").distinct()
    return facts.groupBy("dt", "reason").agg(F.count(F.lit(1)).alias("n_lines"))


def line_wording(text: Column) -> Column:
    """A line without what varies: values, numbers, spacing, array items, and where an unfinished object ends."""
    for pattern, kept in [
        (r"\\.", "_"),  # escaped characters, so that quotes pair up
        (r"\s+", " "), (r" ?([:,{}\[\]]) ?", "$1"),
        (r':"[^"]*+("|\z)', ':"*"'), (r"-?[0-9][0-9.]*+", "0"), (r"\{[^{}]*+\z", "{..."),
        (r"(?<=[\[,])\{[^{}]*+\}", "{*}"),
    ]:
        text = F.regexp_replace(text, pattern, kept)
    return F.array_join(F.array_distinct(F.split(text, r"(?<=\}),(?=\{)|(?<=\[)(?=\{)|(?<=\})(?=\])")), " ")


def bad_line_templates(lines: DataFrame, array_key: str = ARRAY_KEY) -> DataFrame:
    """Bad lines grouped by reason and common wording.

    Returns reason, template, n_lines (distinct lines), first_dt, last_dt, and
    path and line_no of the first such line as an example.
    """
    worded = bad_lines(lines, array_key=array_key).select("dt", "path", "line_no", "reason", line_wording(F.col("value")).alias("template")).distinct()
    return worded.groupBy("reason", "template").agg(
        F.count("*").alias("n_lines"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"), F.min(F.struct("path", "line_no")).alias("first"),
    ).select("reason", "template", "n_lines", "first_dt", "last_dt", "first.path", "first.line_no")
