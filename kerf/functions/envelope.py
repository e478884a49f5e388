"""Strict parsing of cut-parameter envelopes.

A log line (or a broker message value) holds one JSON envelope: envelope
fields around an item array (``RowsData`` by default) of flat objects.
Fields written before the array form the *header*, fields after it the
*trailer*.

A line is **good** when it is exactly one JSON object, every object in it
(at any depth) has unique names, and the item array, when present and not
null, is an array of objects.  Anything else is **bad** and carries a
``reason``.  Blank lines are neither: they are skipped.

Value text follows JSON: strings are unescaped, numbers and booleans become
their JSON text (``1.50`` gives ``"1.5"``), JSON null stays SQL null, and
nested objects or arrays become compact JSON text.

Three checks are combined, each a single JVM-side pass over the line:

* ``from_json(value, map<string,string>)`` keeps the top-level names in
  written order, which decides header versus trailer.
* ``from_json(value, struct<RowsData: array<map<string,string>>>)`` reads
  the items; it yields null unless the array really is an array of objects.
* ``try_parse_json('[' || value || ',0]')`` is the strictness gate: the
  variant parser rejects repeated names at every depth and any malformed
  text, and the trailing sentinel proves that exactly one value was written.

``parse_envelopes`` runs all three.  Jobs that need neither key order nor
every value use two: the gate and one struct parse reading only what they
need (``flatten_declared_fields``, ``flatten_envelope_first``,
``declared_envelopes``, ``item_maps``, ``line_shape``, ``bad_lines``);
``line_layouts`` adds a name-listing pass (``json_object_keys``) for key
order.  Each of these is tested for equality with the three-pass parse.

The parses of a line run inside one ``inline(array(struct(...)))``
generator.  Filters over generated columns cannot be pushed beneath a
generator, so Catalyst never copies a parse into a pushed-down predicate and
each line is parsed exactly once per pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerf.functions.text import is_blank

ARRAY_KEY = "RowsData"

TEXT_MAP = T.MapType(T.StringType(), T.StringType())
# Values kept with their JSON types (numbers, booleans, nesting).
TYPED_MAP = T.MapType(T.StringType(), T.VariantType())

# Columns added by ``parse_envelopes``.
PARSED_COLUMNS = (
    "blank", "good", "reason", "keys", "envelope", "items", "n_items",
    "array_pos", "header_keys", "trailer_keys", "layout",
)


def _single_object(chk: Column, value: Column) -> Column:
    """True when ``chk`` (the wrapped parse) shows exactly one JSON object."""
    starts_obj = F.coalesce(value.rlike(r"^[ \t\r\n]*\{"), F.lit(False))
    return (
        chk.isNotNull()
        & starts_obj
        & F.coalesce(F.try_variant_get(chk, "$[1]", "int") == 0, F.lit(False))
        & F.try_variant_get(chk, "$[2]", "variant").isNull()
    )


def _shape_ok(v: Column, shape: Column, chk: Column, array_key: str) -> tuple[Column, Column, Column]:
    """(good, no_array, array) from the gate and a struct parse of the array.

    ``no_array`` is true when the array key is missing or JSON null; the
    struct parse yields a non-null array only for a real array of objects.
    """
    arr = shape.getField(array_key)
    rows_v = F.try_variant_get(chk, member_path(array_key, "$[0]"), "variant")
    no_array = rows_v.isNull() | F.coalesce(F.is_variant_null(rows_v), F.lit(False))
    arr_ok = arr.isNotNull() & ~F.exists(arr, lambda x: x.isNull())
    good = _single_object(chk, v) & shape.isNotNull() & (no_array | arr_ok)
    return good, no_array, arr


def closes_the_wrap(value: Column) -> Column:
    """True for text that might end the array put around it, as in ``{...},0] junk``.

    The parser ignores what follows a closed array, so such text needs a
    second parse in a wrap that it cannot end in the same way.
    """
    return value.rlike(r"\}\s*,[^{}\[\]]*\]")


def strict_gate(value: Column) -> Column:
    """Variant of ``[value, 0]``: null unless valid JSON with unique names."""
    alone = F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}"))).isNotNull()
    return F.when(~closes_the_wrap(value) | alone, F.try_parse_json(F.concat(F.lit("["), value, F.lit(",0]"))))


def member_path(name: str, parent: str = "$") -> str:
    """The variant path of a member with any name that does not hold both kinds of quotes."""
    quote = '"' if "'" in name else "'"
    return f"{parent}[{quote}{name}{quote}]"


def _dup_names(names: Column) -> Column:
    return F.size(names) != F.size(F.array_distinct(names))


def _bad_reason(v: Column, top: Column, arr: Column, chk: Column, single: Column, array_key: str) -> Column:
    """Short text naming why a non-blank line is bad (for bad lines only)."""
    return (
        F.when(~v.rlike(r"^[ \t\r\n]*\{"), "not a JSON object")
        .when(top.isNull(), "malformed or truncated JSON")
        .when(_dup_names(F.map_keys(top)), "repeated envelope key")
        .when(F.coalesce(F.exists(arr, lambda m: _dup_names(F.map_keys(m))), F.lit(False)),
              "repeated key in an item")
        .when(chk.isNull() & F.try_parse_json(v).isNotNull(), "text after the JSON object")
        .when(chk.isNull(), "invalid JSON or repeated nested key")
        .when(~single, "text after the JSON object")
        .when(arr.isNull(), f"{array_key} is not an array of objects")
        .otherwise(f"{array_key} holds an element that is not an object")
    )


def parse_envelopes(df: DataFrame, value_col: str = "value", array_key: str = ARRAY_KEY,
                    typed: bool = False) -> DataFrame:
    """Add the parsed form of an envelope text column to every row.

    Added columns (null where not applicable):

    * ``blank`` -- empty or white-space text (skipped by every job);
    * ``good`` -- passes every rule; ``reason`` -- why a non-blank line is bad;
    * ``keys`` -- top-level names in written order, array key included;
    * ``envelope`` -- map of every top-level name except the array key to
      its value text;
    * ``items`` -- the item array as maps of name to value text (empty when
      the array is empty, missing or null); ``n_items`` its length;
    * ``array_pos`` -- 0-based position of the array key among ``keys``
      (null when the array is missing or null);
    * ``header_keys`` / ``trailer_keys`` -- envelope names before / after
      the array (all names are header names when the array is missing or
      null);
    * ``layout`` -- ``header``, ``trailer``, ``both``, ``none`` (the array
      key is the only name) or ``bad``; null for blank text.  A line with
      no array key at all (``{}`` included) is ``header``.

    With ``typed`` the maps hold ``variant`` values that keep their JSON
    types instead of value text.
    """
    v = F.col(value_col)
    value_map = TYPED_MAP if typed else TEXT_MAP
    item_schema = T.StructType([T.StructField(array_key, T.ArrayType(value_map))])
    staged = df.select(
        "*",
        F.inline(F.array(F.struct(
            F.from_json(v, value_map).alias("_top"),
            F.from_json(v, item_schema).getField(array_key).alias("_arr"),
            strict_gate(v).alias("_chk"),
        ))),
    )
    top, arr, chk = F.col("_top"), F.col("_arr"), F.col("_chk")
    blank = is_blank(v)
    keys = F.map_keys(top)
    single = _single_object(chk, v) & top.isNotNull()
    has_arr = F.coalesce(F.array_contains(keys, array_key), F.lit(False))
    arr_value = F.try_element_at(top, F.lit(array_key))
    if typed:
        # A JSON null is a variant null inside a variant-valued map.
        arr_null = has_arr & (arr_value.isNull() | F.coalesce(F.is_variant_null(arr_value), F.lit(False)))
    else:
        arr_null = has_arr & arr_value.isNull()
    real_arr = has_arr & ~arr_null
    arr_ok = arr.isNotNull() & ~F.exists(arr, lambda x: x.isNull())
    good = ~blank & single & (~real_arr | arr_ok)
    reason = F.when(blank | good, F.lit(None).cast("string")).otherwise(
        _bad_reason(v, top, arr, chk, single, array_key))
    pos = F.when(real_arr, F.array_position(keys, array_key).cast("int") - 1)
    n_keys = F.size(keys)
    after = n_keys - pos - 1
    header_keys = F.when(real_arr, F.slice(keys, 1, pos)).otherwise(F.filter(keys, lambda k: k != array_key))
    trailer_keys = F.when(real_arr & (after > 0), F.slice(keys, pos + 2, after)).otherwise(
        F.array().cast("array<string>"))
    n_other = n_keys - F.when(has_arr, 1).otherwise(0)
    layout = (
        F.when(blank, F.lit(None).cast("string"))
        .when(~good, "bad")
        .when(has_arr & (n_other == 0), "none")
        .when(~real_arr | (after == 0), "header")
        .when(pos == 0, "trailer")
        .otherwise("both")
    )
    items = F.coalesce(arr, F.array().cast(T.ArrayType(value_map)))
    out = staged.select(
        *[F.col(c) for c in df.columns],
        blank.alias("blank"),
        good.alias("good"),
        reason.alias("reason"),
        F.when(good, keys).alias("keys"),
        F.when(good, F.map_filter(top, lambda k, _: k != array_key)).alias("envelope"),
        F.when(good, items).alias("items"),
        F.when(good, F.size(items)).alias("n_items"),
        F.when(good, pos).alias("array_pos"),
        F.when(good, header_keys).alias("header_keys"),
        F.when(good, trailer_keys).alias("trailer_keys"),
        layout.alias("layout"),
    )
    return out


def flatten_declared_fields(
    df: DataFrame,
    envelope_names: Sequence[str],
    item_names: Sequence[str],
    value_col: str = "value",
    array_key: str = ARRAY_KEY,
    keep: Sequence[str] = (),
    item_aliases: Sequence[str] | None = None,
) -> DataFrame:
    """Flatten good envelopes straight into one row per item, by name.

    The fast path for a declared column list: one struct parse reads only
    the declared names and the strictness gate decides which lines are
    good.  Envelope names are read from the top level, item names from the
    items; a name absent from its section is null.  Returns ``keep``
    columns, ``item_pos`` (0-based), then the envelope and item names (item
    columns take the names in ``item_aliases`` when given, for item names
    that also occur in the envelope).  Lines that are blank or bad give no
    rows; lines with an empty, missing or null array give none either.
    """
    v = F.col(value_col)
    item_struct = T.StructType([T.StructField(n, T.StringType()) for n in item_names])
    env_schema = T.StructType(
        [T.StructField(n, T.StringType()) for n in envelope_names]
        + [T.StructField(array_key, T.ArrayType(item_struct))]
    )
    chk = strict_gate(v)
    staged = df.select(
        *keep,
        v.alias("_v"),
        F.inline(F.array(F.struct(
            F.from_json(v, env_schema).alias("_env"),
            chk.alias("_chk"),
        ))),
    )
    # Fields are taken by position: names may differ only by case.
    env_cols = [f"_e_{i}" for i in range(len(envelope_names))]
    opened = staged.select(*keep, "_v", "_chk", "_env.*").toDF(*keep, "_v", "_chk", *env_cols, "_arr")
    arr = F.col("_arr")
    # Only lines that give items matter here.  A struct parse yields a
    # non-null array only for a real array of objects (a string, object or
    # scalar under the array key gives null), so a line that passes the gate
    # with such an array is exactly a good line with items.
    arr_ok = arr.isNotNull() & ~F.exists(arr, lambda x: x.isNull())
    gives_items = _single_object(F.col("_chk"), F.col("_v")) & arr_ok
    exploded = opened.where(gives_items).select(*keep, *env_cols, F.posexplode(arr).alias("item_pos", "_item"))
    return exploded.select(
        *keep, F.col("item_pos").cast("int").alias("item_pos"), *env_cols, *(["_item.*"] if item_names else []),
    ).toDF(*keep, "item_pos", *envelope_names, *(item_aliases or item_names))


def declared_envelopes(
    df: DataFrame,
    envelope_names: Sequence[str],
    value_col: str = "value",
    array_key: str = ARRAY_KEY,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Declared envelope fields of every good line, one row per line.

    One struct parse reads the declared names and the item array (items as
    empty structs: only their being objects is checked), and the strictness
    gate decides goodness; a missing or null array is good.  Returns
    ``keep`` columns then the names (null when absent).
    """
    v = F.col(value_col)
    schema = T.StructType(
        [T.StructField(n, T.StringType()) for n in envelope_names]
        + [T.StructField(array_key, T.ArrayType(T.StructType([])))]
    )
    staged = df.select(*keep, v.alias("_v"), F.inline(F.array(F.struct(
        F.from_json(v, schema).alias("_env"), strict_gate(v).alias("_chk")))))
    env = F.col("_env")
    good, _, _ = _shape_ok(F.col("_v"), env, F.col("_chk"), array_key)
    return staged.where(good).select(*keep, *[env.getField(n).alias(n) for n in envelope_names])


def item_maps(df: DataFrame, value_col: str = "value", array_key: str = ARRAY_KEY,
              keep: Sequence[str] = ()) -> DataFrame:
    """One row per item of every good line: ``item_pos`` and the item as a
    map of name to value text, in array order.

    Only lines that give items matter, so the gate and one struct parse of
    the array decide them exactly (see :func:`flatten_declared_fields`).
    """
    v = F.col(value_col)
    schema = T.StructType([T.StructField(array_key, T.ArrayType(TEXT_MAP))])
    staged = df.select(*keep, v.alias("_v"), F.inline(F.array(F.struct(
        F.from_json(v, schema).alias("_env"), strict_gate(v).alias("_chk")))))
    arr = F.col("_env").getField(array_key)
    arr_ok = arr.isNotNull() & ~F.exists(arr, lambda x: x.isNull())
    good = _single_object(F.col("_chk"), F.col("_v")) & F.col("_env").isNotNull() & arr_ok
    return staged.where(good).select(*keep, F.posexplode(arr).alias("item_pos", "item")).select(
        *keep, F.col("item_pos").cast("int").alias("item_pos"), "item")


def bad_lines(df: DataFrame, value_col: str = "value", array_key: str = ARRAY_KEY) -> DataFrame:
    """Rows whose text is non-blank and not a good envelope, with ``reason``.

    Goodness needs only the strictness gate and one struct parse of the
    item array (items as empty structs); the texts are parsed again for the
    reason only after the filter, so only bad lines pay for it.
    """
    v = F.col(value_col)
    schema = T.StructType([T.StructField(array_key, T.ArrayType(T.StructType([])))])
    staged = df.select("*", F.inline(F.array(F.struct(
        F.from_json(v, schema).alias("_shape"), strict_gate(v).alias("_chk")))))
    chk = F.col("_chk")
    good, _, _ = _shape_ok(v, F.col("_shape"), chk, array_key)
    bad = staged.where(~is_blank(v) & ~good)
    item_schema = T.StructType([T.StructField(array_key, T.ArrayType(TEXT_MAP))])
    top = F.from_json(v, TEXT_MAP)
    items = F.from_json(v, item_schema).getField(array_key)
    single = _single_object(chk, v) & top.isNotNull()
    return bad.select(*[F.col(c) for c in df.columns],
                      _bad_reason(v, top, items, chk, single, array_key).alias("reason"))


def line_shape(df: DataFrame, value_col: str = "value", array_key: str = ARRAY_KEY) -> DataFrame:
    """Add ``blank``, ``good`` and ``n_items`` (null unless good) to every row.

    Two JSON passes: the strictness gate and one struct parse that reads the
    items as empty structs, which checks that they are objects and counts
    them without building their values.
    """
    v = F.col(value_col)
    schema = T.StructType([T.StructField(array_key, T.ArrayType(T.StructType([])))])
    staged = df.select("*", F.inline(F.array(F.struct(
        F.from_json(v, schema).alias("_shape"), strict_gate(v).alias("_chk")))))
    shape_good, no_array, arr = _shape_ok(v, F.col("_shape"), F.col("_chk"), array_key)
    blank = is_blank(v)
    good = ~blank & shape_good
    n_items = F.when(good, F.when(no_array, F.lit(0)).otherwise(F.size(arr)))
    return staged.select(*[F.col(c) for c in df.columns], blank.alias("blank"), good.alias("good"),
                         n_items.alias("n_items"))


def flatten_envelope_first(df: DataFrame, names: Sequence[str], value_col: str = "value",
                           array_key: str = ARRAY_KEY, keep: Sequence[str] = ()) -> DataFrame:
    """One row per item of every good line with one column per name: the
    envelope's value when the envelope has the name (even a JSON null),
    else the item's.

    The gate and one struct parse (each name at both levels) do all the
    work; whether the envelope has a name is read from the gate's variant,
    so no third parse is needed.
    """
    v = F.col(value_col)
    item_struct = T.StructType([T.StructField(n, T.StringType()) for n in names])
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names]
                          + [T.StructField(array_key, T.ArrayType(item_struct))])
    staged = df.select(*keep, v.alias("_v"), F.inline(F.array(F.struct(
        F.from_json(v, schema).alias("_env"), strict_gate(v).alias("_chk")))))
    env, chk = F.col("_env"), F.col("_chk")
    arr = env.getField(array_key)
    arr_ok = arr.isNotNull() & ~F.exists(arr, lambda x: x.isNull())
    gives_items = _single_object(chk, F.col("_v")) & env.isNotNull() & arr_ok
    has = [F.try_variant_get(chk, member_path(n, "$[0]"), "variant").isNotNull() for n in names]
    lines = staged.where(gives_items).select(
        *keep, *[h.alias(f"_h{i}") for i, h in enumerate(has)],
        *[env.getField(n).alias(f"_e{i}") for i, n in enumerate(names)],
        F.posexplode(arr).alias("item_pos", "_item"))
    return lines.select(
        *keep, F.col("item_pos").cast("int").alias("item_pos"),
        *[F.when(F.col(f"_h{i}"), F.col(f"_e{i}")).otherwise(F.col("_item").getField(n)).alias(n)
          for i, n in enumerate(names)])


def line_layouts(df: DataFrame, value_col: str = "value", array_key: str = ARRAY_KEY) -> DataFrame:
    """Add ``blank``, ``good`` and ``layout`` (as in :func:`parse_envelopes`).

    Layout needs the order of the top-level names but none of the values, so
    ``json_object_keys`` (which builds no values) replaces the value map; the
    gate and the empty-struct item parse decide goodness.
    """
    v = F.col(value_col)
    schema = T.StructType([T.StructField(array_key, T.ArrayType(T.StructType([])))])
    staged = df.select("*", F.inline(F.array(F.struct(
        F.from_json(v, schema).alias("_shape"), strict_gate(v).alias("_chk"),
        F.json_object_keys(v).alias("_keys")))))
    shape_good, no_array, _ = _shape_ok(v, F.col("_shape"), F.col("_chk"), array_key)
    blank = is_blank(v)
    good = ~blank & shape_good
    keys = F.col("_keys")
    has_arr = F.coalesce(F.array_contains(keys, array_key), F.lit(False))
    real_arr = has_arr & ~no_array
    pos = F.array_position(keys, array_key).cast("int") - 1
    n_keys = F.size(keys)
    n_other = n_keys - F.when(has_arr, 1).otherwise(0)
    layout = (
        F.when(blank, F.lit(None).cast("string"))
        .when(~good, "bad")
        .when(has_arr & (n_other == 0), "none")
        .when(~real_arr | (n_keys - pos - 1 == 0), "header")
        .when(pos == 0, "trailer")
        .otherwise("both")
    )
    return staged.select(*[F.col(c) for c in df.columns], blank.alias("blank"), good.alias("good"),
                         layout.alias("layout"))
