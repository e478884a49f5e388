"""Schemaless documents: lenient JSON parsing, ingest stamps, JSON lines.

A document text is good when it holds exactly one JSON object whose names
are unique in every object.  Names may be unquoted (``{test: 7}``) or
single-quoted, as hand-typed documents often are.  Parsed documents are
held as ``variant`` values; their JSON text (``to_json``) keeps names,
values, types, nesting and array order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerf.functions.envelope import closes_the_wrap, member_path

# Hand-typed names are allowed; anything else must be plain JSON (no NaN or
# Infinity, no leading zeros, no unescaped control characters).
LENIENT = {"allowUnquotedFieldNames": "true", "allowSingleQuotes": "true",
           "allowNonNumericNumbers": "false", "allowNumericLeadingZeros": "false"}
VARIANT_MAP = T.MapType(T.StringType(), T.VariantType())

# JSON rendering of an ingest time, as an extended-JSON date in UTC.
DATE_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "timeZone": "UTC"}


def lenient_gate(text: Column) -> Column:
    """Variant of ``[text, 0]`` parsed leniently; null when malformed or a
    name repeats in any object."""
    alone = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "variant", LENIENT).isNotNull()
    return F.when(~closes_the_wrap(text) | alone, F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "variant", LENIENT))


def parse_document(text: Column) -> Column:
    """Struct ``(doc variant, reason string)`` for a document text.

    ``doc`` is null and ``reason`` set when the text is not exactly one JSON
    object with unique names.
    """
    w = lenient_gate(text)
    starts_obj = F.coalesce(text.rlike(r"^[ \t\r\n]*\{"), F.lit(False))
    single = (w.isNotNull()
              & F.coalesce(F.try_variant_get(w, "$[1]", "int") == 0, F.lit(False))
              & F.try_variant_get(w, "$[2]", "variant").isNull())
    good = starts_obj & single
    reason = (F.when(good, F.lit(None).cast("string"))
              .when(text.isNull(), "null value")
              .when(F.coalesce(text.rlike(r"^[ \t\r\n]*$"), F.lit(True)), "empty text")
              .when(~starts_obj, "not a JSON object")
              .when(w.isNull(), "malformed JSON or repeated name")
              .otherwise("text after the JSON object"))
    return F.struct(F.when(good, F.try_variant_get(w, "$[0]", "variant")).alias("doc"), reason.alias("reason"))


def parse_documents(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``doc`` (variant) and ``reason`` columns parsed from ``text_col``.

    The parse runs inside a generator so that later filters on ``doc`` never
    cause a second parse.
    """
    return df.select("*", F.inline(F.array(parse_document(F.col(text_col)))))


def doc_json(doc: Column) -> Column:
    """Compact JSON text of a document."""
    return F.to_json(doc)


def without_member(doc: Column, name: str) -> Column:
    """The document as a name-to-value map, without top-level ``name``."""
    return F.map_filter(F.try_variant_get(doc, "$", VARIANT_MAP.simpleString()), lambda k, _: k != name)


def has_member(doc: Column, name: str) -> Column:
    """True when the document has a top-level member ``name`` (any value)."""
    return F.try_variant_get(doc, member_path(name), "variant").isNotNull()


def stamp(doc: Column, clock: Column, name: str = "log_time") -> Column:
    """Struct ``(replaced, log_time, doc)``: the stamp replaces any existing
    top-level ``name``; nested members of that name are untouched.  ``doc``
    is the document text without the stamp member."""
    return F.struct(
        has_member(doc, name).alias("replaced"),
        clock.cast("timestamp").alias("log_time"),
        F.to_json(without_member(doc, name)).alias("doc"),
    )


def _members_after(head: Column, doc_text: Column) -> Column:
    """JSON object text: ``head`` members followed by those of ``doc_text``."""
    return F.concat(F.lit("{"), head,
                    F.when(doc_text == "{}", F.lit("")).otherwise(F.concat(F.lit(","), F.substr(doc_text, F.lit(2)))),
                    F.when(doc_text == "{}", F.lit("}")).otherwise(F.lit("")))


def stored_line(_id: Column, doc_text: Column, log_time: Column | None = None) -> Column:
    """One stored document line: ``_id``, optional ``log_time`` as an
    extended-JSON date, then the document's members."""
    head = F.regexp_replace(F.to_json(F.struct(_id.alias("_id"))), r"^\{|\}$", "")
    if log_time is not None:
        date = F.to_json(F.struct(log_time.alias("$date")), DATE_JSON)
        head = F.concat(head, F.lit(',"log_time":'), date)
    return _members_after(head, doc_text)


def read_stored_lines(lines: DataFrame, id_type: str = "bigint", stamped: bool = True) -> DataFrame:
    """Split stored document lines into ``_id``, ``log_time`` and ``doc``.

    With ``stamped`` the ``log_time`` member is the ingest stamp and is taken
    out of ``doc``; otherwise it is part of the document and stays.  Other
    columns of ``lines`` are kept.
    """
    others = [c for c in lines.columns if c != "doc"]
    parsed = lines.select(*others, F.inline(F.array(F.struct(F.from_json("doc", VARIANT_MAP).alias("_m")))))
    m = F.col("_m")
    drop = ["_id", "log_time"] if stamped else ["_id"]
    date = F.try_variant_get(F.try_element_at(m, F.lit("log_time")), "$['$date']", "string")
    return parsed.select(
        *others, F.try_variant_get(F.try_element_at(m, F.lit("_id")), "$", id_type).alias("_id"),
        (F.to_timestamp(date, DATE_JSON["timestampFormat"]) if stamped
         else F.lit(None).cast("timestamp")).alias("log_time"),
        F.to_json(F.map_filter(m, lambda k, _: ~k.isin(*drop))).alias("doc"),
    )
