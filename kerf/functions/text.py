"""Text helpers: blank tests, UTF-8 repair and numeric-text comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_blank(text: Column) -> Column:
    """True for an empty line or one holding only white space."""
    return F.coalesce(text.rlike(r"^\s*$"), F.lit(False))


# White space removed around numeric text: space, tab, line feed, carriage
# return, form feed and vertical tab.
SPACE_CHARS = " \t\n\r\f\u000b"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.trim(text, F.lit(SPACE_CHARS))


def numeric_value(text: Column) -> Column:
    """The number a text holds (trimmed plain decimal, finite) as a double;
    null for anything else."""
    t = strip_space(text)
    as_double = t.try_cast("double")
    ok = F.coalesce(t.rlike(DECIMAL_TEXT), F.lit(False)) & F.coalesce(F.abs(as_double) < F.lit(float("inf")),
                                                                      F.lit(False))
    return F.when(ok, as_double)


def utc_seconds(text: Column) -> Column:
    """Seconds since 1970 of a UTC time written as ``YYYY-MM-DD HH:MM:SS``; null for any other text."""
    exact = text.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return F.unix_seconds(F.when(exact, F.concat(text, F.lit("Z"))).try_cast("timestamp"))


def numeric_text_above(text: Column, threshold: float) -> Column:
    """True when ``text`` (trimmed) reads as a finite decimal number > threshold.

    The comparison is numeric.  Text that is empty, null, not a plain decimal
    number (``"45%"``, ``"abc"``), ``NaN`` or infinite never passes.  Exact
    decimal comparison is used where the value fits ``decimal(38,18)``, so
    ``"20.000000001"`` passes a threshold of 20; larger magnitudes fall back
    to double precision.
    """
    t = strip_space(text)
    well_formed = F.coalesce(t.rlike(DECIMAL_TEXT), F.lit(False))
    as_double = t.try_cast("double")
    # NaN sorts above infinity in Spark, so this also rules out NaN.
    finite = F.abs(as_double) < F.lit(float("inf"))
    as_decimal = t.try_cast("decimal(38,18)")
    above = F.coalesce(as_decimal > F.lit(threshold).cast("decimal(38,18)"), as_double > F.lit(threshold))
    return well_formed & F.coalesce(finite & above, F.lit(False))


def utf8_text(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing each ill-formed sequence by U+FFFD.

    Follows the Unicode recommended practice (maximal subparts), so the two
    bytes ``ff fe`` become two replacement characters.  Null stays null.
    """
    return F.make_valid_utf8(raw.cast("string"))


def is_utf8(raw: Column) -> Column:
    """True when the bytes are valid UTF-8; null for null bytes."""
    return F.is_valid_utf8(raw.cast("string"))
