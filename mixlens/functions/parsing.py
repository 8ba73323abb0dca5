"""Typing text cells of a CSV export, with unreadable cells becoming null.

A cell is first trimmed of surrounding white space; then null, the empty
string and ``NA`` (exact case) mean missing.  Timestamps accept ISO 8601: a
date, or a date and a time joined by ``T`` or a space, an optional fraction
of a second and an optional ``Z`` or ``+hh:mm`` offset, and the compact form
``20180401T102233``.  Offsets convert to UTC; no zone means UTC.  Amounts
accept an optional sign, digits, an optional fraction and an optional
exponent.  Everything is done with Spark's regular expressions and
``try_to_timestamp``, so parsing stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 shapes read as timestamps: extended form with optional time, and compact form with time.
ISO_EXTENDED = r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?$"
ISO_COMPACT = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?$"
# Plain decimal numbers: optional sign, digits, optional fraction, optional exponent.
DECIMAL = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$"
# Boolean spellings accepted by type inference, compared in lower case.
BOOLEAN_WORDS = ("true", "false", "t", "f")
DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"
# White space trimmed from cells: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim surrounding white space; null, empty and ``NA`` become null."""
    t = F.btrim(_col(c), F.lit(WHITE_SPACE))
    return F.when(t.isin("", "NA"), F.lit(None).cast("string")).otherwise(t)


def timestamp_layout(t: Column) -> Column:
    """Cleaned ISO text brought to ``date time[.micros]``: a missing time becomes midnight.

    Both the extended and the compact form keep their own date layout; only
    the separator and the fraction change.
    """
    u = F.regexp_replace(t, r"(\.\d{6})\d+", "$1")
    u = F.regexp_replace(u, r"^(\d{4}-\d{2}-\d{2})$", "$1 00:00:00")
    return F.regexp_replace(u, "T", " ")


def with_utc_zone(u: Column) -> Column:
    """Text from :func:`timestamp_layout` with ``Z`` appended when it names no zone."""
    return F.when(u.rlike(r"(Z|[+-]\d{2}:\d{2})$"), u).otherwise(F.concat(u, F.lit("Z")))


def timestamp_from_layout(t: Column, zoned: Column) -> Column:
    """The instant of cleaned text ``t``, parsed strictly from its zoned layout ``zoned``.

    Text whose shape is not ISO 8601, or that names an impossible date, is null.
    """
    shaped = t.rlike(ISO_EXTENDED) | t.rlike(ISO_COMPACT)
    return F.when(
        shaped,
        F.coalesce(
            F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX")),
            F.try_to_timestamp(zoned, F.lit("yyyyMMdd HHmmss[.SSSSSS]XXX")),
        ),
    )


def parse_timestamp(c: Column | str) -> Column:
    """An ISO 8601 cell as a UTC instant; other text (and impossible dates) null.

    The shape is checked with a regular expression first, then the cell is
    brought to one of two layouts (a missing time becomes midnight, a
    missing zone becomes UTC) and parsed strictly.  For many columns at
    once, :func:`mixlens.plans.ingest.type_export` runs the same steps as
    separate projections so each cell is cleaned and reshaped once.
    """
    t = clean_text(c)
    return timestamp_from_layout(t, with_utc_zone(timestamp_layout(t)))


def decimal_from_text(t: Column) -> Column:
    """Cleaned text as a double when it is a plain decimal; other text null."""
    return F.when(t.rlike(DECIMAL), t.try_cast("double"))


def parse_decimal(c: Column | str) -> Column:
    """A plain decimal cell as a double; other text null."""
    return decimal_from_text(clean_text(c))


def reads_as_boolean(t: Column) -> Column:
    return F.lower(t).isin(*BOOLEAN_WORDS)


def reads_as_double(t: Column) -> Column:
    return t.rlike(DECIMAL)


def reads_as_date(t: Column) -> Column:
    return t.rlike(DATE_ONLY) & F.try_to_date(t, "yyyy-MM-dd").isNotNull()


def reads_as_timestamp(t: Column) -> Column:
    return parse_timestamp(t).isNotNull()
