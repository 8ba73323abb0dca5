"""Calendar helpers that give the same answer whatever the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from mixlens.functions.labels import na_text

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp; dates pass through unchanged."""
    c = _col(c)
    return F.date_from_unix_date(F.floor(F.unix_micros(c.cast("timestamp")) / _MICROS_PER_DAY).cast("int"))


def utc_year(c: Column | str) -> Column:
    """Calendar year of a date, or of a timestamp's UTC date."""
    return F.year(utc_date(c))


def year_at_least(c: Column | str, year: int) -> Column:
    """``c`` lies in UTC year ``year`` or later; null fails.

    Written as a comparison with a constant instant so that the predicate is
    pushed down to the Parquet scan.
    """
    return _col(c) >= F.lit(datetime(year, 1, 1, tzinfo=timezone.utc))


def year_quarter_label(d: Column | str) -> Column:
    """``2018Q3`` for a date; each missing part prints as ``NA``, giving ``NAQNA``."""
    d = _col(d)
    return F.concat(na_text(F.year(d)), F.lit("Q"), na_text(F.quarter(d)))


def quarter_label(d: Column | str) -> Column:
    """``Q3`` for a date, ``QNA`` for a missing one."""
    d = _col(d)
    return F.concat(F.lit("Q"), na_text(F.quarter(d)))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole days from ``start`` to ``end`` (dates); null if either is null."""
    return F.datediff(_col(end), _col(start))
