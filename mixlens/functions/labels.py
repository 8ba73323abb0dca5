"""Labels, buckets and flags attached to attribution rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from mixlens.rules import (
    CONVERSION_LAG_BOUNDS,
    CONVERSION_LAG_LABELS,
    DEFAULT_RULES,
    MISSING_LABEL,
    TOUCH_LAG_BOUNDS,
    TOUCH_LAG_LABELS,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_text(c: Column | str) -> Column:
    """Text of a value, with a missing value printed as ``NA``."""
    return F.coalesce(_col(c).cast("string"), F.lit("NA"))


def bucket(c: Column | str, bounds: Sequence[int], labels: Sequence[str]) -> Column:
    """Right-closed bins: ``labels[i]`` when ``c <= bounds[i]``, the last label above.

    The first bin is open below, so negative values fall into it; null stays null.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one more label than bounds")
    c = _col(c)
    expr = F.when(c <= bounds[0], F.lit(labels[0]))
    for bound, label in zip(bounds[1:], labels[1:-1]):
        expr = expr.when(c <= bound, F.lit(label))
    return expr.when(c > bounds[-1], F.lit(labels[-1]))


def conversion_lag_bucket(c: Column | str) -> Column:
    """Bucket of the days from opportunity creation to contact conversion."""
    return bucket(c, CONVERSION_LAG_BOUNDS, CONVERSION_LAG_LABELS)


def touch_lag_bucket(c: Column | str) -> Column:
    """Bucket of the days from a campaign touch to conversion or creation."""
    return bucket(c, TOUCH_LAG_BOUNDS, TOUCH_LAG_LABELS)


def label_missing(c: Column | str, label: str = MISSING_LABEL) -> Column:
    """Name the null bucket."""
    return F.coalesce(_col(c), F.lit(label))


def larger_lag(a: Column | str, b: Column | str) -> Column:
    """The larger of two lags, null when either is null."""
    a, b = _col(a), _col(b)
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(a, b))


def rank_label(account_type: Column | str, rank: Column | str) -> Column:
    """``Customer 1``; a missing account type prints as ``NA 1``."""
    return F.concat(na_text(account_type), F.lit(" "), na_text(rank))


def opp_status(
    stage: Column | str,
    won: str = DEFAULT_RULES.won_stage,
    lost: Sequence[str] = DEFAULT_RULES.lost_stages,
) -> Column:
    """``Closed Won``, ``Closed Lost/Other`` or ``Open``; exact text match, null is open."""
    stage = _col(stage)
    return (
        F.when(stage == won, F.lit("Closed Won"))
        .when(stage.isin(*lost), F.lit("Closed Lost/Other"))
        .otherwise(F.lit("Open"))
    )


def alliance_flag(resell: Column | str) -> Column:
    """``No Alliance`` when no reseller is recorded, else ``Alliance`` (empty text included)."""
    return F.when(_col(resell).isNull(), F.lit("No Alliance")).otherwise(F.lit("Alliance"))
