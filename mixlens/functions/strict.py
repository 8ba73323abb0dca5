"""Aggregates with the null rules of the attribution reports.

Report totals treat a missing amount as unknown rather than zero: a sum with
any null input is null, while a sum over no rows is 0.  Distinct counts treat
a missing id as one more value, because a person without a lead id is still
one member of a campaign.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(x: Column | str) -> Column:
    """Sum that is null if any input is null and 0 over no rows."""
    x = _col(x)
    return F.when(F.count(F.lit(1)) == F.count(x), F.coalesce(F.sum(x), F.lit(0.0)))


def strict_sum_where(x: Column | str, cond: Column) -> Column:
    """Sum of ``x`` over rows where ``cond`` holds.

    Null if ``cond`` is null on any row, or if ``x`` is null on a row where it
    holds; 0 when no row matches.
    """
    x = _col(x)
    unknown = F.count_if(cond.isNull()) + F.count_if(F.coalesce(cond, F.lit(False)) & x.isNull())
    return F.when(unknown == 0, F.coalesce(F.sum(F.when(cond, x)), F.lit(0.0)))


def count_distinct_with_null(c: Column | str) -> Column:
    """Number of distinct values, counting null as one more value when present."""
    c = _col(c)
    has_null = F.coalesce(F.max(F.when(c.isNull(), F.lit(1)).otherwise(F.lit(0))), F.lit(0))
    return F.count_distinct(c) + has_null.cast("bigint")


def ratio(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """``num / den / scale`` as a double; null when a part is null or ``den`` is 0."""
    q = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return q if scale == 1.0 else q / F.lit(float(scale))
