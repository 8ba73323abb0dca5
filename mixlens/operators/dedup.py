"""Keep the first whole row of each key.

The first row is the one with the smallest ordering key.  It is found with a
grouped ``min_by`` rather than a window, so Spark combines rows map-side
before the shuffle: a key holding a large share of the rows sends one partial
result per task instead of all its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc_nulls_last_key(*cols: Column | str) -> list[Column]:
    """Ordering fields that sort each column ascending with nulls last."""
    out: list[Column] = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        out.extend([c.isNull(), c])
    return out


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per distinct ``keys`` (nulls equal): the row with the smallest ``order_by``.

    ``order_by`` fields compare left to right; a null field sorts first, so
    wrap nullable fields with :func:`asc_nulls_last_key` when nulls must lose.
    Ties on the whole order may mix values of the tied rows, so the order must
    end in a column that tells rows apart.  Column order is preserved.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order = F.struct(*[(F.col(o) if isinstance(o, str) else o).alias(f"o{i}") for i, o in enumerate(order_by)])
    if not others:
        return df.select(*keys).distinct()
    # One aggregate per column, so that Spark leaves out those that nobody reads.
    firsts = df.withColumn("_order", order).groupBy(*keys).agg(*[F.min_by(c, "_order").alias(c) for c in others])
    return firsts.select(*df.columns)
