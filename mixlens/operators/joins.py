"""Left joins whose rows with a null key neither match nor pile into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_on_nonnull_key(
    left: DataFrame, right: DataFrame, key: str, right_key: str | None = None, salt: str | None = None
) -> DataFrame:
    """``left`` left-joined to ``right`` on ``left[key] = right[right_key]``.

    Rows whose key is null cannot match, but hash partitioning would send all
    of them to one task.  They are joined on ``(coalesce(key, salt), is_null)``
    instead: the flag keeps them from matching anything and the salt (a
    column of ``left`` that varies from row to row, such as the row's log
    position) spreads them over partitions.  One join, one pass over ``left``.
    Output columns: ``left``'s, then ``right``'s except its key.
    """
    right_key = right_key or key
    right_cols = [c for c in right.columns if c != right_key]
    k = F.col(key).cast("string")
    spread = F.concat(F.lit("~"), F.col(salt).cast("string")) if salt else F.lit("~")
    lhs = left.withColumns({"_jk": F.coalesce(k, spread), "_jn": F.col(key).isNull()})
    rhs = right.filter(F.col(right_key).isNotNull()).select(
        F.col(right_key).cast("string").alias("_jk"), F.lit(False).alias("_jn"), *right_cols
    )
    return lhs.join(rhs, on=["_jk", "_jn"], how="left").select(*left.columns, *right_cols)
