"""Shares of a total over already aggregated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def share_of_total(counts: DataFrame, col: str = "n", name: str = "pct", total: int | None = None) -> DataFrame:
    """Add ``name = col / sum(col)``, a fraction from 0 to 1.

    ``counts`` should be the small table of a grouped step.  The total is taken
    from its rows, so what they were counted from is read once.
    """
    den = F.lit(float(total)) if total is not None else F.sum(col).over(Window.partitionBy())
    return counts.withColumn(name, F.try_divide(F.col(col).cast("double"), den.cast("double")))
