"""Competition ranks with missing values ranked apart.

A window partitioned by the ranking key sends every row of a key to one
task, so a key holding a large share of the rows (one opportunity with very
many contacts) would stall a single task.  These ranks are computed from
grouped counts instead: Spark combines the counts map-side, and the windows
run over the count table, with one row per distinct value or per block of
tie-break values, or over blocks of at most ``block`` rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Consecutive tie-break values that share one block when ranking rows
# without a value; a block holds at most this many rows of a key.
TIE_BREAK_BLOCK = 1 << 16


def _attach(df: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner-join ``table``'s other columns to ``df`` on ``on``, nulls equal."""
    renamed = {c: f"_on{i}" for i, c in enumerate(on)}
    right = table.withColumnsRenamed(renamed)
    cond = [df[c].eqNullSafe(right[k]) for c, k in renamed.items()]
    return df.join(right, cond, "inner").drop(*renamed.values())


def ranks_with_nulls_apart(
    df: DataFrame,
    ranks: Mapping[str, Sequence[str]],
    value: str,
    tie_break: str,
    block: int = TIE_BREAK_BLOCK,
) -> DataFrame:
    """Add one rank column per entry of ``ranks`` (name -> partition columns).

    Each rank is 1 + the number of rows in its partition with a smaller
    ``value``: equal values share the lowest rank (1, 1, 3).  Rows with a null
    ``value`` rank after every valued row, each on its own, in order of the
    integer ``tie_break`` (equal tie-breaks share a rank; a null tie-break
    comes first).  Partition keys compare nulls equal.  ``tie_break`` should
    be a non-null row id.

    Rows are counted per (all partition columns, value, block), where a block
    is ``block`` consecutive tie-breaks of rows without a value.  For each
    rank a running sum over its partition, ordered by value and then block,
    gives the number of rows before each (value, block); all are joined back at once,
    and a rank within the block, over at most ``block`` rows, finishes rows
    without a value.
    """
    v = F.col(value)
    all_keys = list(dict.fromkeys(k for keys in ranks.values() for k in keys))
    rows = df.withColumns(
        {
            "_b": F.when(v.isNull(), F.floor(F.col(tie_break) / F.lit(block))),
            "_solo": F.when(v.isNotNull(), F.col(tie_break)),
        }
    )
    counts = rows.groupBy(*all_keys, value, "_b").agg(F.count(F.lit(1)).alias("_n"))
    for name, keys in ranks.items():
        # Rows up to this value and block, less those that share both.
        through = Window.partitionBy(*keys).orderBy(v.asc_nulls_last(), F.col("_b").asc_nulls_first())
        level = Window.partitionBy(*keys, value, "_b")
        counts = counts.withColumn(f"_before_{name}", F.sum("_n").over(through) - F.sum("_n").over(level))
    out = _attach(rows, counts.drop("_n"), [*all_keys, value, "_b"])
    for name, keys in ranks.items():
        # Valued rows sit alone in their window partition (``_solo``); rows
        # without a value share one per block.
        in_block = F.rank().over(Window.partitionBy(*keys, "_b", "_solo").orderBy(tie_break))
        out = out.withColumn(name, (F.col(f"_before_{name}") + in_block).cast("int"))
    return out.select(*df.columns, *ranks)


def rank_with_nulls_apart(
    df: DataFrame, name: str, partition_by: Sequence[str], value: str, tie_break: str, block: int = TIE_BREAK_BLOCK
) -> DataFrame:
    """Add ``name``: a single rank of :func:`ranks_with_nulls_apart`."""
    return ranks_with_nulls_apart(df, {name: list(partition_by)}, value, tie_break, block)
