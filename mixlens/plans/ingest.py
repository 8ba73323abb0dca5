"""Reading the raw CSV export of the CRM log.

The export is all text.  :func:`type_export` types the declared columns by
name (never by position, since the export's column order differs from the
log's) and keeps unknown columns as trimmed text.  :func:`parse_failures`
counts, per column, the non-missing cells that did not parse, and
:func:`infer_column_types` guesses a type for each undeclared column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixlens.functions.parsing import (
    clean_text,
    decimal_from_text,
    reads_as_boolean,
    reads_as_date,
    reads_as_double,
    timestamp_from_layout,
    timestamp_layout,
    with_utc_zone,
)
from mixlens.schema import (
    EVENT_LOG,
    EXPORT_DECLARED_DOUBLES,
    EXPORT_DECLARED_STRINGS,
    EXPORT_DECLARED_TIMESTAMPS,
    INGEST_TIMESTAMPS,
)

def read_export_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a headed CSV export with every cell as text.

    ``multiline`` allows quoted line breaks, at the price of reading each file
    in one task.  Columns ``_file``, ``_start`` and ``_at`` tell each row's
    file, split of the file, and place in it; see :func:`with_line_numbers`.
    """
    reader = spark.read.option("header", "true").option("escape", '"').option("inferSchema", "false")
    reader = reader.option("multiLine", "true" if multiline else "false")
    place = {"_file": F.col("_metadata.file_path"), "_start": F.col("_metadata.file_block_start"), "_at": F.monotonically_increasing_id()}
    return reader.csv(path).withColumns(place)


def with_line_numbers(landed: DataFrame, key: str = "line_no") -> DataFrame:
    """Number the rows of a CSV export from 1 in the order of its files and lines.

    ``landed`` holds rows of :func:`read_export_csv` written to a table, so
    that their places are fixed.  Splits of a file are read in parallel; each
    row's number is the count of rows in earlier splits plus its place in its
    own.  An export that brings a column ``key`` keeps those numbers instead.
    """
    place = ["_file", "_start", "_at"]
    if key in landed.columns:
        return landed.withColumn(key, clean_text(key).cast("bigint")).drop(*place)
    splits = landed.groupBy("_file", "_start").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_file", "_start", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    numbered = landed.join(splits, ["_file", "_start"])
    return numbered.select((F.col("_at") + F.col("_shift")).alias(key), *[c for c in landed.columns if c not in place])


def _cleaned(raw: DataFrame, key: str | None) -> DataFrame:
    """Every column but ``key`` trimmed, with empty and ``NA`` cells null."""
    return raw.select(*[F.col(c) if c == key else clean_text(c).alias(c) for c in raw.columns])


def _with_layouts(clean: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``_z<i>``: the zoned timestamp layout of each column in ``cols``.

    Layout and zone are separate projections, each referring to the one
    before more than once, so Catalyst keeps them apart and every cell is
    reshaped once instead of once per reference in a single expression.
    """
    out = clean.withColumns({f"_u{i}": timestamp_layout(F.col(c)) for i, c in enumerate(cols)})
    out = out.withColumns({f"_z{i}": with_utc_zone(F.col(f"_u{i}")) for i in range(len(cols))})
    return out.drop(*[f"_u{i}" for i in range(len(cols))])


def _timestamp_columns(raw: DataFrame, key: str) -> list[str]:
    return [c for c in raw.columns if c != key and c in INGEST_TIMESTAMPS]


def _typed_column(c: str, ts: list[str]) -> F.Column:
    if c in ts:
        return timestamp_from_layout(F.col(c), F.col(f"_z{ts.index(c)}")).alias(c)
    if c in EXPORT_DECLARED_DOUBLES:
        return decimal_from_text(F.col(c)).alias(c)
    return F.col(c)


def type_export(raw: DataFrame, key: str = "line_no") -> DataFrame:
    """One typed row per export row; unreadable cells become null, no row is dropped."""
    ts = _timestamp_columns(raw, key)
    staged = _with_layouts(_cleaned(raw, key), ts)
    return staged.select(*[F.col(c) if c == key else _typed_column(c, ts) for c in raw.columns])


def as_event_log(typed: DataFrame, key: str = "line_no") -> DataFrame:
    """A typed export under the log's column names, its line number serving as ``event_row``."""
    return typed.withColumnRenamed(key, "event_row").select(*[c for c in EVENT_LOG if c == "event_row" or c in typed.columns])


def parse_failures(raw: DataFrame, key: str = "line_no") -> DataFrame:
    """Per typed column: non-missing cells and how many of them failed to parse."""
    cols = [c for c in raw.columns if c in INGEST_TIMESTAMPS or c in EXPORT_DECLARED_DOUBLES]
    ts = _timestamp_columns(raw, key)
    staged = _with_layouts(_cleaned(raw, key), ts)
    flags = staged.select(
        *[F.col(c).isNotNull().alias(f"p_{c}") for c in cols],
        *[_typed_column(c, ts).isNull().alias(f"n_{c}") for c in cols],
    )
    one = flags.agg(
        *[F.count_if(F.col(f"p_{c}")).alias(f"p_{c}") for c in cols],
        *[F.count_if(F.col(f"p_{c}") & F.col(f"n_{c}")).alias(f"f_{c}") for c in cols],
    )
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"p_{c}").alias("n_present"), F.col(f"f_{c}").alias("n_failed"))
        for c in cols
    ]))
    return one.select(rows.alias("r")).select("r.*")


DECLARED = set(EXPORT_DECLARED_STRINGS) | set(EXPORT_DECLARED_DOUBLES) | set(EXPORT_DECLARED_TIMESTAMPS)


def infer_column_types(raw: DataFrame, key: str = "line_no") -> DataFrame:
    """A type for each undeclared column: the first of boolean, double, date, timestamp, string
    that reads every non-missing cell.  A column with no value reads as boolean.
    """
    cols = [c for c in raw.columns if c != key and c not in DECLARED]
    checks = [("boolean", reads_as_boolean), ("double", reads_as_double), ("date", reads_as_date),
              ("timestamp", None)]
    staged = _with_layouts(_cleaned(raw.select(*cols), None), cols)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        t = F.col(c)
        aggs.append(F.count_if(t.isNull()).alias(f"m{i}"))
        for kind, test in checks:
            ok = timestamp_from_layout(t, F.col(f"_z{i}")).isNotNull() if test is None else test(t)
            aggs.append(F.count_if(t.isNotNull() & ~F.coalesce(ok, F.lit(False))).alias(f"{kind}{i}"))
    one = staged.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        kind = F.lit("string")
        for name, _ in reversed(checks):
            kind = F.when(F.col(f"{name}{i}") == 0, F.lit(name)).otherwise(kind)
        rows.append(F.struct(F.lit(c).alias("column_name"), kind.alias("inferred_type"),
                             F.col(f"m{i}").alias("n_missing"), F.col("_n").alias("n_cells")))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
