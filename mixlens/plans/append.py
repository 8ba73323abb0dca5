"""Adding the next raw export to the event log without repeating rows the log already holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.functions.parsing import clean_text
from mixlens.plans.ingest import type_export
from mixlens.schema import EVENT_LOG
from mixlens.sources.sinks import new_run_id, write_table

# Log columns that an export brings; the other two say where and when a row entered the log.
SHARED = tuple(c for c in EVENT_LOG if c not in ("event_row", "loaded_at"))


def new_export_rows(log: DataFrame, export: DataFrame) -> DataFrame:
    """Rows of a raw text ``export`` that ``log`` lacks, typed, with ``line_no``.

    A row is new if no log row equals it in all shared columns; nulls equal
    each other and case counts.  Of equal export rows the lowest ``line_no``
    stays.  Log texts are trimmed for the comparison, with empty and ``NA`` as null.
    Log and export are grouped together, so rows repeated very often shrink
    before the shuffle.
    """
    typed = type_export(export)
    text = {f.name for f in typed.schema if f.dataType.simpleString() == "string"}
    known = log.select(*[clean_text(c).alias(c) if c in text else F.col(c) for c in SHARED], F.lit(None).cast("bigint").alias("line_no"), F.lit(True).alias("known"))
    rows = known.unionByName(typed.select(*SHARED, F.col("line_no").cast("bigint").alias("line_no"), F.lit(False).alias("known")))
    found = rows.groupBy(*SHARED).agg(F.min("line_no").alias("line_no"), F.max("known").alias("known"))
    return found.filter(~F.col("known")).select("line_no", *SHARED)


def append_export(log: DataFrame, export: DataFrame, root: str) -> DataFrame:
    """Write ``log`` with the new rows of ``export`` as table ``event_log`` under ``root``; returns the new rows.

    New rows get an ``event_row`` above any in the log, rising with
    ``line_no``, and one ``loaded_at``.  The grown log is a new run of its table,
    current only once it is whole, and ``log`` itself is not changed.  So a
    run that stops midway can be repeated, and appending the same export to the
    grown log adds nothing.
    """
    spark, run = log.sparkSession, new_run_id()
    last = log.agg(F.coalesce(F.max("event_row"), F.lit(0))).first()[0]
    lowest = export.agg(F.min(F.col("line_no").cast("bigint"))).first()[0] or 0
    now = spark.range(1).select(F.current_timestamp()).first()[0]
    added = new_export_rows(log, export).withColumns(
        {"event_row": F.col("line_no") - F.lit(lowest) + F.lit(last + 1), "loaded_at": F.lit(now)}
    )
    added = spark.read.parquet(write_table(added.select("line_no", *EVENT_LOG), root, "added_rows", run))
    write_table(log.select(*EVENT_LOG).unionByName(added.select(*EVENT_LOG)), root, "event_log", run)
    return added
