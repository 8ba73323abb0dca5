"""The end-to-end refresh: attribution table, flat export and yearly scorecards.

All outputs of a refresh share one run id.  A marker table, written last, names
the run that readers take, so the outputs change together: a refresh that stops
midway leaves the previous set current, and a rerun writes a whole new one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.plans import attribute as att
from mixlens.plans import ingest
from mixlens.plans import outcomes as oc
from mixlens.plans import prepare as prep
from mixlens.plans import reports as rep
from mixlens.rules import DEFAULT_RULES, Rules
from mixlens.schema import SLICER
from mixlens.sources.sinks import (
    current_run,
    new_run_id,
    read_current,
    run_path,
    write_csv_export,
    write_scorecards,
    write_table,
)

MARKER = "published"


def attribution_refresh(
    spark: SparkSession,
    log: DataFrame,
    opp_info: DataFrame,
    root: str,
    rules: Rules = DEFAULT_RULES,
    run: str | None = None,
    keep_outcomes: bool = False,
) -> DataFrame:
    """Write ``campaign_mix``, ``slicer_export`` and the per-year scorecards under ``root``.

    With ``keep_outcomes`` the outcome rows of attributed opportunities are
    written first, as table ``outcomes``, so that a database is asked for them
    only once.  Returns one row per written output with its row count, read
    back from what was written.
    """
    run = run or new_run_id()
    mix = att.campaign_mix(prep.touches(log, rules), prep.opp_contacts(log, rules))
    stored = spark.read.parquet(write_table(mix, root, "campaign_mix", run))
    if keep_outcomes:
        opp_info = spark.read.parquet(write_table(oc.outcome_lookup(stored, opp_info), root, "outcomes", run))
    export = oc.slicer(stored, opp_info, rules).select(*SLICER)
    card = rep.campaign_scorecard(oc.qualified(stored, opp_info, rules), rules.scorecard_years)
    csv = spark.read.option("header", "true")
    parts = {
        "campaign_mix": stored,
        "slicer_export": csv.schema(export.schema).csv(write_csv_export(export, root, "slicer_export", run)),
        "campaign_scorecard": csv.schema(card.schema).csv(write_scorecards(card, root, rules.max_days, run)),
    }
    counts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("output"), "n_rows", F.lit(run).alias("run_id"))
        for name, df in parts.items()
    ]
    write_table(reduce(DataFrame.unionByName, counts), root, MARKER, run)
    return read_current(spark, root, MARKER).select("output", "n_rows")


def build_from_export(
    spark: SparkSession, export: DataFrame, opp_info: DataFrame, root: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """From the raw text export to every output, all under ``root`` with one run id.

    ``export`` holds one text row per exported event and its ``line_no``.
    Written are the typed log (``event_log``), the outcomes of attributed
    opportunities and the outputs of :func:`attribution_refresh`.  Returns the
    rows of the flat export.
    """
    run = new_run_id()
    typed = spark.read.parquet(write_table(ingest.type_export(export), root, "event_log", run))
    attribution_refresh(spark, ingest.as_event_log(typed), opp_info, root, rules, run, keep_outcomes=True)
    mix, outcomes = (spark.read.parquet(run_path(root, name, run)) for name in ("campaign_mix", "outcomes"))
    return oc.slicer(mix, outcomes, rules).select(*SLICER)


def build_from_csv(
    spark: SparkSession, path: str, opp_info: DataFrame, root: str, rules: Rules = DEFAULT_RULES, multiline: bool = False
) -> DataFrame:
    """:func:`build_from_export` for a headed CSV file or folder, whose line order decides first rows.

    The text is written once as table ``raw_export``, which fixes each line's
    place and saves reading the CSV again.
    """
    landed = spark.read.parquet(write_table(ingest.read_export_csv(spark, path, multiline), root, "raw_export"))
    return build_from_export(spark, ingest.with_line_numbers(landed), opp_info, root, rules)


def published_run(spark: SparkSession, root: str) -> str | None:
    """Id of the newest complete refresh under ``root``, whose outputs belong together."""
    path = current_run(spark, root, MARKER)
    return path.rpartition("run=")[2] if path else None
