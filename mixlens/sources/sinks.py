"""Sinks that replace an output whole.

Every write goes to a new folder ``<root>/<name>/run=<run_id>``; Spark marks
it complete with ``_SUCCESS`` only when the job commits.  Readers take the
newest complete run, so a stop midway leaves the previous output current and
a rerun writes a fresh, whole copy.  Nothing is deleted: old runs stay until
the owner of the folder prunes them.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run_id() -> str:
    """A run id that sorts by start time."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def run_path(root: str, name: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{name}/run={run_id}"


def current_run(spark: SparkSession, root: str, name: str, before: str | None = None) -> str | None:
    """The newest complete run folder of output ``name``, or None; with ``before``, only run ids that sort before it count."""
    fs, base, jvm = _fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(base):
        return None
    runs = sorted(
        (s.getPath().getName() for s in fs.listStatus(base) if s.isDirectory() and s.getPath().getName().startswith("run=")),
        reverse=True,
    )
    for r in runs:
        if before is not None and r >= f"run={before}":
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{base.toString()}/{r}/_SUCCESS")):
            return f"{base.toString()}/{r}"
    return None


def write_table(df: DataFrame, root: str, name: str, run_id: str | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` as a new complete run of output ``name``; returns its folder."""
    path = run_path(root, name, run_id or new_run_id())
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def read_current(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete run of output ``name``."""
    path = current_run(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no complete run of {name} under {root}")
    return spark.read.format(fmt).load(path)


CSV_WRITE_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_export(df: DataFrame, root: str, name: str = "slicer_export", run_id: str | None = None) -> str:
    """Write ``df`` as a headed CSV folder, nulls printed as ``NA``."""
    path = run_path(root, name, run_id or new_run_id())
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def write_scorecards(card: DataFrame, root: str, max_days: int = 14, run_id: str | None = None) -> str:
    """One headed CSV per campaign year, rows sorted by ``n_camp`` descending.

    Files land under ``campaign_scorecard_<max_days>_days/run=<id>/campaign_yr=<year>/``,
    so the path names both the year and the timeliness limit.  The scorecard
    has one row per year and campaign type, so each year fits one task.
    """
    path = run_path(root, f"campaign_scorecard_{max_days}_days", run_id or new_run_id())
    ordered = card.repartition(F.col("campaign_yr")).sortWithinPartitions(
        F.col("campaign_yr"), F.desc("n_camp"), F.col("campaign_type").asc_nulls_last()
    )
    ordered.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).partitionBy("campaign_yr").csv(path)
    return path
