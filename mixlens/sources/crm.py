"""Parquet readers for the CRM tables.

Each reader takes the folder that holds the tables and returns a lazy
DataFrame; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_crm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CRM event log, one row per logged event; ``event_row`` gives file order."""
    return read_table(spark, data_dir, "crm_events")


def read_opp_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opportunity outcomes, one row per opportunity (ids may repeat)."""
    return read_table(spark, data_dir, "opp_info")


def read_export_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw CSV export of the log, every cell still text."""
    return read_table(spark, data_dir, "crm_export_text")
