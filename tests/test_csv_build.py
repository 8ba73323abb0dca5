"""The build from a CSV export gives the same outputs as one from typed tables, whatever the file's splits."""

from __future__ import annotations

import os

import duckdb
import pytest

from mixlens import jobs
from mixlens.functions.parsing import clean_text
from mixlens.plans import ingest, refresh
from mixlens.plans.result_sql import RESULT_SQL
from mixlens.sources import read_export_text, read_opp_info
from mixlens.sources.sinks import current_run, read_current
from tests.compare import compare


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outputs_match_sql_over_the_typed_log(spark, data_root, scratch, folder):
    rows = jobs.csv_attribution_build(spark, f"{data_root}/{folder}", scratch)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW opp_info AS FROM '{data_root}/{folder}/opp_info.parquet'")
    typed = current_run(spark, scratch, "event_log").removeprefix("file:")
    con.execute(f"CREATE VIEW crm_events AS SELECT line_no AS event_row, NULL AS loaded_at, * EXCLUDE (line_no) FROM '{typed}/*.parquet'")
    duck = con.execute(RESULT_SQL["slicer_export"])
    assert rows.columns == [c[0] for c in duck.description]
    assert compare(rows.collect(), duck.fetchall()) is None
    mix = read_current(spark, scratch, "campaign_mix").drop("touch_row")
    assert compare(mix.collect(), con.execute(RESULT_SQL["campaign_mix"]).fetchall()) is None
    card = con.execute(RESULT_SQL["campaign_scorecard"]).fetchall()
    assert len(card) == read_current(spark, scratch, "published").filter("output = 'campaign_scorecard'").first().n_rows
    assert rows.count() == read_current(spark, scratch, "published").filter("output = 'slicer_export'").first().n_rows


@pytest.fixture()
def small_splits(spark):
    """CSV files are read in splits of 4 KB."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    for n in names:
        spark.conf.set(n, "4096")
    yield
    for n, value in zip(names, before):
        spark.conf.set(n, value)


def _csv_of_export(spark, data_root, path, parts, with_number):
    """The export written as headed CSV in line order; nothing else tells the order unless ``with_number``."""
    text = read_export_text(spark, f"{data_root}/sf0.001").orderBy("line_no")
    text = text.repartition(parts) if with_number else text.coalesce(1)
    text = text if with_number else text.drop("line_no")
    text.write.option("header", "true").option("escape", '"').option("emptyValue", "").csv(path)


def test_line_numbers_hold_across_splits(spark, data_root, scratch, small_splits):
    _csv_of_export(spark, data_root, f"{scratch}/csv", 1, False)
    raw = ingest.read_export_csv(spark, f"{scratch}/csv")
    assert raw.select("_start").distinct().count() > 5
    raw.repartition(7).write.parquet(f"{scratch}/landed")
    numbered = ingest.with_line_numbers(spark.read.parquet(f"{scratch}/landed"))
    contact = clean_text("contact_id").alias("contact_id")
    expected = [r.contact_id for r in read_export_text(spark, f"{data_root}/sf0.001").orderBy("line_no").select(contact).collect()]
    got = numbered.orderBy("line_no").select("line_no", contact).collect()
    assert [r.line_no for r in got] == list(range(1, len(expected) + 1))
    assert [r.contact_id for r in got] == expected


@pytest.mark.parametrize("with_number", [False, True])
def test_csv_folder_gives_the_rows_of_the_text_table(spark, data_root, scratch, small_splits, with_number):
    folder = f"{data_root}/sf0.001"
    _csv_of_export(spark, data_root, f"{scratch}/csv", 5, with_number)
    got = refresh.build_from_csv(spark, f"{scratch}/csv", read_opp_info(spark, folder), f"{scratch}/a")
    expected = jobs.csv_attribution_build(spark, folder, f"{scratch}/b").collect()
    assert expected and compare(got.collect(), expected) is None
    assert {"event_log", "campaign_mix", "slicer_export", "campaign_scorecard_14_days", "published"} <= set(os.listdir(f"{scratch}/a"))
