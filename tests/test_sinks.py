"""Sinks write whole outputs, CSV round trips keep values, and refresh tolerates a stopped run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mixlens import jobs
from mixlens.plans import refresh
from mixlens.plans.refresh import attribution_refresh
from mixlens.sources import fetch_by_keys, read_crm_events, read_opp_info
from mixlens.sources.crm import read_table
from mixlens.sources.sinks import current_run, read_current, write_csv_export, write_scorecards, write_table


def test_csv_export_round_trip(spark, scratch):
    # Made-up rows with a null, an empty string and padded text.
    df = spark.createDataFrame([("a", None, 1.5), ("", " padded ", None)], "s string, t string, x double")
    path = write_csv_export(df, scratch, "export")
    back = spark.read.option("header", "true").option("nullValue", "NA").schema(df.schema).csv(path)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "NA" in text


def test_scorecards_one_sorted_file_per_year(spark, scratch, data_root):
    card = jobs.campaign_scorecard(spark, f"{data_root}/sf0.01")
    path = write_scorecards(card, scratch, 14)
    assert "campaign_scorecard_14_days" in path
    years = sorted(d for d in os.listdir(path) if d.startswith("campaign_yr="))
    assert years == ["campaign_yr=2018", "campaign_yr=2019"]
    for y in years:
        files = [f for f in os.listdir(os.path.join(path, y)) if f.endswith(".csv")]
        assert len(files) == 1
        rows = spark.read.option("header", "true").option("inferSchema", "true").csv(os.path.join(path, y, files[0])).collect()
        n_camp = [r.n_camp for r in rows]
        assert n_camp == sorted(n_camp, reverse=True)


def test_incomplete_run_is_ignored(spark, scratch):
    df = spark.range(5)
    done = write_table(df, scratch, "t", "20000101T000000000000-aaaaaaaa")
    os.makedirs(os.path.join(scratch, "t", "run=29990101T000000000000-bbbbbbbb"))
    assert current_run(spark, scratch, "t").endswith(os.path.basename(done))
    assert read_current(spark, scratch, "t").count() == 5


def test_refresh_twice_gives_same_counts(spark, scratch, data_root):
    folder = f"{data_root}/sf0.001"
    log, info = read_crm_events(spark, folder), read_opp_info(spark, folder)
    first = {r.output: r.n_rows for r in attribution_refresh(spark, log, info, scratch).collect()}
    second = {r.output: r.n_rows for r in attribution_refresh(spark, log, info, scratch).collect()}
    assert first == second
    assert first["campaign_mix"] == jobs.campaign_mix(spark, folder).count()
    assert first["slicer_export"] == jobs.slicer_export(spark, folder).count()
    assert first["campaign_scorecard"] == jobs.campaign_scorecard(spark, folder).count()


def test_stopped_refresh_leaves_the_old_set(spark, scratch, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    log, info = read_crm_events(spark, folder), read_opp_info(spark, folder)
    attribution_refresh(spark, log, info, scratch)
    before = refresh.published_run(spark, scratch)
    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(refresh, "write_csv_export", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        attribution_refresh(spark, log, info, scratch)
    assert refresh.published_run(spark, scratch) == before
    attribution_refresh(spark, log, info, scratch)
    assert refresh.published_run(spark, scratch) > before


def test_refresh_of_an_empty_log(spark, scratch, data_root):
    log, info = read_crm_events(spark, f"{data_root}/sf0.001"), read_opp_info(spark, f"{data_root}/sf0.001")
    rows = attribution_refresh(spark, log.limit(0), info, scratch).collect()
    assert sorted((r.output, r.n_rows) for r in rows) == [("campaign_mix", 0), ("campaign_scorecard", 0), ("slicer_export", 0)]


def test_written_reports_hold_the_rows(spark, scratch, data_root):
    folder = f"{data_root}/sf0.001"
    export = jobs.slicer_export(spark, folder, scratch)
    csv = spark.read.option("header", True).csv(current_run(spark, scratch, "slicer_export"))
    key = ["contact_id", "opp_id", "campaign_id", "stage_name"]
    text = lambda df: sorted(tuple(v or "NA" for v in r) for r in df.select(*key).collect())
    assert csv.columns == export.columns and text(csv) == text(export)
    card = jobs.campaign_scorecard(spark, folder, scratch)
    csv = spark.read.option("header", True).csv(current_run(spark, scratch, "campaign_scorecard_14_days"))
    assert sorted((int(r.campaign_yr), int(r.n_camp)) for r in csv.collect()) == sorted((r.campaign_yr, r.n_camp) for r in card.collect())


def test_unreadable_cells_are_reported(spark, scratch, data_root):
    raw = read_table(spark, f"{data_root}/sf0.001", "crm_export_text")
    # Cells made up for the test: two unreadable amounts and one impossible date.
    cells = raw.limit(4).withColumns({"opp_amount": F.element_at(F.array(*map(F.lit, ["12", "n/a", "EUR 5", "NA"])), F.row_number().over(Window.orderBy("line_no"))), "event_date": F.lit("2019-13-45")})
    cells.write.parquet(f"{scratch}/crm_export_text.parquet")
    typed = jobs.event_log_ingest(spark, scratch, f"{scratch}/out")
    assert sorted(r.opp_amount or 0 for r in typed.collect()) == [0, 0, 0, 12.0]
    report = {r[0]: r.n_failed for r in read_current(spark, f"{scratch}/out", "parse_failures").collect()}
    assert report["opp_amount"] == 2 and report["event_date"] == 4


def test_fetch_by_keys_in_database_and_by_join(spark, data_root):
    folder = f"{data_root}/sf0.001"
    expected = jobs.outcome_lookup(spark, folder)
    info, keys = read_opp_info(spark, folder).select(*expected.columns), jobs.attributed_opp_ids(spark, folder)
    rows = sorted(map(str, expected.collect()))
    for in_database in (True, False):
        assert sorted(map(str, fetch_by_keys(info, keys, in_database=in_database).collect())) == rows
        assert fetch_by_keys(info, keys.filter(F.lit(False)), in_database=in_database).count() == 0
