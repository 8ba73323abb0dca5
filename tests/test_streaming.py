"""Incremental jobs end where the batch build ends, across late rows, restarts and replays."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from mixlens import jobs
from mixlens.sources.buckets import latest_version, read_buckets
from mixlens.sources.sinks import current_run
from mixlens.plans import attribute as att
from mixlens.plans import prepare as prep
from mixlens.schema import CAMPAIGN_MIX, OPP_CONTACTS
from mixlens.streaming.incremental import IncrementalAttribution, TouchCountsStream, log_stream, run_to_completion
from tests.golden import log_frame


@pytest.fixture(scope="module")
def arrival_files(data_root):
    """The sf0.001 log split into four files in load order, so later files hold late rows."""
    table = pq.read_table(f"{data_root}/sf0.001/crm_events.parquet").sort_by("loaded_at")
    folder = tempfile.mkdtemp(prefix="mixlens-arrivals-")
    step = (table.num_rows + 3) // 4
    paths = []
    for i in range(4):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return f"{data_root}/sf0.001", paths


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_attribution_survives_restart(spark, arrival_files):
    batch_dir, paths = arrival_files
    schema = jobs.read_crm_events(spark, batch_dir).schema
    source = tempfile.mkdtemp(prefix="mixlens-source-")
    root = tempfile.mkdtemp(prefix="mixlens-stream-")
    for p in paths[:2]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    job = IncrementalAttribution(root, buckets=4)
    run_to_completion(job.start(log_stream(spark, source, schema, max_files_per_trigger=1)))
    # A new query on the same checkpoint resumes after the two files already processed.
    for p in paths[2:]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    run_to_completion(IncrementalAttribution(root, buckets=4).start(log_stream(spark, source, schema, max_files_per_trigger=1)))
    assert _same(read_buckets(spark, root, "campaign_mix"), jobs.campaign_mix(spark, batch_dir))
    assert _same(read_buckets(spark, root, "opp_contacts"), jobs.opp_contacts(spark, batch_dir))


def test_replayed_batch_changes_nothing(spark, arrival_files):
    batch_dir, paths = arrival_files
    root = tempfile.mkdtemp(prefix="mixlens-replay-")
    job = IncrementalAttribution(root, buckets=4)
    for i, p in enumerate(paths):
        job.process_batch(spark.read.parquet(p), i)
    before = current_run(spark, root, "campaign_mix")
    job.process_batch(spark.read.parquet(paths[-1]), len(paths) - 1)
    assert current_run(spark, root, "campaign_mix") > before
    assert _same(read_buckets(spark, root, "campaign_mix"), jobs.campaign_mix(spark, batch_dir))


def test_small_batch_leaves_other_buckets(spark, scratch):
    # Made-up log: many contacts convert; then one more touch arrives, and one earlier conversion.
    rows = [(i, "campaign as contact", "2019-01-01", None, f"C{i}", "K1", "Email", None, None, None, "Customer") for i in range(100)]
    rows += [(100 + i, "converted to opportunity", "2019-01-05", None, f"C{i}", None, None, f"O{i // 2}", 1.0, "2019-01-05", "Customer") for i in range(100)]
    late = [(300, "campaign as contact", "2019-01-02", None, "C1", "K2", "Email", None, None, None, "Customer"),
            (-1, "converted to opportunity", "2019-01-09", None, "C2", None, None, "O1", 1.0, "2019-01-05", "Customer")]
    job = IncrementalAttribution(scratch, buckets=16)
    job.process_batch(log_frame(spark, rows), 0)
    tables = ("state_conversions", "opp_contacts", "state_touches", "campaign_mix")
    before = {t: latest_version(spark, scratch, t).folders for t in tables}
    job.process_batch(log_frame(spark, late), 1)
    after = {t: latest_version(spark, scratch, t).folders for t in tables}
    changed = {t: sum(before[t].get(b) != path for b, path in after[t].items()) for t in tables}
    # C3 shares the opportunity of C2 and now ranks before it, so up to three contacts are linked again.
    assert changed["state_conversions"] == changed["opp_contacts"] == changed["state_touches"] == 1
    assert 1 <= changed["campaign_mix"] <= 3 < len(before["campaign_mix"])
    log = log_frame(spark, rows + late)
    pairs = prep.opp_contacts(log)
    assert _same(read_buckets(spark, scratch, "opp_contacts"), pairs.select(*OPP_CONTACTS))
    assert _same(read_buckets(spark, scratch, "campaign_mix"), att.campaign_mix(prep.touches(log), pairs).select(*CAMPAIGN_MIX))


def test_batch_without_rows_to_keep(spark, scratch):
    job = IncrementalAttribution(scratch, buckets=16)
    job.process_batch(log_frame(spark, []), 0)
    assert read_buckets(spark, scratch, "campaign_mix").count() == read_buckets(spark, scratch, "opp_contacts").count() == 0
    job.process_batch(log_frame(spark), 1)
    assert _same(read_buckets(spark, scratch, "opp_contacts"), prep.opp_contacts(log_frame(spark)).select(*OPP_CONTACTS))


def test_touch_counts_with_replay(spark, arrival_files):
    batch_dir, paths = arrival_files
    root = tempfile.mkdtemp(prefix="mixlens-counts-")
    job = TouchCountsStream(root, buckets=4)
    for i, p in enumerate(paths):
        job.process_batch(spark.read.parquet(p), i)
    job.process_batch(spark.read.parquet(paths[-1]), len(paths) - 1)
    got = read_buckets(spark, root, "touch_counts")
    from pyspark.sql import functions as F
    from mixlens.functions import utc_date
    log = jobs.read_crm_events(spark, batch_dir).filter("campaign_id IS NOT NULL AND event_date IS NOT NULL")
    exact = log.groupBy("campaign_id", utc_date("event_date").alias("event_day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("contact_id").alias("n_contacts"),
        F.count_distinct("lead_id").alias("n_leads"))
    assert _same(got.select(*exact.columns), exact)


@pytest.mark.parametrize("one_file", [True, False])
def test_jobs_read_the_whole_log_and_resume(spark, arrival_files, scratch, one_file):
    _, paths = arrival_files
    table = os.path.join(scratch, "crm_events.parquet")
    if one_file:
        os.link(paths[0], table)
    else:
        os.makedirs(table)
        for i, p in enumerate(paths[:2]):
            os.link(p, os.path.join(table, f"part-{i:05d}.parquet"))
    assert _same(jobs.campaign_mix_incremental(spark, scratch), jobs.campaign_mix(spark, scratch))
    if not one_file:
        os.link(paths[2], os.path.join(table, "part-00002.parquet"))
        assert _same(jobs.campaign_mix_incremental(spark, scratch), jobs.campaign_mix(spark, scratch))
