"""Appending an export adds each row that the log lacks, once."""

from __future__ import annotations

from pyspark.sql import functions as F

from mixlens import jobs
from mixlens.plans.append import SHARED, append_export, new_export_rows
from mixlens.plans.ingest import type_export
from mixlens.schema import EVENT_LOG
from mixlens.sources import read_crm_events, read_export_text
from mixlens.sources.sinks import read_current


def test_new_rows_match_a_plain_comparison(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    log, export = read_crm_events(spark, folder), read_export_text(spark, folder)
    added = jobs.export_append(spark, folder, scratch)
    assert added.columns == ["line_no", *EVENT_LOG]

    def cells(row):
        clean = lambda v: None if isinstance(v, str) and v.strip() in ("", "NA") else v.strip() if isinstance(v, str) else v
        return tuple(clean(row[c]) for c in SHARED)

    known = {cells(r) for r in log.select(*SHARED).toLocalIterator()}
    expected = {}
    for r in sorted(type_export(export).collect(), key=lambda r: r["line_no"]):
        if cells(r) not in known:
            expected.setdefault(cells(r), r["line_no"])
    rows = sorted(added.collect(), key=lambda r: r["line_no"])
    assert rows and {cells(r): r["line_no"] for r in rows} == expected and len(rows) == len(expected)
    last = log.agg(F.max("event_row")).first()[0]
    numbers = [r["event_row"] for r in rows]
    assert numbers[0] > last and numbers == sorted(set(numbers))
    assert len({r["loaded_at"] for r in rows}) == 1 and rows[0]["loaded_at"] is not None

    grown = read_current(spark, scratch, "event_log")
    assert grown.columns == list(EVENT_LOG) and grown.count() == log.count() + len(rows)
    assert new_export_rows(grown, export).count() == 0


def test_empty_log_and_empty_export(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    log, export = read_crm_events(spark, folder), read_export_text(spark, folder)
    assert append_export(log, export.limit(0), f"{scratch}/a").count() == 0
    added = append_export(log.limit(0), export, f"{scratch}/b")
    assert added.count() == type_export(export).select(*SHARED).distinct().count()
    assert added.agg(F.min("event_row")).first()[0] >= 1
