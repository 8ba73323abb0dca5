"""Jobs without a SQL statement, checked against plain-Python computations on small tables."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from mixlens import jobs
from mixlens.plans import ingest
from mixlens.sources import read_crm_events, read_export_text


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_person_identity_groups_match_union_find(spark, small):
    rows = read_crm_events(spark, small).select("lead_id", "contact_id").collect()
    parent: dict = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        nodes = []
        if r.lead_id is not None:
            nodes.append(("lead", r.lead_id))
        if r.contact_id is not None:
            nodes.append(("contact", r.contact_id))
        for n in nodes:
            parent.setdefault(n, n)
        if len(nodes) == 2:
            a, b = find(nodes[0]), find(nodes[1])
            if a != b:
                parent[a] = b
    groups = defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    expected = {}
    for members in groups.values():
        gid = min(m[1] for m in members)
        for kind, ident in members:
            expected[(ident, kind)] = (gid, len(members))
    got = {(r.id, r.id_kind): (r.group_id, r.group_size) for r in jobs.person_identity_groups(spark, small).collect()}
    assert got == expected


def test_column_profile_matches_python(spark, small):
    df = read_crm_events(spark, small)
    rows = sorted(df.collect(), key=lambda r: r.event_row)
    prof = {r.column_name: r for r in jobs.column_profile(spark, small).collect()}
    assert [prof[c].position for c in df.columns] == list(range(1, len(df.columns) + 1))
    for c in df.columns:
        assert prof[c].n_rows == len(rows)
        assert prof[c].n_nulls == sum(1 for r in rows if r[c] is None)
        assert (prof[c].first_value is None) == (rows[0][c] is None)
        assert prof[c].data_type == dict(df.dtypes)[c]


BOOL = {"true", "false", "t", "f"}


def _python_type(values):
    vals = [v for v in values if v is not None]
    checks = [
        ("boolean", lambda v: v.lower() in BOOL),
        ("double", lambda v: re.fullmatch(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", v) is not None),
        ("date", lambda v: re.fullmatch(r"\d{4}-\d{2}-\d{2}", v) is not None and _valid_date(v)),
    ]
    for name, ok in checks:
        if all(ok(v) for v in vals):
            return name
    return None


def _valid_date(v):
    from datetime import date
    try:
        date.fromisoformat(v)
        return True
    except ValueError:
        return False


def _clean(v):
    if v is None:
        return None
    t = v.strip(" \t\n\r\f\v")
    return None if t in ("", "NA") else t


def test_extra_column_types_on_made_up_columns(spark):
    # Made-up export rows: one column per expected type, with missing markers mixed in.
    rows = [
        (1, "true", "1.5", "2018-01-02", "2018-01-02T10:00:00Z", "x", None),
        (2, " F ", "-2e3", "NA", "20180102T100000", "2018-01-02", None),
        (3, "NA", "", "2019-12-31", "2018-01-02 10:00:00.5+02:00", "1", "NA"),
    ]
    df = spark.createDataFrame(rows, "line_no long, contact_id string, event_type string, event_date string, "
                                     "conv_to_contact_date string, opportunity_source string, export_comment string")
    got = {r.column_name: (r.inferred_type, r.n_missing, r.n_cells) for r in ingest.infer_column_types(df).collect()}
    assert got == {
        "contact_id": ("boolean", 1, 3),
        "event_type": ("double", 1, 3),
        "event_date": ("date", 1, 3),
        "conv_to_contact_date": ("timestamp", 0, 3),
        "opportunity_source": ("string", 0, 3),
        "export_comment": ("boolean", 3, 3),
    }


def test_extra_column_types_counts_match_python(spark, small):
    raw = read_export_text(spark, small)
    data = raw.collect()
    got = {r.column_name: r for r in jobs.extra_column_types(spark, small).collect()}
    for c in ("contact_id", "event_type", "event_date", "conv_to_contact_date", "opportunity_source", "export_comment"):
        cells = [_clean(r[c]) for r in data]
        assert got[c].n_cells == len(data)
        assert got[c].n_missing == sum(1 for v in cells if v is None)
        expected = _python_type(cells)
        if expected is not None:
            assert got[c].inferred_type == expected
        else:
            assert got[c].inferred_type in ("timestamp", "string")


def test_ingest_keeps_every_row(spark, small):
    typed = jobs.event_log_ingest(spark, small)
    raw = read_export_text(spark, small)
    assert typed.count() == raw.count()
    assert typed.select("line_no").distinct().count() == raw.count()
    assert dict(typed.dtypes)["event_date"] == "timestamp"
    assert dict(typed.dtypes)["opp_amount"] == "double"
