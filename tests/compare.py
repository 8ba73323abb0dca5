"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import duckdb


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("crm_events", "opp_info", "crm_export_text"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        f = float(v)
        if math.isnan(f):
            return ("n", None)
        return ("f", f)
    if v is None:
        return ("n", None)
    return ("s", str(v))


def _key(row):
    return tuple((k, round(x, 4) if k == "f" else x) if k != "n" else ("~", "") for k, x in row)


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def compare(spark_rows, duck_rows) -> str | None:
    """None when equal as multisets of rows, else a short description of the first difference."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)}, duckdb {len(b)}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            return f"first differing row: spark {ra} / duckdb {rb}"
    return None
