"""Operators checked against plain-Python versions on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from mixlens.operators import first_per_key, rank_with_nulls_apart, ranks_with_nulls_apart


def _python_ranks(rows, by=(1, 2)):
    """Rank per the ``by`` fields: valued rows by date, then null dates by tie-break."""
    out = {}
    for r in rows:
        part = [o for o in rows if all(o[i] == r[i] for i in by)]
        if r[3] is not None:
            out[r[0]] = 1 + sum(1 for o in part if o[3] is not None and o[3] < r[3])
        else:
            valued = sum(1 for o in part if o[3] is not None)
            earlier = sum(
                1 for o in part
                if o[3] is None and (r[4] is not None and (o[4] is None or o[4] < r[4]))
            )
            out[r[0]] = valued + 1 + earlier
    return out


@pytest.fixture(scope="module")
def rank_rows():
    rnd = random.Random(11)
    base = dt.date(2019, 1, 1)
    rows = []
    for i in range(400):
        opp = "hot" if i % 3 == 0 else rnd.choice(["o1", "o2", None])
        acct = rnd.choice(["Customer", "Prospect", None])
        day = None if rnd.random() < 0.3 else base + dt.timedelta(days=rnd.randrange(6))
        tie = None if rnd.random() < 0.05 else rnd.randrange(40)
        rows.append((i, opp, acct, day, tie))
    return rows


@pytest.mark.parametrize("block", [1, 4, 1 << 16])
def test_rank_with_nulls_apart_matches_python(spark, rank_rows, block):
    df = spark.createDataFrame(rank_rows, "id int, opp string, acct string, day date, tie bigint")
    got = rank_with_nulls_apart(df, "rk", ["opp", "acct"], "day", "tie", block=block)
    assert got.columns == [*df.columns, "rk"]
    assert {r.id: r.rk for r in got.collect()} == _python_ranks(rank_rows)


@pytest.mark.parametrize("block", [2, 1 << 16])
def test_two_ranks_in_one_pass_match_python(spark, rank_rows, block):
    df = spark.createDataFrame(rank_rows, "id int, opp string, acct string, day date, tie bigint")
    got = ranks_with_nulls_apart(df, {"by_opp": ["opp"], "by_opp_acct": ["opp", "acct"]}, "day", "tie", block=block)
    assert got.columns == [*df.columns, "by_opp", "by_opp_acct"]
    rows = got.collect()
    assert {r.id: r.by_opp for r in rows} == _python_ranks(rank_rows, by=(1,))
    assert {r.id: r.by_opp_acct for r in rows} == _python_ranks(rank_rows)


def test_rank_ties_share_lowest_rank(spark):
    d = dt.date(2020, 5, 1)
    df = spark.createDataFrame(
        [(1, "o", None, d, 5), (2, "o", None, d, 3), (3, "o", None, d + dt.timedelta(days=1), 1),
         (4, "o", None, None, 9), (5, "o", None, None, 2)],
        "id int, opp string, acct string, day date, tie bigint",
    )
    got = {r.id: r.rk for r in rank_with_nulls_apart(df, "rk", ["opp"], "day", "tie").collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 5, 5: 4}


def test_first_per_key_keeps_smallest_order(spark):
    rows = [("a", None, 3, "x"), ("a", None, 1, "y"), ("b", "k", 2, "z"), ("b", "k", 2, "z"), (None, None, 7, "n")]
    df = spark.createDataFrame(rows, "k1 string, k2 string, o int, v string")
    got = sorted(first_per_key(df, ["k1", "k2"], ["o"]).collect(), key=lambda r: (r.k1 or "", r.o))
    assert [tuple(r) for r in got] == [(None, None, 7, "n"), ("a", None, 1, "y"), ("b", "k", 2, "z")]
