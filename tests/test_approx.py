"""Approximate jobs stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from mixlens import jobs
from mixlens.plans import approx


def _within(est, exact):
    if exact < 20:
        return abs(est - exact) <= 1
    return abs(est - exact) <= 0.05 * exact


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_scorecard_counts_close_to_exact(spark, folder):
    exact = {(r.campaign_yr, r.campaign_type): r for r in jobs.campaign_scorecard_all_years(spark, folder).collect()}
    est = {(r.campaign_yr, r.campaign_type): r for r in jobs.approx_scorecard_counts(spark, folder).collect()}
    assert set(est) == set(exact)
    for k, r in est.items():
        for c in ("n_camp", "n_leads", "n_contacts", "n_opps_open"):
            assert _within(r[c], exact[k][c]), (k, c)


def test_campaign_reach_close_to_exact(spark, folder):
    touches = jobs.touches(spark, folder)
    person = F.coalesce(F.concat(F.lit("c:"), "contact_id"), F.concat(F.lit("l:"), "lead_id"))
    exact = {r.campaign_id: (r.n, r.reach) for r in touches.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(person).alias("reach")).collect()}
    got = jobs.approx_campaign_reach(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        assert r.n_touches == exact[r.campaign_id][0]
        assert _within(r.reach, exact[r.campaign_id][1])


def test_lag_quantiles_rank_error(spark, folder):
    pairs = jobs.opp_contacts(spark, folder).filter(F.col("opp_cr_to_conv_days").isNotNull())
    lags = {}
    for r in pairs.select("contact_rank", "opp_cr_to_conv_days").collect():
        lags.setdefault(r.contact_rank, []).append(r.opp_cr_to_conv_days)
    for r in jobs.approx_lag_quantiles(spark, folder).collect():
        vals = sorted(lags[r.contact_rank])
        n = len(vals)
        assert r.n == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert q in vals
            lo = sum(1 for v in vals if v < q)
            hi = sum(1 for v in vals if v <= q)
            # some position of q among the sorted lags lies within 1% of n of the exact rank
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_sketch_counts_null_as_value(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "c string")
    assert df.agg(approx.approx_distinct_with_null("c").alias("n")).collect()[0].n == 3
