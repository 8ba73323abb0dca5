"""The win-propensity pipeline learns a planted signal and scores open opportunities."""

import random

from pyspark.sql import Row

from mixlens import jobs
from mixlens.plans import propensity


def _made_up_features(spark, n=600, seed=3):
    # Made-up opportunities: wins become likelier with more touches; a third stay open.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        touches = rnd.randint(1, 30)
        won = rnd.random() < (0.9 if touches > 15 else 0.1)
        label = None if i % 3 == 0 else (1.0 if won else 0.0)
        rec = {c: 0.0 for c in propensity.NUMERIC}
        rec.update(opp_id=f"O{i}", n_touches=float(touches), n_campaigns=float(max(1, touches // 2)),
                   log_amount=float(rnd.randint(5, 12)), segment=rnd.choice(["SMB", "Enterprise"]),
                   alliance=rnd.choice(["Alliance", "No Alliance"]), label=label)
        rows.append(Row(**rec))
    return spark.createDataFrame(rows)


def test_held_out_auc_finds_signal(spark):
    feats = _made_up_features(spark)
    assert propensity.held_out_auc(feats) > 0.8


def test_scores_are_probabilities(spark):
    feats = _made_up_features(spark)
    model = propensity.fit_propensity(feats)
    scored = model.transform(feats.filter("label IS NULL")).collect()
    assert len(scored) == 200
    assert all(0.0 <= r.probability[1] <= 1.0 for r in scored)


def test_repeated_outcomes_do_not_add_touches(spark, data_root):
    folder = f"{data_root}/sf0.01"
    touches = {r.opp_id: r["count"] for r in jobs.campaign_mix(spark, folder).groupBy("opp_id").count().collect()}
    info = jobs.read_opp_info(spark, folder)
    scored = propensity.win_propensity(jobs.stored_campaign_mix(spark, folder), info.union(info)).collect()
    assert scored and all(r.n_touches == touches[r.opp_id] for r in scored)


def test_no_closed_opportunity_gives_no_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert propensity.win_propensity(jobs.stored_campaign_mix(spark, folder).limit(0), jobs.read_opp_info(spark, folder)).collect() == []
