"""Credit, funnel and scorecard reports agree with SQL statements of their results and with worked answers."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mixlens import jobs
from mixlens.plans import credit, funnel, lift, reports, restatement
from mixlens.plans import outcomes as oc
from mixlens.plans import prepare as prep
from tests.compare import compare, duckdb_over
from tests.golden import log_frame, outcome_frame

STATEMENTS = {
    "attribution_model_comparison": credit.ATTRIBUTION_MODEL_COMPARISON_SQL,
    "lead_touch_attribution": credit.LEAD_TOUCH_ATTRIBUTION_SQL,
    "lead_cohort_funnel": funnel.LEAD_COHORT_FUNNEL_SQL,
    "pipeline_influence": funnel.PIPELINE_INFLUENCE_SQL,
    "stage_durations": funnel.STAGE_DURATIONS_SQL,
    "acc_type_rank_win_rate": reports.ACC_TYPE_RANK_WIN_RATE_SQL,
    "scorecard_by_quarter": reports.SCORECARD_BY_QUARTER_SQL,
    "campaign_sub_type_scorecard": reports.CAMPAIGN_SUB_TYPE_SCORECARD_SQL,
    "attribution_restatement": restatement.ATTRIBUTION_RESTATEMENT_SQL,
    "campaign_lift": lift.CAMPAIGN_LIFT_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_sql(spark, tables, name):
    folder, con = tables
    result = getattr(jobs, name)(spark, folder)
    duck = con.execute(STATEMENTS[name])
    assert result.columns == [c[0] for c in duck.description]
    rows = result.collect()
    assert rows
    problem = compare(rows, duck.fetchall())
    assert problem is None, problem


def test_models_share_the_same_total(spark, tables):
    totals = jobs.attribution_model_comparison(spark, tables[0]).groupBy("model").agg(F.sum("n_opps"), F.sum("amount_open"), F.sum("amount_won"))
    first, *others = [r[1:] for r in totals.collect()]
    assert len(others) == 2 and all(o == pytest.approx(first) for o in others)


def test_one_opportunity_with_most_touches(spark):
    # Made-up log: one contact converts once after 300 touches of two types, another after one.
    rows = [(i, "campaign as contact", "2019-01-01", None, "C1", f"K{i}", "Email" if i % 3 else "Event", None, None, None, "Customer") for i in range(300)]
    rows += [(900, "converted to opportunity", "2019-01-05", None, "C1", None, None, "O1", 90.0, "2019-01-05", "Customer"),
             (901, "campaign as contact", "2019-01-02", None, "C2", "K1", "Email", None, None, None, "Customer"),
             (902, "converted to opportunity", "2019-01-05", None, "C2", None, None, "O2", None, "2019-01-05", "Customer")]
    log = log_frame(spark, rows)
    mix = credit.campaign_mix(prep.touches(log), prep.opp_contacts(log))
    got = {(r.model, r.campaign_type): (r.n_opps, r.amount_open) for r in credit.attribution_model_comparison(mix, outcome_frame(spark)).collect()}
    assert got == {("first", "Event"): (1.0, 90.0), ("first", "Email"): (1.0, 0.0), ("last", "Email"): (2.0, 90.0),
                   ("linear", "Event"): pytest.approx((1 / 3, 30.0)), ("linear", "Email"): pytest.approx((5 / 3, 60.0))}


def test_removal_effect_of_a_worked_chain(spark):
    # Made-up contacts: A, B converts; A does not; B converts.  P = 2/3; without A 1/3, without B 0.
    rows = [(1, "campaign as contact", "2019-01-01", None, "C1", "K1", "A", None, None, None, None),
            (2, "campaign as contact", "2019-01-02", None, "C1", "K2", "B", None, None, None, None),
            (3, "converted to opportunity", "2019-01-02", None, "C1", None, None, "O1", 1.0, "2019-01-01", None),
            (4, "campaign as contact", "2019-01-03", None, "C1", "K3", "A", None, None, None, None),
            (5, "campaign as contact", "2019-01-01", None, "C2", "K1", "A", None, None, None, None),
            (6, "campaign as contact", "2019-01-01", None, "C3", "K2", "B", None, None, None, None),
            (7, "converted to opportunity", "2019-02-01", None, "C3", None, None, "O3", 1.0, "2019-01-01", None),
            # An undated conversion leaves its contact without a path.
            (8, "campaign as contact", "2019-01-01", None, "C4", "K2", "B", None, None, None, None),
            (9, "converted to opportunity", None, None, "C4", None, None, "O4", 1.0, "2019-01-01", None)]
    log = log_frame(spark, rows)
    got = {r.campaign_type: tuple(r)[1:] for r in credit.campaign_removal_effect(prep.touches(log), prep.opp_contacts(log)).collect()}
    assert got == {"A": pytest.approx((2, 0.5, 1 / 3, 2 / 3)), "B": pytest.approx((2, 1.0, 2 / 3, 4 / 3))}
    log = log_frame(spark, [r for r in rows if r[0] == 5])
    got = credit.campaign_removal_effect(prep.touches(log), prep.opp_contacts(log)).collect()
    assert [tuple(r) for r in got] == [("A", 1, None, None, None)]


def test_transitions_match_whole_paths(spark):
    # Made-up paths, put in order in tiny blocks and, by the plain version, contact by contact.
    rnd = random.Random(5)
    rows = [(f"C{rnd.randint(0, 4)}", rnd.choice("XYZ"), f"2019-01-0{rnd.randint(1, 4)}", i) for i in range(200)]
    paths = spark.createDataFrame(rows, "contact_id string, state string, campaign_date string, touch_row long")
    paths = paths.withColumn("converted", F.col("contact_id") < "C2")
    got = {(r.kind, r.state, r.next): r.n for r in credit.path_transitions(paths, block=7).collect()}
    by_contact, expected = defaultdict(list), Counter()
    for contact, state, date, row in rows:
        by_contact[contact].append((date, row, state))
    for contact, steps in by_contact.items():
        states = [s for _, _, s in sorted(steps)]
        expected["start", "start", states[0]] += 1
        expected.update(("touch", a, b) for a, b in zip(states, states[1:]))
        expected["end", states[-1], "converted" if contact < "C2" else "not converted"] += 1
    assert got == expected


def test_lead_touches_can_be_appended(spark, data_root):
    folder = f"{data_root}/sf0.01"
    mix = jobs.campaign_mix(spark, folder)
    found = jobs.lead_touch_attribution(spark, folder)
    assert found.schema.simpleString() == mix.schema.simpleString()
    assert mix.unionByName(found).count() == mix.count() + found.count()


def test_reports_start_from_the_stored_attribution(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    mix, info = jobs.stored_campaign_mix(spark, folder, scratch), jobs.read_opp_info(spark, folder)
    card = reports.campaign_scorecard(oc.qualified(mix, info))
    assert compare(card.collect(), jobs.campaign_scorecard(spark, folder, scratch).collect()) is None
    rates = reports.win_rate_by_year(oc.slicer(mix, info))
    assert compare(rates.collect(), jobs.win_rate_by_year(spark, folder).collect()) is None
