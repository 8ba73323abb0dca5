"""Worked answers on the hand-made log in ``golden.py``."""

import pytest

from mixlens.plans import attribute as att
from mixlens.plans import outcomes as oc
from mixlens.plans import prepare as prep
from mixlens.plans import reports as rep
from tests.golden import log_frame, outcome_frame


@pytest.fixture(scope="module")
def built(spark):
    log = log_frame(spark)
    pairs = prep.opp_contacts(log).cache()
    touch_rows = prep.touches(log).cache()
    mix = att.campaign_mix(touch_rows, pairs).cache()
    info = outcome_frame(spark)
    return log, pairs, touch_rows, mix, info


def _pair_ids(df):
    """Touch row and opportunity of each linked row, as '11-O1' or '23'."""
    out = []
    for r in df.select("touch_row", "opp_id").collect():
        out.append(f"{r.touch_row}-{r.opp_id}" if r.opp_id else str(r.touch_row))
    return sorted(out)


def test_opp_contacts_rows_and_ranks(built):
    _, pairs, _, _, _ = built
    got = {r.conv_row: r.contact_rank for r in pairs.collect()}
    assert got == {1: 1, 3: 1, 4: 3, 5: 1, 6: 1, 7: 2, 9: 1, 10: 1}


def test_opp_contacts_labels_and_lags(built):
    _, pairs, _, _, _ = built
    rows = {r.conv_row: r for r in pairs.collect()}
    assert rows[4].opp_cr_to_conv_days == 15 and rows[4].opp_cr_to_conv_cat == "15-30 days"
    assert rows[5].opp_cr_to_conv_days == 14 and rows[5].opp_cr_to_conv_cat == "8-14 days"
    assert rows[9].opp_cr_to_conv_days == -10 and rows[9].opp_cr_to_conv_cat == "0 days"
    assert rows[6].acc_type_cont_rank_txt == "NA 1" and rows[7].acc_type_cont_rank_txt == "NA 2"
    assert rows[6].opp_cr_to_conv_cat is None
    assert rows[1].opp_conv_date.isoformat() == "2018-04-01"


def test_touch_count(built):
    assert built[2].count() == 12


def test_link_touches(built):
    _, pairs, touch_rows, _, _ = built
    assert att.link_touches(touch_rows, pairs).count() == 15


def test_attribute_in_window(built):
    _, pairs, touch_rows, _, _ = built
    got = _pair_ids(att.attribute_in_window(touch_rows, pairs))
    assert got == sorted(["10-O6", "11-O1", "13-O1", "15-O1", "16-O2", "17-O2", "18-O3", "19", "20-O5", "21-O5", "23"])


def test_contact_only_mix(built):
    _, pairs, touch_rows, _, _ = built
    got = _pair_ids(att.contact_only_mix(touch_rows, pairs))
    assert got == sorted(["11-O1", "13-O1", "15-O1", "16", "17-O2", "18-O3", "19", "20-O5", "21-O5", "23"])


def test_campaign_mix(built):
    got = _pair_ids(built[3])
    assert got == sorted(["10-O6", "11-O1", "11-O2", "13-O1", "15-O1", "16-O2", "17-O2", "19", "20-O5", "21-O5", "23"])


def test_slicer_and_qualified(built):
    _, _, _, mix, info = built
    sl = oc.slicer(mix, info)
    assert sl.count() == 9
    assert sl.select("opp_id").distinct().count() == 4
    assert _pair_ids(oc.qualified(mix, info)) == sorted(["11-O1", "13-O1", "16-O2", "17-O2", "21-O5"])


def _rows(df):
    return [tuple(None if v is None else round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]


def test_win_rates(built):
    _, _, _, mix, info = built
    sl = oc.slicer(mix, info)
    assert _rows(rep.win_rate(sl)) == [(None, 1000.0, None)]
    assert _rows(rep.win_rate_by_year(sl)) == [(2018, None, 1000.0, None), (2019, 800.0, 0.0, 0.0)]
    assert _rows(rep.qualified_win_rate(sl)) == [(1800.0, 1000.0, 0.555556)]
    assert _rows(rep.late_win_rate(sl)) == [(2018, 1000.0, 1000.0, 1.0)]


def test_pipeline_by_year(built):
    _, _, _, mix, info = built
    q = oc.qualified(mix, info)
    assert _rows(rep.created_won_by_year(q)) == [(2018, 1000.0, 1000.0), (2019, 800.0, None)]
    assert _rows(rep.created_won_by_campaign_year(q)) == [
        (2018, 2018, 1000.0, 1000.0), (2018, 2019, 500.0, 500.0), (2019, 2019, 800.0, None)]


def test_scorecard(built):
    _, _, _, mix, info = built
    card = _rows(rep.campaign_scorecard(oc.qualified(mix, info)))
    assert card == [
        (2018, "Email", 1, 1, 1, 1, 500.0, 0.5, 0.5),
        (2018, "Webinar", 1, 2, 2, 1, 1000.0, 0.25, 0.5),
        (2019, "Email", 1, 1, 1, 1, 300.0, 0.5, 0.3),
        (2019, "Webinar", 1, 1, 1, 1, 500.0, 0.5, 0.5),
    ]
