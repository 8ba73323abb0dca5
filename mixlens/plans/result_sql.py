"""DuckDB statements of what the named queries return, for checking the Spark jobs.

Each constant is a complete query over the tables ``crm_events``,
``opp_info`` and ``crm_export_text`` registered as views.  They restate the
rules directly in SQL (ranks as counts of earlier rows, first rows with
``row_number``) rather than mirroring the Spark plans, so agreement between
the two is evidence that both read the rules the same way.  Queries whose
result is approximate, learned or streamed in pieces have no statement here
beyond the batch result they must equal.
"""

from __future__ import annotations


def utc_date_sql(c: str) -> str:
    return f"CAST(timezone('UTC', {c}) AS DATE)"


def _strict_sum(x: str) -> str:
    return f"CASE WHEN count(*) = count({x}) THEN coalesce(sum({x}), 0) END"


def _strict_sum_where(x: str, cond: str) -> str:
    return (
        f"CASE WHEN count(*) FILTER (WHERE ({cond}) IS NULL) = 0 "
        f"AND count(*) FILTER (WHERE ({cond}) AND {x} IS NULL) = 0 "
        f"THEN coalesce(sum({x}) FILTER (WHERE {cond}), 0) END"
    )


def _distinct_with_null(c: str) -> str:
    return f"(count(DISTINCT {c}) + coalesce(max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END), 0))"


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN NULL ELSE CAST({num} AS DOUBLE) / ({den}) END"


def _conv_bucket(d: str) -> str:
    return (
        f"CASE WHEN {d} <= 0 THEN '0 days' WHEN {d} <= 7 THEN '1-7 days' WHEN {d} <= 14 THEN '8-14 days' "
        f"WHEN {d} <= 30 THEN '15-30 days' WHEN {d} <= 90 THEN '31-90 days' WHEN {d} > 90 THEN '90+ days' END"
    )


def touch_bucket(d: str) -> str:
    return (
        f"CASE WHEN {d} <= 0 THEN '0 days' WHEN {d} <= 30 THEN '1-30 days' "
        f"WHEN {d} <= 90 THEN '31-90 days' WHEN {d} > 90 THEN '90+ days' END"
    )


LOG_COLUMNS = (
    "event_row, lead_id, lead_created_date, campaign_id, campaign_type, campaign_sub_type, opp_id, "
    "opp_amount, account_type, alliance_resell, opp_created_date, keyplayer_role, dw_open_date_before_ql, "
    "dw_close_date_before_ql, dw_open_date_after_ql, dw_close_date_after_ql, dw_open_date_before_qc, "
    "dw_close_date_before_qc, dw_open_date_after_qc, dw_close_date_after_qc, contact_id, event_type, "
    "event_date, conv_to_contact_date, opportunity_source, loaded_at"
)

OPP_CONTACT_COLUMNS = (
    "contact_id, opp_id, opp_amount, opp_created_date, opp_conv_date, opp_conv_yr, opportunity_source, "
    "account_type, keyplayer_role, opp_cr_to_conv_days, opp_cr_to_conv_cat, contact_rank, "
    "acc_type_cont_rank, acc_type_cont_rank_txt"
)

TOUCH_COLUMNS = "campaign_id, lead_id, contact_id, event_type, campaign_date, campaign_yr, campaign_type, account_type"

LINKED_COLUMNS = (
    TOUCH_COLUMNS + ", opp_id, opp_amount, opp_created_date, opp_conv_date, opp_conv_yr, opportunity_source, "
    "keyplayer_role, opp_cr_to_conv_days, opp_cr_to_conv_cat, contact_rank, acc_type_cont_rank, acc_type_cont_rank_txt"
)

MIX_COLUMNS = (
    LINKED_COLUMNS + ", camp_to_opp_conv_days, camp_to_opp_cr_days, camp_to_opp_cr_conv_max_days, "
    "camp_to_opp_conv_cat, camp_to_opp_cr_cat, camp_to_opp_cr_conv_max_cat"
)

ATTRIBUTED_COLUMNS = (
    "contact_id, opp_id, campaign_id, lead_id, opp_amount, opp_created_date, opp_conv_date, opp_conv_yr, "
    "opportunity_source, account_type, keyplayer_role, opp_cr_to_conv_days, opp_cr_to_conv_cat, contact_rank, "
    "acc_type_cont_rank, acc_type_cont_rank_txt, camp_to_opp_conv_days, camp_to_opp_cr_days, "
    "camp_to_opp_cr_conv_max_days, camp_to_opp_cr_conv_max_cat, camp_to_opp_conv_cat, camp_to_opp_cr_cat, campaign_type"
)

OUTCOME_COLUMNS = (
    "customer_segment_c, close_date, stage_name, sub_bucket, alliance_resell, active_alliance_partner, "
    "op_status, closed_date_qtr, close_date_yr, create_date_qtr, create_date_yr, alliance"
)

# Conversions, first row per pair, lags and ranks; then touches, links and the attribution table.
BASE_CTES = f"""
conv_first AS (
  SELECT * FROM crm_events
  WHERE lower(event_type) = 'converted to opportunity'
    AND opp_created_date >= TIMESTAMPTZ '2018-01-01 00:00:00+00'
    AND contact_id IS NOT NULL AND opp_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY contact_id, opp_id ORDER BY event_row) = 1
),
p0 AS (
  SELECT contact_id, opp_id, opp_amount, {utc_date_sql('opp_created_date')} AS opp_created_date,
         {utc_date_sql('event_date')} AS opp_conv_date, opportunity_source, account_type, keyplayer_role,
         event_row AS conv_row
  FROM conv_first
),
p1 AS (
  SELECT p.*,
    CASE WHEN p.opp_conv_date IS NOT NULL
      THEN 1 + (SELECT count(*) FROM p0 q WHERE q.opp_id = p.opp_id AND q.opp_conv_date < p.opp_conv_date)
      ELSE 1 + (SELECT count(*) FROM p0 q WHERE q.opp_id = p.opp_id
                AND (q.opp_conv_date IS NOT NULL OR q.conv_row < p.conv_row)) END AS contact_rank,
    CASE WHEN p.opp_conv_date IS NOT NULL
      THEN 1 + (SELECT count(*) FROM p0 q WHERE q.opp_id = p.opp_id
                AND q.account_type IS NOT DISTINCT FROM p.account_type AND q.opp_conv_date < p.opp_conv_date)
      ELSE 1 + (SELECT count(*) FROM p0 q WHERE q.opp_id = p.opp_id
                AND q.account_type IS NOT DISTINCT FROM p.account_type
                AND (q.opp_conv_date IS NOT NULL OR q.conv_row < p.conv_row)) END AS acc_type_cont_rank
  FROM p0 p
),
opp_contacts AS (
  SELECT contact_id, opp_id, opp_amount, opp_created_date, opp_conv_date,
    CAST(year(opp_conv_date) AS INTEGER) AS opp_conv_yr, opportunity_source, account_type, keyplayer_role,
    CAST(datediff('day', opp_created_date, opp_conv_date) AS INTEGER) AS opp_cr_to_conv_days,
    {_conv_bucket("datediff('day', opp_created_date, opp_conv_date)")} AS opp_cr_to_conv_cat,
    CAST(contact_rank AS INTEGER) AS contact_rank, CAST(acc_type_cont_rank AS INTEGER) AS acc_type_cont_rank,
    coalesce(account_type, 'NA') || ' ' || CAST(acc_type_cont_rank AS VARCHAR) AS acc_type_cont_rank_txt,
    conv_row
  FROM p1
),
touches AS (
  SELECT campaign_id, lead_id, contact_id, lower(event_type) AS event_type,
    {utc_date_sql('event_date')} AS campaign_date,
    CAST(year({utc_date_sql('event_date')}) AS INTEGER) AS campaign_yr, campaign_type, account_type,
    event_row AS touch_row
  FROM crm_events
  WHERE campaign_id IS NOT NULL AND event_date >= TIMESTAMPTZ '2018-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY campaign_id, contact_id, lead_id, lower(event_type) ORDER BY event_row) = 1
),
linked AS (
  SELECT t.campaign_id, t.lead_id, t.contact_id, t.event_type, t.campaign_date, t.campaign_yr, t.campaign_type,
    t.account_type, o.opp_id, o.opp_amount, o.opp_created_date, o.opp_conv_date, o.opp_conv_yr,
    o.opportunity_source, o.keyplayer_role, o.opp_cr_to_conv_days,
    coalesce(o.opp_cr_to_conv_cat, '(Missing)') AS opp_cr_to_conv_cat, o.contact_rank, o.acc_type_cont_rank,
    o.acc_type_cont_rank_txt, t.touch_row
  FROM touches t LEFT JOIN opp_contacts o ON t.contact_id = o.contact_id
),
mix0 AS (
  SELECT *,
    CAST(datediff('day', campaign_date, opp_conv_date) AS INTEGER) AS camp_to_opp_conv_days,
    CAST(datediff('day', campaign_date, opp_created_date) AS INTEGER) AS camp_to_opp_cr_days
  FROM linked WHERE opp_id IS NULL OR campaign_date <= opp_conv_date
),
mix1 AS (
  SELECT *, CASE WHEN camp_to_opp_conv_days IS NULL OR camp_to_opp_cr_days IS NULL THEN NULL
                 WHEN camp_to_opp_conv_days >= camp_to_opp_cr_days THEN camp_to_opp_conv_days
                 ELSE camp_to_opp_cr_days END AS camp_to_opp_cr_conv_max_days
  FROM mix0
),
campaign_mix AS (
  SELECT {LINKED_COLUMNS}, camp_to_opp_conv_days, camp_to_opp_cr_days, camp_to_opp_cr_conv_max_days,
    {touch_bucket('camp_to_opp_conv_days')} AS camp_to_opp_conv_cat,
    {touch_bucket('camp_to_opp_cr_days')} AS camp_to_opp_cr_cat,
    {touch_bucket('camp_to_opp_cr_conv_max_days')} AS camp_to_opp_cr_conv_max_cat,
    touch_row
  FROM mix1
),
attributed AS (
  SELECT {ATTRIBUTED_COLUMNS}, touch_row FROM campaign_mix WHERE opp_id IS NOT NULL
),
qualifying AS (
  SELECT * FROM campaign_mix
  WHERE account_type IN ('Customer', 'Prospect')
    AND (opp_id IS NULL OR camp_to_opp_cr_conv_max_days <= 90)
    AND opp_cr_to_conv_days <= 14
)"""


def _with_outcomes(source: str) -> str:
    return f"""
  SELECT x.*, i.customer_segment_c, i.close_date, i.stage_name, i.sub_bucket, i.alliance_resell,
    i.active_alliance_partner,
    CASE WHEN i.stage_name = 'Closed Won' THEN 'Closed Won'
         WHEN i.stage_name IN ('Closed Lost', 'Closed Other', 'Closed VCSP') THEN 'Closed Lost/Other'
         ELSE 'Open' END AS op_status,
    'Q' || coalesce(CAST(quarter(i.close_date) AS VARCHAR), 'NA') AS closed_date_qtr,
    CAST(year(i.close_date) AS INTEGER) AS close_date_yr,
    'Q' || coalesce(CAST(quarter(x.opp_created_date) AS VARCHAR), 'NA') AS create_date_qtr,
    CAST(year(x.opp_created_date) AS INTEGER) AS create_date_yr,
    CASE WHEN i.alliance_resell IS NULL THEN 'No Alliance' ELSE 'Alliance' END AS alliance
  FROM {source} x LEFT JOIN opp_info i ON x.opp_id = i.id"""


OUTCOME_CTES = f""",
slicer AS ({_with_outcomes('attributed')}
),
mix_outcomes AS ({_with_outcomes('campaign_mix')}
),
qualified AS ({_with_outcomes('qualifying')}
)"""

FIRST_ROW_ORDER = (
    "touch_row, stage_name NULLS LAST, close_date NULLS LAST, customer_segment_c NULLS LAST, "
    "sub_bucket NULLS LAST, alliance_resell NULLS LAST, active_alliance_partner NULLS LAST"
)


def with_tables(body: str, outcomes: bool = False) -> str:
    """``body`` preceded by the tables of the attribution build, and those with outcomes if asked for."""
    return "WITH " + BASE_CTES + (OUTCOME_CTES if outcomes else "") + "\n" + body


def first_rows_sql(source: str, keys: str = "opp_id") -> str:
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {FIRST_ROW_ORDER}) = 1)"


WON_IN_QTR = "create_date_qtr = closed_date_qtr AND create_date_yr = close_date_yr AND op_status = 'Closed Won'"
WON_SAME_YEAR = "stage_name = 'Closed Won' AND close_date_yr = create_date_yr"


def _win_rate(source: str, by: str = "", count_opps: bool = False) -> str:
    group = f"GROUP BY {by}" if by else ""
    sel = f"{by}, " if by else ""
    n_in = "count(*) AS n_opps, " if count_opps else ""
    n_out = "n_opps, " if count_opps else ""
    return f"""SELECT {sel}{n_out}created_amount, won_in_qtr, {_ratio('won_in_qtr', 'created_amount')} AS wn_rate
FROM (SELECT {sel}{n_in}{_strict_sum('opp_amount')} AS created_amount,
             {_strict_sum_where('opp_amount', WON_IN_QTR)} AS won_in_qtr
      FROM {first_rows_sql(source)} f {group}) s"""


def _created_won(source: str, by: str, keys: str = "opp_id", same_year_camp: bool = False) -> str:
    extra = (f"{_strict_sum_where('opp_amount', 'campaign_yr = create_date_yr')} AS created_amount_curr_year_camp, "
             if same_year_camp else "")
    return f"""SELECT {by}, {_strict_sum('opp_amount')} AS created_amount_total, {extra}
  {_strict_sum_where('opp_amount', WON_SAME_YEAR)} AS won_from_created_same_yr
FROM {first_rows_sql(source, keys)} f GROUP BY {by}"""


def scorecard_sql(source: str, by: str, count_campaigns: bool = True) -> str:
    camp = f"{_distinct_with_null('campaign_id')} AS n_camp, " if count_campaigns else ""
    keys = [k.strip() for k in by.split(",")]
    join = " AND ".join(f"c.{k} IS NOT DISTINCT FROM a.{k}" for k in keys)
    cols = ", ".join(f"c.{k}" for k in keys)
    return f"""SELECT {cols}, {'c.n_camp, ' if count_campaigns else ''}c.n_leads, c.n_contacts, c.n_opps_open,
  CASE WHEN a.has_opp IS NULL THEN 0.0 ELSE a.amount_open END AS amount_open,
  {_ratio('c.n_opps_open', 'c.n_leads + c.n_contacts')} AS ops_per_memb,
  {_ratio('CASE WHEN a.has_opp IS NULL THEN 0.0 ELSE a.amount_open END', 'c.n_contacts')} / 1000 AS amount_per_cont_k
FROM (SELECT {by}, {camp}{_distinct_with_null('lead_id')} AS n_leads, {_distinct_with_null('contact_id')} AS n_contacts,
        {_distinct_with_null('opp_id')} AS n_opps_open FROM {source} GROUP BY {by}) c
LEFT JOIN (SELECT {by}, {_strict_sum('amt')} AS amount_open, true AS has_opp
           FROM (SELECT {by}, opp_id, max(opp_amount) AS amt FROM {source} WHERE opp_id IS NOT NULL GROUP BY {by}, opp_id) m
           GROUP BY {by}) a ON {join}"""


def _opp_total(source: str) -> str:
    return f"""(SELECT count(*) AS n_opps, {_strict_sum('opp_amount')} AS total_amount
  FROM (SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY opp_id ORDER BY account_type NULLS LAST, conv_row) = 1) f)"""


RESULT_SQL: dict[str, str] = {
    "conversion_events": f"""SELECT {LOG_COLUMNS} FROM crm_events
WHERE lower(event_type) = 'converted to opportunity' AND opp_created_date >= TIMESTAMPTZ '2018-01-01 00:00:00+00'
  AND contact_id IS NOT NULL AND opp_id IS NOT NULL""",
    "campaign_events": f"""SELECT {LOG_COLUMNS} FROM crm_events
WHERE campaign_id IS NOT NULL AND event_date >= TIMESTAMPTZ '2018-01-01 00:00:00+00'""",
    "opp_contacts": with_tables(f"SELECT {OPP_CONTACT_COLUMNS} FROM opp_contacts"),
    "first_contacts": with_tables(f"SELECT {OPP_CONTACT_COLUMNS} FROM opp_contacts WHERE contact_rank = 1"),
    "timely_conversions": with_tables(f"SELECT {OPP_CONTACT_COLUMNS} FROM opp_contacts WHERE opp_cr_to_conv_days <= 14"),
    "primary_contacts": with_tables(
        f"SELECT {OPP_CONTACT_COLUMNS} FROM opp_contacts WHERE contact_rank = 1 AND opp_cr_to_conv_days <= 14"),
    "touches": with_tables(f"SELECT {TOUCH_COLUMNS} FROM touches"),
    "touches_of_type": with_tables(f"SELECT {TOUCH_COLUMNS} FROM touches WHERE event_type = 'campaign as contact'"),
    "link_touches": with_tables(f"SELECT {LINKED_COLUMNS} FROM linked"),
    "attribute_in_window": with_tables(f"""SELECT {LINKED_COLUMNS} FROM linked
WHERE opp_conv_date IS NULL OR datediff('day', campaign_date, opp_conv_date) BETWEEN 0 AND 90"""),
    "contact_only_mix": with_tables(f"""SELECT {LINKED_COLUMNS} FROM linked
WHERE event_type = 'campaign as contact'
  AND (opp_conv_date IS NULL OR datediff('day', campaign_date, opp_conv_date) BETWEEN 0 AND 90)
UNION ALL
SELECT {TOUCH_COLUMNS}, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, '(Missing)', NULL, NULL, NULL
FROM touches WHERE event_type = 'campaign as lead'"""),
    "campaign_mix": with_tables(f"SELECT {MIX_COLUMNS} FROM campaign_mix"),
    "campaign_mix_incremental": with_tables(f"SELECT {MIX_COLUMNS} FROM campaign_mix"),
    "opp_contacts_incremental": with_tables(f"SELECT {OPP_CONTACT_COLUMNS} FROM opp_contacts"),
    "customer_prospect_pairs": with_tables(
        f"SELECT {MIX_COLUMNS} FROM campaign_mix WHERE account_type IN ('Customer', 'Prospect')"),
    "exclude_90plus_pairs": with_tables(f"""SELECT {MIX_COLUMNS} FROM campaign_mix
WHERE camp_to_opp_cr_conv_max_cat IS NULL OR camp_to_opp_cr_conv_max_cat <> '90+ days'"""),
    "unexpired_pairs": with_tables(
        f"SELECT {MIX_COLUMNS} FROM campaign_mix WHERE opp_id IS NULL OR camp_to_opp_cr_conv_max_days <= 90"),
    "late_conversion_pairs": with_tables(
        f"SELECT {MIX_COLUMNS} FROM campaign_mix WHERE opp_id IS NULL OR opp_cr_to_conv_days > 14"),
    "attributed": with_tables(f"SELECT {ATTRIBUTED_COLUMNS} FROM attributed"),
    "attributed_opp_ids": with_tables("SELECT DISTINCT opp_id FROM attributed"),
    "outcome_lookup": with_tables("""SELECT id, customer_segment_c, close_date, stage_name, sub_bucket, alliance_resell,
  active_alliance_partner FROM opp_info WHERE id IN (SELECT opp_id FROM attributed)"""),
    "slicer_export": with_tables(f"SELECT {ATTRIBUTED_COLUMNS}, {OUTCOME_COLUMNS} FROM slicer", outcomes=True),
    "campaign_mix_outcomes": with_tables(f"SELECT {MIX_COLUMNS}, {OUTCOME_COLUMNS} FROM mix_outcomes", outcomes=True),
    "qualified": with_tables(f"SELECT {MIX_COLUMNS}, {OUTCOME_COLUMNS} FROM qualified", outcomes=True),
    "win_rate": with_tables(_win_rate("slicer"), outcomes=True),
    "win_rate_by_year": with_tables(_win_rate("slicer", "create_date_yr"), outcomes=True),
    "win_rate_by_quarter": with_tables(_win_rate("slicer", "create_date_yr, create_date_qtr"), outcomes=True),
    "segment_win_rate_by_year": with_tables(
        _win_rate("(SELECT * FROM slicer WHERE customer_segment_c = 'SMB')", "create_date_yr"), outcomes=True),
    "win_rate_by_partner": with_tables(_win_rate("slicer", "active_alliance_partner", count_opps=True), outcomes=True),
    "win_rate_by_alliance": with_tables(_win_rate("slicer", "alliance", count_opps=True), outcomes=True),
    "qualified_win_rate": with_tables(_win_rate("""(SELECT * FROM slicer WHERE account_type IN ('Customer', 'Prospect')
  AND (camp_to_opp_cr_conv_max_cat IS NULL OR camp_to_opp_cr_conv_max_cat <> '90+ days')
  AND opp_cr_to_conv_days <= 14)"""), outcomes=True),
    "late_win_rate": with_tables(_win_rate("""(SELECT * FROM slicer WHERE account_type IN ('Customer', 'Prospect')
  AND camp_to_opp_cr_conv_max_days <= 90 AND opp_cr_to_conv_days > 14)""", "create_date_yr"), outcomes=True),
    "created_won_by_year": with_tables(_created_won("qualified", "create_date_yr"), outcomes=True),
    "created_won_by_campaign_year": with_tables(
        _created_won("qualified", "campaign_yr, create_date_yr", "opp_id, campaign_yr"), outcomes=True),
    "first_contact_created_won_by_campaign_year": with_tables(_created_won(
        "(SELECT * FROM qualified WHERE contact_rank = 1)", "campaign_yr, create_date_yr", "opp_id, campaign_yr"),
        outcomes=True),
    "same_year_campaign_amounts": with_tables(_created_won("qualified", "create_date_yr", same_year_camp=True), outcomes=True),
    "campaign_scorecard_all_years": with_tables(scorecard_sql("qualified", "campaign_yr, campaign_type"), outcomes=True),
    "campaign_scorecard": with_tables(
        scorecard_sql("(SELECT * FROM qualified WHERE campaign_yr IN (2018, 2019))", "campaign_yr, campaign_type"),
        outcomes=True),
    "campaign_id_scorecard": with_tables(f"""SELECT s.campaign_yr, s.campaign_id, t.campaign_type, s.n_leads, s.n_contacts,
  s.n_opps_open, s.amount_open, s.ops_per_memb, s.amount_per_cont_k
FROM ({scorecard_sql('qualified', 'campaign_yr, campaign_id', count_campaigns=False)}) s
JOIN (SELECT campaign_yr, campaign_id, min(campaign_type) AS campaign_type FROM qualified GROUP BY ALL) t
  ON s.campaign_yr IS NOT DISTINCT FROM t.campaign_yr AND s.campaign_id = t.campaign_id""", outcomes=True),
    "touch_lag_mix": with_tables("""SELECT campaign_type, camp_to_opp_cr_conv_max_cat, count(*) AS n_rows,
  count(DISTINCT opp_id) AS n_opps,
  count(DISTINCT (campaign_id, contact_id, lead_id, event_type)) AS n_touches
FROM campaign_mix GROUP BY ALL"""),
    "normalized_events": f"""SELECT event_row, lead_id, {utc_date_sql('lead_created_date')} AS lead_created_date, campaign_id,
  campaign_type, campaign_sub_type, opp_id, opp_amount, account_type, alliance_resell,
  {utc_date_sql('opp_created_date')} AS opp_created_date, keyplayer_role, dw_open_date_before_ql, dw_close_date_before_ql,
  dw_open_date_after_ql, dw_close_date_after_ql, dw_open_date_before_qc, dw_close_date_before_qc,
  dw_open_date_after_qc, dw_close_date_after_qc, contact_id, lower(event_type) AS event_type,
  {utc_date_sql('event_date')} AS event_date, {utc_date_sql('conv_to_contact_date')} AS conv_to_contact_date,
  opportunity_source, loaded_at,
  coalesce(CAST(year({utc_date_sql('lead_created_date')}) AS VARCHAR), 'NA') || 'Q' ||
    coalesce(CAST(quarter({utc_date_sql('lead_created_date')}) AS VARCHAR), 'NA') AS create_yr_qtr,
  coalesce(CAST(year({utc_date_sql('event_date')}) AS VARCHAR), 'NA') || 'Q' ||
    coalesce(CAST(quarter({utc_date_sql('event_date')}) AS VARCHAR), 'NA') AS event_yr_qtr,
  CAST(year({utc_date_sql('lead_created_date')}) AS INTEGER) AS created_yr,
  CAST(year({utc_date_sql('event_date')}) AS INTEGER) AS event_yr
FROM crm_events""",
    "event_type_counts": "SELECT event_type, count(*) AS n FROM crm_events GROUP BY ALL",
    "campaign_type_counts": "SELECT campaign_type, count(*) AS n FROM crm_events GROUP BY ALL",
    "id_null_patterns": """SELECT lead_id IS NULL AS lead_missing, contact_id IS NULL AS contact_missing, count(*) AS n
FROM crm_events GROUP BY ALL""",
    "event_log_validation": """SELECT event_row, rule FROM (
  SELECT event_row, 'no_event_type' AS rule FROM crm_events WHERE event_type IS NULL
  UNION ALL SELECT event_row, 'no_event_date' FROM crm_events WHERE event_date IS NULL
  UNION ALL SELECT event_row, 'conversion_without_ids' FROM crm_events
    WHERE lower(event_type) = 'converted to opportunity' AND (contact_id IS NULL OR opp_id IS NULL)
  UNION ALL SELECT event_row, 'conversion_without_created_date' FROM crm_events
    WHERE lower(event_type) = 'converted to opportunity' AND opp_created_date IS NULL
  UNION ALL SELECT event_row, 'touch_without_campaign' FROM crm_events
    WHERE lower(event_type) IN ('campaign as contact', 'campaign as lead') AND campaign_id IS NULL
  UNION ALL SELECT event_row, 'negative_amount' FROM crm_events WHERE opp_amount < 0)""",
    "duplicate_conversions": f"""SELECT contact_id, opp_id, count(*) AS n_rows, {_distinct_with_null('d')} AS n_dates,
  min(event_row) AS kept_event_row, max(CASE WHEN rn = 1 THEN d END) AS kept_conv_date, min(d) AS earliest_conv_date
FROM (SELECT contact_id, opp_id, event_row, {utc_date_sql('event_date')} AS d,
        row_number() OVER (PARTITION BY contact_id, opp_id ORDER BY event_row) AS rn
      FROM crm_events
      WHERE lower(event_type) = 'converted to opportunity' AND contact_id IS NOT NULL AND opp_id IS NOT NULL)
GROUP BY contact_id, opp_id HAVING count(*) >= 2""",
    "opp_amount_conflicts": """SELECT opp_id, count(*) AS n_rows, count(DISTINCT opp_amount) AS n_amounts,
  min(opp_amount) AS min_amount, max(opp_amount) AS max_amount, count(*) - count(opp_amount) AS n_null
FROM crm_events WHERE lower(event_type) = 'converted to opportunity' AND opp_id IS NOT NULL
GROUP BY opp_id HAVING count(DISTINCT opp_amount) >= 2""",
    "outcome_id_conflicts": f"""SELECT id, count(*) AS n_rows,
  count(DISTINCT (id, customer_segment_c, close_date, stage_name, sub_bucket, alliance_resell, active_alliance_partner))
    AS n_distinct_rows,
  {_distinct_with_null('stage_name')} AS n_stages
FROM opp_info GROUP BY id HAVING count(*) >= 2""",
    "unmatched_outcomes": with_tables("""SELECT opp_id, count(*) AS n_pairs FROM attributed
WHERE opp_id NOT IN (SELECT id FROM opp_info) GROUP BY opp_id"""),
    "account_type_drift": f"""SELECT contact_id, count(*) AS n_rows, {_distinct_with_null('account_type')} AS n_types,
  max(CASE WHEN rn = 1 THEN account_type END) AS first_type
FROM (SELECT contact_id, account_type, row_number() OVER (PARTITION BY contact_id ORDER BY event_row) AS rn
      FROM crm_events WHERE contact_id IS NOT NULL)
GROUP BY contact_id HAVING {_distinct_with_null('account_type')} >= 2""",
    "late_arrivals": f"""SELECT strftime({utc_date_sql('loaded_at')}, '%Y-%m') AS load_month, count(*) AS n_rows,
  count(*) - count(event_date) AS n_no_date,
  count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(event_date) > 30 * 86400000000) AS n_late,
  CAST(max(floor((epoch_us(loaded_at) - epoch_us(event_date)) / 86400000000.0)) AS BIGINT) AS max_delay_days
FROM crm_events GROUP BY ALL""",
    "outcome_value_counts": with_tables("""SELECT column_name, value, count(*) AS n FROM (
  SELECT 'customer_segment_c' AS column_name, customer_segment_c AS value FROM opp_info
    WHERE id IN (SELECT opp_id FROM attributed)
  UNION ALL
  SELECT 'alliance_resell', alliance_resell FROM opp_info WHERE id IN (SELECT opp_id FROM attributed))
GROUP BY ALL"""),
    "partner_ranking": with_tables("""SELECT active_alliance_partner, count(*) AS n FROM opp_info
WHERE id IN (SELECT opp_id FROM attributed) GROUP BY ALL"""),
    "slicer_stage_counts": with_tables("SELECT stage_name, count(*) AS n FROM slicer GROUP BY ALL", outcomes=True),
    "stage_row_counts": with_tables("""SELECT 'event_log' AS stage, (SELECT count(*) FROM crm_events) AS n_rows
UNION ALL SELECT 'opp_contacts', (SELECT count(*) FROM opp_contacts)
UNION ALL SELECT 'touches', (SELECT count(*) FROM touches)
UNION ALL SELECT 'contact_only_mix', (SELECT count(*) FROM linked WHERE event_type = 'campaign as contact'
  AND (opp_conv_date IS NULL OR datediff('day', campaign_date, opp_conv_date) BETWEEN 0 AND 90))
  + (SELECT count(*) FROM touches WHERE event_type = 'campaign as lead')
UNION ALL SELECT 'attribute_in_window', (SELECT count(*) FROM linked
  WHERE opp_conv_date IS NULL OR datediff('day', campaign_date, opp_conv_date) BETWEEN 0 AND 90)
UNION ALL SELECT 'link_touches', (SELECT count(*) FROM linked)
UNION ALL SELECT 'campaign_mix', (SELECT count(*) FROM campaign_mix)"""),
    "rank_counts": with_tables("SELECT account_type, contact_rank, count(*) AS n FROM opp_contacts GROUP BY ALL"),
    "timely_rank_counts": with_tables(
        "SELECT contact_rank, count(*) AS n FROM opp_contacts WHERE opp_cr_to_conv_days <= 14 GROUP BY ALL"),
    "max_rank_distribution": with_tables("""SELECT max_rank, count(*) AS n, count(*) / sum(count(*)) OVER () AS pct
FROM (SELECT opp_id, max(contact_rank) AS max_rank FROM opp_contacts GROUP BY opp_id) GROUP BY max_rank"""),
    "contacts_per_opp": with_tables("""SELECT n_contacts, count(*) AS n, count(*) / sum(count(*)) OVER () AS pct
FROM (SELECT opp_id, count(DISTINCT contact_id) AS n_contacts FROM opp_contacts
      WHERE contact_rank = 1 AND opp_cr_to_conv_days <= 14 GROUP BY opp_id) GROUP BY n_contacts"""),
    "lag_by_rank": with_tables("""SELECT contact_rank, count(*) AS n, count(opp_cr_to_conv_days) AS n_known,
  CASE WHEN count(*) = count(opp_cr_to_conv_days) THEN avg(opp_cr_to_conv_days) END AS mean_lag,
  CASE WHEN count(*) = count(opp_cr_to_conv_days) THEN quantile_cont(opp_cr_to_conv_days, 0.5) END AS median_lag,
  avg(opp_cr_to_conv_days) AS mean_lag_known,
  quantile_cont(opp_cr_to_conv_days, 0.5) AS median_lag_known
FROM opp_contacts GROUP BY contact_rank"""),
    "late_lag_stats": with_tables("""SELECT count(*) AS n, min(opp_cr_to_conv_days) AS min_lag, max(opp_cr_to_conv_days) AS max_lag,
  avg(opp_cr_to_conv_days) AS mean_lag, quantile_cont(opp_cr_to_conv_days, 0.5) AS median_lag
FROM opp_contacts WHERE contact_rank = 1 AND opp_cr_to_conv_days >= 14"""),
    "lag_box_stats": with_tables("""SELECT q.contact_rank, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
  min(o.opp_cr_to_conv_days) FILTER (WHERE o.opp_cr_to_conv_days >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(o.opp_cr_to_conv_days) FILTER (WHERE o.opp_cr_to_conv_days <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  count(*) FILTER (WHERE o.opp_cr_to_conv_days < q.q1 - 1.5 * (q.q3 - q.q1)
                   OR o.opp_cr_to_conv_days > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM (SELECT contact_rank, count(*) AS n, quantile_cont(opp_cr_to_conv_days, 0.25) AS q1,
        quantile_cont(opp_cr_to_conv_days, 0.5) AS median, quantile_cont(opp_cr_to_conv_days, 0.75) AS q3
      FROM opp_contacts WHERE opp_cr_to_conv_days IS NOT NULL GROUP BY contact_rank) q
JOIN opp_contacts o ON o.contact_rank = q.contact_rank AND o.opp_cr_to_conv_days IS NOT NULL
GROUP BY q.contact_rank, q.n, q.q1, q.median, q.q3"""),
    "opp_totals": with_tables(f"""SELECT 'all' AS scope, * FROM {_opp_total('opp_contacts')}
UNION ALL SELECT 'rank_1', * FROM {_opp_total('(SELECT * FROM opp_contacts WHERE contact_rank = 1)')}
UNION ALL SELECT 'primary', * FROM {_opp_total(
        '(SELECT * FROM opp_contacts WHERE contact_rank = 1 AND opp_cr_to_conv_days <= 14)')}"""),
    "timely_customer_prospect_totals": with_tables(f"""SELECT * FROM {_opp_total(
        "(SELECT * FROM opp_contacts WHERE opp_cr_to_conv_days <= 14 AND account_type IN ('Customer', 'Prospect'))")}"""),
    "conversion_lag_buckets": with_tables("""SELECT account_type, opp_cr_to_conv_cat, count(*) AS n,
  count(DISTINCT opp_id) AS n_opps, count(*) / (SELECT count(*) FROM opp_contacts) AS pct
FROM opp_contacts GROUP BY ALL"""),
    "entity_counts": with_tables(f"""SELECT stage, {_distinct_with_null('opp_id')} AS n_opps,
  {_distinct_with_null('campaign_id')} AS n_campaigns, {_distinct_with_null('contact_id')} AS n_contacts,
  {_distinct_with_null('lead_id')} AS n_leads
FROM (
  SELECT 'contact_only_mix' AS stage, opp_id, campaign_id, contact_id, lead_id FROM linked
    WHERE event_type = 'campaign as contact'
      AND (opp_conv_date IS NULL OR datediff('day', campaign_date, opp_conv_date) BETWEEN 0 AND 90)
  UNION ALL SELECT 'contact_only_mix', NULL, campaign_id, contact_id, lead_id FROM touches
    WHERE event_type = 'campaign as lead'
  UNION ALL SELECT 'attribute_in_window', opp_id, campaign_id, contact_id, lead_id FROM linked
    WHERE opp_conv_date IS NULL OR datediff('day', campaign_date, opp_conv_date) BETWEEN 0 AND 90
  UNION ALL SELECT 'link_touches', opp_id, campaign_id, contact_id, lead_id FROM linked
  UNION ALL SELECT 'campaign_mix', opp_id, campaign_id, contact_id, lead_id FROM campaign_mix
  UNION ALL SELECT 'customer_prospect_pairs', opp_id, campaign_id, contact_id, lead_id FROM campaign_mix
    WHERE account_type IN ('Customer', 'Prospect'))
GROUP BY stage"""),
    "touch_counts_stream": f"""SELECT campaign_id, {utc_date_sql('event_date')} AS event_day, count(*) AS n_rows,
  count(DISTINCT contact_id) AS n_contacts, count(DISTINCT lead_id) AS n_leads
FROM crm_events WHERE campaign_id IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL""",
    "attribution_refresh": with_tables("""SELECT 'campaign_mix' AS output, (SELECT count(*) FROM campaign_mix) AS n_rows
UNION ALL SELECT 'slicer_export', (SELECT count(*) FROM slicer)
UNION ALL SELECT 'campaign_scorecard', (SELECT count(*) FROM
  (SELECT DISTINCT campaign_yr, campaign_type FROM qualified WHERE campaign_yr IN (2018, 2019)))""", outcomes=True),
}
