"""How far leads and opportunities get, and how long they take."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixlens.functions import days_between, utc_date, year_quarter_label
from mixlens.operators import first_per_key
from mixlens.plans.attribute import with_touch_lags
from mixlens.plans.prepare import conversion_events, is_event_type
from mixlens.plans.result_sql import utc_date_sql, with_tables
from mixlens.rules import DEFAULT_RULES, Rules

# Names of the qualification stages whose open and close dates the log carries.
STAGES = ("before_ql", "after_ql", "before_qc", "after_qc")


def lead_cohort_funnel(log: DataFrame, opp_info: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per quarter of creation: leads, and how many were touched, became contacts, converted and won.

    One grouped pass over the log gives each lead's progress; the won ones
    come from its opportunities.  A lead may skip a stage.
    """
    created = F.min(F.when(F.col("lead_created_date").isNotNull(), F.struct("event_row", "lead_created_date")))
    converts = is_event_type(rules.conversion_type) & F.col("opp_id").isNotNull()
    rows = log.filter(F.col("lead_id").isNotNull())
    leads = rows.groupBy("lead_id").agg(
        utc_date(created["lead_created_date"]).alias("created"),
        F.min("conv_to_contact_date").alias("contact"),
        F.max(F.col("campaign_id").isNotNull()).alias("touched"),
        F.max(F.coalesce(converts, F.lit(False))).alias("converted"),
    )
    stages = opp_info.groupBy(F.col("id").alias("opp_id")).agg(F.min("stage_name").alias("stage"))
    won = rows.filter(converts).select("lead_id", "opp_id").distinct().join(stages.filter(F.col("stage") == rules.won_stage), "opp_id")
    leads = leads.join(won.select("lead_id", F.lit(True).alias("won")).distinct(), "lead_id", "left")
    return leads.groupBy(year_quarter_label("created").alias("create_yr_qtr")).agg(
        F.count(F.lit(1)).alias("n_leads"),
        F.count_if("touched").alias("n_touched"),
        F.count_if(F.col("contact").isNotNull()).alias("n_contacts"),
        F.count_if("converted").alias("n_converted"),
        F.count_if("won").alias("n_won"),
        F.median(days_between("created", utc_date("contact"))).alias("median_days_to_contact"),
    )


def pipeline_influence(linked: DataFrame, pairs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per creation year, opportunities by how campaigns reached them, with amounts and shares.

    ``linked`` pairs touches with opportunities before any date rule; each
    opportunity takes the first class that one of its links reaches.
    """
    before = F.col("campaign_date") <= F.col("opp_conv_date")
    in_time = before & (F.col("camp_to_opp_cr_conv_max_days") <= rules.expiry_days)
    classes = F.when(in_time, 0).when(before, 1).otherwise(2)
    reached = with_touch_lags(linked.filter(F.col("opp_id").isNotNull())).groupBy("opp_id").agg(F.min(classes).alias("class"))
    opps = first_per_key(pairs.select("opp_id", "opp_created_date", "opp_amount", "conv_row"), ["opp_id"], ["conv_row"])
    names = F.array(*[F.lit(n) for n in ("in time", "expired", "not before conversion", "never touched")])
    table = (
        opps.join(reached, "opp_id", "left")
        .groupBy(F.year("opp_created_date").alias("create_date_yr"), names[F.coalesce("class", F.lit(3))].alias("influence"))
        .agg(F.count(F.lit(1)).alias("n_opps"), F.coalesce(F.sum("opp_amount"), F.lit(0.0)).alias("amount"))
    )
    year = F.sum("n_opps").over(Window.partitionBy("create_date_yr"))
    return table.withColumn("share_of_opps", F.col("n_opps") / year)


def stage_durations(log: DataFrame, mix: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Days from opening to closing each qualification stage, per campaign type that touched the pair.

    The dates come from the log row that ``opp_contacts`` keeps for a contact
    and opportunity.  Every type has a row for every stage.
    """
    dates = [f"dw_{edge}_date_{stage}" for stage in STAGES for edge in ("open", "close")]
    kept = first_per_key(conversion_events(log, rules).select("contact_id", "opp_id", *dates, "event_row"), ["contact_id", "opp_id"], ["event_row"])
    stages = [
        F.struct(
            F.lit(stage).alias("stage"),
            days_between(utc_date(f"dw_open_date_{stage}"), utc_date(f"dw_close_date_{stage}")).alias("days"),
        )
        for stage in STAGES
    ]
    touched = mix.filter(F.col("opp_id").isNotNull()).select("contact_id", "opp_id", "campaign_type").distinct()
    return (
        touched.join(kept.select("contact_id", "opp_id", F.array(*stages).alias("stages")), ["contact_id", "opp_id"])
        .select("campaign_type", F.inline("stages"))
        .groupBy("campaign_type", "stage")
        .agg(
            F.count(F.lit(1)).alias("n_pairs"),
            F.count("days").alias("n_durations"),
            F.count_if(F.col("days") < 0).alias("n_negative"),
            F.min("days").alias("min_days"),
            F.median("days").alias("median_days"),
            F.avg("days").alias("mean_days"),
            F.max("days").alias("max_days"),
        )
    )


# DuckDB statements of the results, for checking.
LEAD_COHORT_FUNNEL_SQL = f"""WITH won AS (SELECT id FROM opp_info GROUP BY id HAVING min(stage_name) = 'Closed Won'),
leads AS (
  SELECT lead_id, {utc_date_sql("min_by(lead_created_date, event_row) FILTER (WHERE lead_created_date IS NOT NULL)")} AS created,
    {utc_date_sql("min(conv_to_contact_date)")} AS contact, bool_or(campaign_id IS NOT NULL) AS touched,
    coalesce(bool_or(lower(event_type) = 'converted to opportunity' AND opp_id IS NOT NULL), false) AS converted,
    coalesce(bool_or(lower(event_type) = 'converted to opportunity' AND opp_id IN (FROM won)), false) AS won
  FROM crm_events WHERE lead_id IS NOT NULL GROUP BY lead_id)
SELECT coalesce(CAST(year(created) AS VARCHAR), 'NA') || 'Q' || coalesce(CAST(quarter(created) AS VARCHAR), 'NA') AS create_yr_qtr,
  count(*) AS n_leads, count(*) FILTER (WHERE touched) AS n_touched, count(contact) AS n_contacts,
  count(*) FILTER (WHERE converted) AS n_converted, count(*) FILTER (WHERE won) AS n_won,
  quantile_cont(datediff('day', created, contact), 0.5) AS median_days_to_contact
FROM leads GROUP BY ALL"""

PIPELINE_INFLUENCE_SQL = with_tables("""SELECT *, n_opps / sum(n_opps) OVER (PARTITION BY create_date_yr) AS share_of_opps
FROM (SELECT create_date_yr, influence, count(*) AS n_opps, coalesce(sum(opp_amount), 0) AS amount FROM (
  SELECT year(opp_created_date) AS create_date_yr, opp_amount,
    CASE WHEN opp_id IN (SELECT opp_id FROM campaign_mix WHERE opp_id IS NOT NULL AND camp_to_opp_cr_conv_max_days <= 90) THEN 'in time'
      WHEN opp_id IN (SELECT opp_id FROM campaign_mix WHERE opp_id IS NOT NULL) THEN 'expired'
      WHEN opp_id IN (SELECT opp_id FROM linked WHERE opp_id IS NOT NULL) THEN 'not before conversion'
      ELSE 'never touched' END AS influence
  FROM (SELECT * FROM opp_contacts QUALIFY row_number() OVER (PARTITION BY opp_id ORDER BY conv_row) = 1)) GROUP BY ALL)""")

STAGE_DURATIONS_SQL = with_tables(f"""SELECT campaign_type, stage, count(*) AS n_pairs, count(days) AS n_durations,
  count(*) FILTER (WHERE days < 0) AS n_negative, min(days) AS min_days, quantile_cont(days, 0.5) AS median_days,
  avg(days) AS mean_days, max(days) AS max_days
FROM (
  SELECT m.campaign_type, s.stage, datediff('day', {utc_date_sql("s.opened")}, {utc_date_sql("s.closed")}) AS days
  FROM (SELECT DISTINCT contact_id, opp_id, campaign_type FROM campaign_mix WHERE opp_id IS NOT NULL) m
  JOIN conv_first c ON c.contact_id = m.contact_id AND c.opp_id = m.opp_id
  CROSS JOIN LATERAL (VALUES ('before_ql', c.dw_open_date_before_ql, c.dw_close_date_before_ql),
    ('after_ql', c.dw_open_date_after_ql, c.dw_close_date_after_ql), ('before_qc', c.dw_open_date_before_qc, c.dw_close_date_before_qc),
    ('after_qc', c.dw_open_date_after_qc, c.dw_close_date_after_qc)) s(stage, opened, closed))
GROUP BY ALL""")
