"""Named jobs over a folder of CRM tables.

Each job takes a Spark session and the folder holding ``crm_events``,
``opp_info`` and ``crm_export_text`` as Parquet, builds its plan and returns
the result DataFrame without running it.  Internal helper columns are
dropped here, so every job returns exactly its documented columns.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.plans import append
from mixlens.plans import approx as apx
from mixlens.plans import attribute as att
from mixlens.plans import diagnostics as diag
from mixlens.plans import credit, funnel, identity, ingest, lift, propensity, restatement
from mixlens.plans import refresh as rf
from mixlens.plans import outcomes as oc
from mixlens.plans import prepare as prep
from mixlens.plans import quality as qa
from mixlens.plans import reports as rep
from mixlens.schema import (
    ATTRIBUTED,
    CAMPAIGN_MIX,
    CAMPAIGN_MIX_OUTCOMES,
    EVENT_LOG,
    LINKED,
    NORMALIZED_EVENTS,
    OPP_CONTACTS,
    SLICER,
    TOUCHES,
)
from mixlens.session import checkpoint_root
from mixlens.sources import read_crm_events, read_export_text, read_opp_info
from mixlens.sources.buckets import read_buckets
from mixlens.sources.sinks import write_csv_export, write_scorecards, write_table
from mixlens.streaming.incremental import IncrementalAttribution, TouchCountsStream, log_stream, run_to_completion


# ---------------------------------------------------------------- shared inputs

def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_crm_events(spark, data_dir)


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.opp_contacts(_log(spark, data_dir))


def _touches(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.touches(_log(spark, data_dir))


def _mix(spark: SparkSession, data_dir: str, ranked: bool = False) -> DataFrame:
    """The attribution table; contact ranks stay null unless asked for, as few reports read them."""
    log = _log(spark, data_dir)
    return att.campaign_mix(prep.touches(log), prep.opp_contacts(log, ranked=ranked))


def _slicer(spark: SparkSession, data_dir: str, ranked: bool = False) -> DataFrame:
    return oc.slicer(_mix(spark, data_dir, ranked), read_opp_info(spark, data_dir))


def _qualified(spark: SparkSession, data_dir: str, ranked: bool = False) -> DataFrame:
    return oc.qualified(_mix(spark, data_dir, ranked), read_opp_info(spark, data_dir))


def _folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job keeps its outputs and state: the same folder for every call over the same tables."""
    tables = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark).rstrip('/')}/mixlens-{name}-{tables}"


def _written(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """``df`` written whole as a new run of table ``name``, and read back."""
    return spark.read.parquet(write_table(df, root, name))


# ---------------------------------------------------------------- log preparation

def normalized_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with four dates truncated, year and quarter labels, and lower-cased event types."""
    return prep.normalize_events(_log(spark, data_dir)).select(*NORMALIZED_EVENTS)


def conversion_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rows of opportunities created from 2018 on, with both ids."""
    return prep.conversion_events(_log(spark, data_dir)).select(*EVENT_LOG)


def campaign_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows carrying a campaign id, dated from 2018 on."""
    return prep.campaign_events(_log(spark, data_dir)).select(*EVENT_LOG)


def opp_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per contact and opportunity, with lag, bucket and ranks."""
    return _pairs(spark, data_dir).select(*OPP_CONTACTS)


def touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per campaign membership from 2018 on."""
    return _touches(spark, data_dir).select(*TOUCHES)


def touches_of_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact touches."""
    return prep.touches_of_type(_touches(spark, data_dir)).select(*TOUCHES)


def timely_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions at most 14 days after creation."""
    return prep.timely_conversions(_pairs(spark, data_dir)).select(*OPP_CONTACTS)


def first_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First contacts of each opportunity, ties included."""
    return prep.first_contacts(_pairs(spark, data_dir)).select(*OPP_CONTACTS)


def primary_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First contacts converted within 14 days of creation."""
    return prep.primary_contacts(_pairs(spark, data_dir)).select(*OPP_CONTACTS)


# ---------------------------------------------------------------- attribution

def link_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every touch with every opportunity of its contact, before date rules."""
    log = _log(spark, data_dir)
    return att.link_touches(prep.touches(log), prep.opp_contacts(log)).select(*LINKED)


def attribute_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touches linked to conversions 0 to 90 days later."""
    log = _log(spark, data_dir)
    return att.attribute_in_window(prep.touches(log), prep.opp_contacts(log)).select(*LINKED)


def contact_only_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact touches attributed in the window, lead touches appended."""
    log = _log(spark, data_dir)
    return att.contact_only_mix(prep.touches(log), prep.opp_contacts(log)).select(*LINKED)


def stored_campaign_mix(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The attribution table written once under ``out``, with the log row of each touch (``touch_row``).

    Every function in :mod:`mixlens.plans.outcomes` and :mod:`mixlens.plans.reports`
    can start from this copy, so reports need not build the attribution again.
    """
    return _written(spark, _mix(spark, data_dir, ranked=True), out or _folder(spark, data_dir, "reports"), "campaign_mix")


def campaign_mix(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The attribution table, written once under ``out`` for the reports that follow."""
    return stored_campaign_mix(spark, data_dir, out).select(*CAMPAIGN_MIX)


def lead_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead-only touches attributed through the contact the lead became, in the attribution table's columns."""
    log = _log(spark, data_dir)
    return credit.lead_touch_attribution(log, prep.touches(log), prep.opp_contacts(log)).select(*CAMPAIGN_MIX)


def campaign_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of converting contacts that would be lost without each campaign type."""
    log = _log(spark, data_dir)
    return credit.campaign_removal_effect(prep.touches(log), prep.opp_contacts(log, ranked=False))


def customer_prospect_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribution rows of Customer and Prospect touches."""
    return att.customer_prospect_pairs(_mix(spark, data_dir, ranked=True)).select(*CAMPAIGN_MIX)


def exclude_90plus_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribution rows outside the 90+ days bucket."""
    return att.exclude_90plus_pairs(_mix(spark, data_dir, ranked=True)).select(*CAMPAIGN_MIX)


def unexpired_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched rows and pairs within the 90-day expiry."""
    return att.unexpired_pairs(_mix(spark, data_dir, ranked=True)).select(*CAMPAIGN_MIX)


def late_conversion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched rows and pairs converted more than 14 days after creation."""
    return att.late_conversion_pairs(_mix(spark, data_dir, ranked=True)).select(*CAMPAIGN_MIX)


def attributed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs in 23 columns."""
    return att.attributed(_mix(spark, data_dir, ranked=True)).select(*ATTRIBUTED)


def attributed_opp_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct attributed opportunities."""
    return att.attributed_opp_ids(_mix(spark, data_dir))


# ---------------------------------------------------------------- outcomes

def outcome_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome rows of attributed opportunities."""
    return oc.outcome_lookup(_mix(spark, data_dir), read_opp_info(spark, data_dir))


def slicer_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The flat table of attributed pairs with outcomes, also written as headed CSV under ``out``."""
    out = out or _folder(spark, data_dir, "reports")
    table = _written(spark, _slicer(spark, data_dir, ranked=True).select(*SLICER), out, "slicer_table")
    write_csv_export(table, out)
    return table


def campaign_mix_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attribution row with outcomes."""
    return oc.campaign_mix_outcomes(_mix(spark, data_dir, ranked=True), read_opp_info(spark, data_dir)).select(*CAMPAIGN_MIX_OUTCOMES)


def qualified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying attribution rows with outcomes."""
    return _qualified(spark, data_dir, ranked=True).select(*CAMPAIGN_MIX_OUTCOMES)


# ---------------------------------------------------------------- reports

def win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall win rate in the quarter of creation."""
    return rep.win_rate(_slicer(spark, data_dir))


def win_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate per creation year."""
    return rep.win_rate_by_year(_slicer(spark, data_dir))


def win_rate_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate per creation year and quarter."""
    return rep.win_rate_by_quarter(_slicer(spark, data_dir))


def segment_win_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly win rate of SMB opportunities."""
    return rep.segment_win_rate_by_year(_slicer(spark, data_dir))


def win_rate_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate per active alliance partner."""
    return rep.win_rate_by_partner(_slicer(spark, data_dir))


def win_rate_by_alliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate with and without an alliance reseller."""
    return rep.win_rate_by_alliance(_slicer(spark, data_dir))


def qualified_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall win rate after the three qualification rules."""
    return rep.qualified_win_rate(_slicer(spark, data_dir))


def late_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly win rate of late conversions."""
    return rep.late_win_rate(_slicer(spark, data_dir))


def created_won_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualified pipeline per creation year and the part won that year."""
    return rep.created_won_by_year(_qualified(spark, data_dir))


def created_won_by_campaign_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualified pipeline per campaign year and creation year."""
    return rep.created_won_by_campaign_year(_qualified(spark, data_dir))


def first_contact_created_won_by_campaign_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualified pipeline of first-contact pairs per campaign and creation year."""
    return rep.first_contact_created_won_by_campaign_year(_qualified(spark, data_dir, ranked=True))


def same_year_campaign_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualified pipeline per creation year, with the same-year-touch part."""
    return rep.same_year_campaign_amounts(_qualified(spark, data_dir))


def campaign_scorecard(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Campaign-type scorecards for 2018 and 2019, also written as one headed CSV per year under ``out``."""
    out = out or _folder(spark, data_dir, "reports")
    card = _written(spark, rep.campaign_scorecard(_qualified(spark, data_dir)), out, "campaign_scorecard_table")
    write_scorecards(card, out)
    return card.orderBy("campaign_yr", F.desc("n_camp"), F.col("campaign_type").asc_nulls_last())


def campaign_scorecard_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign-type scorecards for every year."""
    return rep.campaign_scorecard_all_years(_qualified(spark, data_dir))


def campaign_id_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecards per single campaign and year."""
    return rep.campaign_id_scorecard(_qualified(spark, data_dir))


def acc_type_rank_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate per account type and contact rank."""
    return rep.acc_type_rank_win_rate(_slicer(spark, data_dir, ranked=True))


def scorecard_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign-type scorecards per campaign year and quarter."""
    return rep.scorecard_by_quarter(_qualified(spark, data_dir))


def campaign_sub_type_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecards per campaign year, type and sub-type."""
    return rep.campaign_sub_type_scorecard(_qualified(spark, data_dir), _log(spark, data_dir))


def attribution_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit per campaign year and type under first-touch, last-touch and linear attribution."""
    return credit.attribution_model_comparison(_mix(spark, data_dir), read_opp_info(spark, data_dir))


def lead_cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the leads of each creation quarter got."""
    return funnel.lead_cohort_funnel(_log(spark, data_dir), read_opp_info(spark, data_dir))


def pipeline_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opportunities per creation year by how campaigns reached them."""
    log = _log(spark, data_dir)
    pairs = prep.opp_contacts(log, ranked=False)
    return funnel.pipeline_influence(att.link_touches(prep.touches(log), pairs), pairs)


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that each qualification stage took, per campaign type."""
    return funnel.stage_durations(_log(spark, data_dir), _mix(spark, data_dir))


def attribution_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualified opportunities per campaign year as known at each year's end, and how late rows changed them."""
    return restatement.attribution_restatement(_log(spark, data_dir))


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions of touched contacts against those of comparable contacts, per campaign type."""
    log = _log(spark, data_dir)
    return lift.campaign_lift(log, prep.touches(log), prep.opp_contacts(log, ranked=False))


def touch_lag_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribution rows per campaign type and larger-lag bucket."""
    return rep.touch_lag_mix(_mix(spark, data_dir))


# ---------------------------------------------------------------- data quality

def event_log_validation(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Log rows the build would drop or misread, one row per broken rule, written to a quarantine table under ``out``."""
    flags = qa.validation_flags(_log(spark, data_dir))
    return _written(spark, flags, out or _folder(spark, data_dir, "ingest"), "quarantine")


def duplicate_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact-opportunity pairs converted more than once."""
    return qa.duplicate_conversions(_log(spark, data_dir))


def opp_amount_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opportunities whose conversion rows disagree on the amount."""
    return qa.opp_amount_conflicts(_log(spark, data_dir))


def outcome_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated ids of the outcome table."""
    return qa.outcome_id_conflicts(read_opp_info(spark, data_dir))


def unmatched_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed opportunities without an outcome row."""
    return qa.unmatched_outcomes(_mix(spark, data_dir), read_opp_info(spark, data_dir))


def account_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts whose account type differs between rows."""
    return qa.account_type_drift(_log(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late log rows arrive, per load month."""
    return qa.late_arrivals(_log(spark, data_dir))


# ---------------------------------------------------------------- diagnostics

def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored event type."""
    return diag.value_counts(_log(spark, data_dir), "event_type")


def campaign_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per campaign type."""
    return diag.value_counts(_log(spark, data_dir), "campaign_type")


def outcome_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment and reseller frequencies among fetched outcome rows."""
    return diag.stacked_value_counts(outcome_lookup(spark, data_dir), ["customer_segment_c", "alliance_resell"])


def slicer_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stage names in the flat export."""
    return diag.value_counts(_slicer(spark, data_dir), "stage_name")


def id_null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows by which of lead id and contact id are missing."""
    return diag.id_null_patterns(_log(spark, data_dir))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after each stage of the build."""
    log = _log(spark, data_dir)
    pairs = prep.opp_contacts(log, ranked=False)
    return diag.stage_row_counts(log, pairs, att.link_touches(prep.touches(log), pairs))


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct opportunities, campaigns, contacts and leads per attribution stage."""
    log = _log(spark, data_dir)
    return diag.entity_counts(att.link_touches(prep.touches(log), prep.opp_contacts(log, ranked=False)))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count, null count and first value of each log column."""
    return diag.column_profile(_log(spark, data_dir))


def partner_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched outcome rows per active alliance partner."""
    return diag.partner_ranking(outcome_lookup(spark, data_dir))


def rank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per account type and contact rank."""
    return diag.rank_counts(_pairs(spark, data_dir))


def timely_rank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timely conversions per contact rank."""
    return diag.timely_rank_counts(_pairs(spark, data_dir))


def max_rank_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opportunities per highest contact rank."""
    return diag.max_rank_distribution(_pairs(spark, data_dir))


def contacts_per_opp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opportunities per number of primary contacts."""
    return diag.contacts_per_opp(prep.primary_contacts(_pairs(spark, data_dir)))


def lag_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median conversion lag per contact rank."""
    return diag.lag_by_rank(_pairs(spark, data_dir))


def late_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag spread of late first contacts."""
    return diag.late_lag_stats(_pairs(spark, data_dir))


def lag_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of the conversion lag per contact rank."""
    return diag.lag_box_stats(_pairs(spark, data_dir))


def opp_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opportunity count and amount under three contact selections."""
    return diag.opp_totals(_pairs(spark, data_dir))


def timely_customer_prospect_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opportunity count and amount with a timely Customer or Prospect conversion."""
    return diag.timely_customer_prospect_totals(_pairs(spark, data_dir))


def conversion_lag_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions per account type and lag bucket."""
    return diag.conversion_lag_buckets(_pairs(spark, data_dir))


# ---------------------------------------------------------------- raw export

def event_log_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The raw text export typed by column name.

    Written under ``out`` as table ``event_log``; table ``parse_failures``
    beside it counts the cells of each column that could not be read.
    """
    out, raw = out or _folder(spark, data_dir, "ingest"), read_export_text(spark, data_dir)
    write_table(ingest.parse_failures(raw), out, "parse_failures")
    return _written(spark, ingest.type_export(raw), out, "event_log")


def csv_attribution_build(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The flat export built from the raw text export of the log, with every other output written under ``out``."""
    out = out or _folder(spark, data_dir, "export-build")
    return rf.build_from_export(spark, read_export_text(spark, data_dir), read_opp_info(spark, data_dir), out)


def export_append(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rows of the raw text export that the log lacks; the grown log is written under ``out`` as table ``event_log``."""
    return append.append_export(_log(spark, data_dir), read_export_text(spark, data_dir), out or _folder(spark, data_dir, "grown-log"))


def extra_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guessed types of the export's undeclared columns."""
    return ingest.infer_column_types(read_export_text(spark, data_dir))


# ---------------------------------------------------------------- approximate and learned

def approx_scorecard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard counts from distinct-count sketches."""
    return apx.approx_scorecard_counts(_qualified(spark, data_dir))


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct persons per campaign."""
    return apx.approx_campaign_reach(_touches(spark, data_dir))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate lag quartiles per contact rank."""
    return apx.approx_lag_quantiles(_pairs(spark, data_dir))


def person_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead and contact ids grouped by person."""
    return identity.person_identity_groups(_log(spark, data_dir))


def win_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated chance of winning for each open attributed opportunity."""
    return propensity.win_propensity(_mix(spark, data_dir), read_opp_info(spark, data_dir))


# ---------------------------------------------------------------- streaming

def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # A pattern that only the table's own name fits: a stream may start from it whether it is a file or a folder.
    return log_stream(spark, f"{data_dir.rstrip('/')}/[c]rm_events.parquet", _log(spark, data_dir).schema)


def campaign_mix_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attribution table maintained from the log read as a stream, after all rows arrived."""
    job = IncrementalAttribution(_folder(spark, data_dir, "campaign-mix"))
    run_to_completion(job.start(_log_stream(spark, data_dir)))
    return read_buckets(spark, job.root, "campaign_mix")


def opp_contacts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contact-opportunity table maintained from the streaming log."""
    job = IncrementalAttribution(_folder(spark, data_dir, "opp-contacts"))
    run_to_completion(job.start(_log_stream(spark, data_dir)))
    return read_buckets(spark, job.root, "opp_contacts")


def touch_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily touch counts per campaign maintained from the streaming log."""
    job = TouchCountsStream(_folder(spark, data_dir, "touch-counts"))
    run_to_completion(job.start(_log_stream(spark, data_dir)))
    return read_buckets(spark, job.root, "touch_counts")


# ---------------------------------------------------------------- end to end

def attribution_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write the attribution table, flat export and scorecards; one row per output."""
    root = _folder(spark, data_dir, "refresh")
    return rf.attribution_refresh(spark, _log(spark, data_dir), read_opp_info(spark, data_dir), root)
