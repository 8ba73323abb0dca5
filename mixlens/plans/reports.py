"""Pipeline reports: win rates, yearly pipeline and campaign scorecards.

Linked rows repeat an opportunity's amount once per touch, so every report
first keeps one row per opportunity (or per opportunity and campaign year):
the row of the earliest kept touch, then the smallest stage name and close
date of repeated outcome rows.  Totals follow the null rules in
:mod:`mixlens.functions.strict`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlens.functions import quarter_label, ratio, strict_sum, strict_sum_where
from mixlens.operators import asc_nulls_last_key, first_per_key
from mixlens.plans.attribute import customer_prospect_pairs, exclude_90plus_pairs
from mixlens.plans.result_sql import first_rows_sql, scorecard_sql, with_tables
from mixlens.rules import DEFAULT_RULES, Rules
from mixlens.schema import OPP_INFO


def first_rows(df: DataFrame, keys: Sequence[str] = ("opp_id",)) -> DataFrame:
    """One row per ``keys``: lowest ``touch_row``, then smallest stage name and close date, nulls last."""
    tail = [c for c in OPP_INFO[1:] if c in df.columns and c not in ("stage_name", "close_date")]
    order = ["touch_row", *asc_nulls_last_key("stage_name", "close_date", *tail)]
    return first_per_key(df, list(keys), order)


def won_in_quarter_condition() -> Column:
    """Won, in the same quarter and year as the opportunity was created."""
    return (
        (F.col("create_date_qtr") == F.col("closed_date_qtr"))
        & (F.col("create_date_yr") == F.col("close_date_yr"))
        & (F.col("op_status") == F.lit("Closed Won"))
    )


def won_same_year_condition(rules: Rules = DEFAULT_RULES) -> Column:
    """Raw stage is the won stage and the close year is the creation year."""
    return (F.col("stage_name") == F.lit(rules.won_stage)) & (F.col("close_date_yr") == F.col("create_date_yr"))


def _grouped(df: DataFrame, by: Sequence[str], *aggs: Column) -> DataFrame:
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def win_rate_table(firsts: DataFrame, by: Sequence[str] = (), count_opps: bool = False) -> DataFrame:
    """``created_amount``, ``won_in_qtr`` and ``wn_rate`` over first rows, per ``by``."""
    aggs = [
        strict_sum("opp_amount").alias("created_amount"),
        strict_sum_where("opp_amount", won_in_quarter_condition()).alias("won_in_qtr"),
    ]
    if count_opps:
        aggs.insert(0, F.count(F.lit(1)).alias("n_opps"))
    out = _grouped(firsts, by, *aggs).withColumn("wn_rate", ratio("won_in_qtr", "created_amount"))
    return out.orderBy(*[F.col(c).asc_nulls_last() for c in by]) if by else out


def win_rate(slicer_rows: DataFrame) -> DataFrame:
    """Overall pipeline created and the part won in its quarter of creation."""
    return win_rate_table(first_rows(slicer_rows))


def win_rate_by_year(slicer_rows: DataFrame) -> DataFrame:
    """:func:`win_rate` per opportunity creation year."""
    return win_rate_table(first_rows(slicer_rows), ["create_date_yr"])


def win_rate_by_quarter(slicer_rows: DataFrame) -> DataFrame:
    """:func:`win_rate` per creation year and quarter."""
    return win_rate_table(first_rows(slicer_rows), ["create_date_yr", "create_date_qtr"])


def segment_win_rate_by_year(slicer_rows: DataFrame, segment: str = "SMB") -> DataFrame:
    """Yearly win rate of one customer segment; the segment filter runs first."""
    rows = slicer_rows.filter(F.col("customer_segment_c") == F.lit(segment))
    return win_rate_table(first_rows(rows), ["create_date_yr"])


def win_rate_by_partner(slicer_rows: DataFrame) -> DataFrame:
    """Win rate per active alliance partner of each opportunity's first row."""
    return win_rate_table(first_rows(slicer_rows), ["active_alliance_partner"], count_opps=True)


def win_rate_by_alliance(slicer_rows: DataFrame) -> DataFrame:
    """Win rate with and without an alliance reseller."""
    return win_rate_table(first_rows(slicer_rows), ["alliance"], count_opps=True)


def acc_type_rank_win_rate(slicer_rows: DataFrame) -> DataFrame:
    """Win rate per account type and contact rank; an opportunity counts once under each label it has."""
    by = "acc_type_cont_rank_txt"
    won = F.coalesce(won_in_quarter_condition(), F.lit(False))
    out = first_rows(slicer_rows, [by, "opp_id"]).groupBy(by).agg(
        F.count(F.lit(1)).alias("n_opps"),
        F.count_if(won).alias("n_won_in_qtr"),
        strict_sum("opp_amount").alias("created_amount"),
        strict_sum_where("opp_amount", won).alias("won_in_qtr"),
    )
    return out.withColumn("wn_rate", ratio("won_in_qtr", "created_amount")).orderBy(F.col(by).asc_nulls_last())


def qualified_win_rate(slicer_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Overall win rate after the account-type, 90+ days and timeliness rules.

    The rules filter pairs before deduplication, so one qualifying pair is
    enough for an opportunity to count.
    """
    rows = exclude_90plus_pairs(customer_prospect_pairs(slicer_rows, rules))
    rows = rows.filter(F.col("opp_cr_to_conv_days") <= rules.max_days)
    return win_rate_table(first_rows(rows))


def late_win_rate(slicer_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Yearly win rate of unexpired Customer and Prospect pairs that converted late."""
    rows = customer_prospect_pairs(slicer_rows, rules).filter(
        (F.col("camp_to_opp_cr_conv_max_days") <= rules.expiry_days)
        & (F.col("opp_cr_to_conv_days") > rules.max_days)
    )
    return win_rate_table(first_rows(rows), ["create_date_yr"])


def created_won_table(firsts: DataFrame, by: Sequence[str], rules: Rules = DEFAULT_RULES, same_year_camp: bool = False) -> DataFrame:
    """``created_amount_total`` and ``won_from_created_same_yr`` per ``by``."""
    aggs = [strict_sum("opp_amount").alias("created_amount_total")]
    if same_year_camp:
        same = F.col("campaign_yr") == F.col("create_date_yr")
        aggs.append(strict_sum_where("opp_amount", same).alias("created_amount_curr_year_camp"))
    aggs.append(strict_sum_where("opp_amount", won_same_year_condition(rules)).alias("won_from_created_same_yr"))
    return _grouped(firsts, by, *aggs).orderBy(*[F.col(c).asc_nulls_last() for c in by])


def created_won_by_year(qualified_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Qualified pipeline per creation year and the part won in that year."""
    return created_won_table(first_rows(qualified_rows), ["create_date_yr"], rules)


def created_won_by_campaign_year(qualified_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per campaign and creation year; an opportunity counts once in each campaign year that touched it."""
    firsts = first_rows(qualified_rows, ["opp_id", "campaign_yr"])
    return created_won_table(firsts, ["campaign_yr", "create_date_yr"], rules)


def first_contact_created_won_by_campaign_year(qualified_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """:func:`created_won_by_campaign_year` over pairs of first contacts only."""
    rows = qualified_rows.filter(F.col("contact_rank") == 1)
    return created_won_table(first_rows(rows, ["opp_id", "campaign_yr"]), ["campaign_yr", "create_date_yr"], rules)


def same_year_campaign_amounts(qualified_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per creation year, with the part whose first touch came in the same year."""
    return created_won_table(first_rows(qualified_rows), ["create_date_yr"], rules, same_year_camp=True)


def scorecard_table(
    rows: DataFrame, by: Sequence[str], count_campaigns: bool = True, smallest: Sequence[str] = ()
) -> DataFrame:
    """Distinct campaigns, leads, contacts and opportunities per ``by``, with amount and yields.

    ``amount_open`` sums each opportunity's largest non-null amount once; it
    is unknown (null) when an opportunity has no amount at all.  Columns in
    ``smallest`` are added with their smallest value per group.

    One pass over ``rows``: each row becomes a member row (its ids) and, when
    it has an opportunity, an amount row (opportunity and amount).  A grouped
    step keeps distinct member rows and the largest amount per opportunity; a
    second one counts members and sums amounts per ``by``.  Both steps are
    grouped aggregates that Spark combines map-side, so an opportunity or
    campaign holding a large share of the rows sends one partial row per task
    to the shuffle, and no window gathers a key's rows in one task.
    """
    ids = ["campaign_id", "lead_id", "contact_id", "opp_id"]
    kept = [c for c in [*ids, *smallest] if c not in by]
    typed_null = {c: F.lit(None).cast(rows.schema[c].dataType) for c in kept}
    member = F.struct(F.lit(False).alias("_is_amount"), *[F.col(c).alias(c) for c in kept],
                      F.lit(None).cast("double").alias("opp_amount"))
    amount_row = F.struct(F.lit(True).alias("_is_amount"),
                          *[(F.col(c) if c == "opp_id" else typed_null[c]).alias(c) for c in kept],
                          F.col("opp_amount").cast("double").alias("opp_amount"))
    split = F.when(F.col("opp_id").isNotNull(), F.array(member, amount_row)).otherwise(F.array(member))
    exploded = rows.select(*by, F.explode(split).alias("_r")).select(*by, "_r.*")
    step = exploded.groupBy(*by, "_is_amount", *kept).agg(F.max("opp_amount").alias("_amt"))

    is_member = ~F.col("_is_amount")

    def distinct_members(c: str) -> Column:
        x = F.col(c)
        has_null = F.coalesce(F.max(F.when(is_member & x.isNull(), F.lit(1)).otherwise(F.lit(0))), F.lit(0))
        return F.count_distinct(F.when(is_member, x)) + has_null.cast("bigint")

    names = {"lead_id": "n_leads", "contact_id": "n_contacts", "opp_id": "n_opps_open", "campaign_id": "n_camp"}
    counted = ["lead_id", "contact_id", "opp_id"]
    if count_campaigns:
        counted.insert(0, "campaign_id")
    unknown = F.count_if(F.col("_is_amount") & F.col("_amt").isNull())
    amount = F.when(unknown == 0, F.coalesce(F.sum(F.when(F.col("_is_amount"), F.col("_amt"))), F.lit(0.0)))
    out = step.groupBy(*by).agg(
        *[F.min(F.when(is_member, F.col(c))).alias(c) for c in smallest],
        *[distinct_members(c).alias(names[c]) for c in counted],
        amount.alias("amount_open"),
    )
    return out.withColumns(
        {
            "ops_per_memb": ratio("n_opps_open", F.col("n_leads") + F.col("n_contacts")),
            "amount_per_cont_k": ratio("amount_open", "n_contacts", 1000.0),
        }
    )


def campaign_scorecard_all_years(qualified_rows: DataFrame) -> DataFrame:
    """Campaign-type scorecard for every campaign year present."""
    out = scorecard_table(qualified_rows, ["campaign_yr", "campaign_type"])
    return out.orderBy(F.col("campaign_yr").asc_nulls_last(), F.desc("n_camp"), F.col("campaign_type").asc_nulls_last())


def scorecard_by_quarter(qualified_rows: DataFrame) -> DataFrame:
    """Campaign-type scorecard per campaign year and quarter; an opportunity counts in each quarter that touched it."""
    by = ["campaign_yr", "campaign_qtr", "campaign_type"]
    out = scorecard_table(qualified_rows.withColumn("campaign_qtr", quarter_label("campaign_date")), by)
    return out.orderBy(*[F.col(c).asc_nulls_last() for c in by])


def campaign_sub_type_scorecard(qualified_rows: DataFrame, log: DataFrame) -> DataFrame:
    """Scorecard per campaign year, type and sub-type; the sub-type is that of each touch's own log row."""
    kinds = log.filter(F.col("campaign_id").isNotNull()).select(F.col("event_row").alias("touch_row"), "campaign_sub_type")
    by = ["campaign_yr", "campaign_type", "campaign_sub_type"]
    out = scorecard_table(qualified_rows.join(kinds, "touch_row"), by)
    return out.orderBy(F.col("campaign_yr").asc_nulls_last(), F.desc("n_camp"), *[F.col(c).asc_nulls_last() for c in by[1:]])


def campaign_scorecard(qualified_rows: DataFrame, years: Sequence[int] = DEFAULT_RULES.scorecard_years) -> DataFrame:
    """Campaign-type scorecard for the given campaign years, largest ``n_camp`` first within a year."""
    rows = qualified_rows.filter(F.col("campaign_yr").isin(*years))
    return campaign_scorecard_all_years(rows)


def campaign_id_scorecard(qualified_rows: DataFrame) -> DataFrame:
    """Scorecard per campaign and campaign year, to rank single campaigns.

    ``campaign_type`` is the campaign's type on its rows, the smallest if
    they differ.
    """
    by = ["campaign_yr", "campaign_id"]
    card = scorecard_table(qualified_rows, by, count_campaigns=False, smallest=["campaign_type"])
    cols = ["campaign_yr", "campaign_id", "campaign_type", "n_leads", "n_contacts", "n_opps_open",
            "amount_open", "ops_per_memb", "amount_per_cont_k"]
    return card.select(*cols).orderBy(F.col("campaign_yr").asc_nulls_last(), F.desc_nulls_last("amount_open"), "campaign_id")


def touch_lag_mix(mix: DataFrame) -> DataFrame:
    """Attribution rows per campaign type and larger-lag bucket."""
    touch = F.struct("campaign_id", "contact_id", "lead_id", "event_type")
    return (
        mix.groupBy("campaign_type", "camp_to_opp_cr_conv_max_cat")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("opp_id").alias("n_opps"),
            F.count_distinct(touch).alias("n_touches"),
        )
        .orderBy(F.col("campaign_type").asc_nulls_last(), F.col("camp_to_opp_cr_conv_max_cat").asc_nulls_last())
    )


# DuckDB statements of the results, for checking.
ACC_TYPE_RANK_WIN_RATE_SQL = with_tables(f"""SELECT acc_type_cont_rank_txt, n_opps, n_won_in_qtr, created_amount, won_in_qtr,
  CASE WHEN created_amount <> 0 THEN won_in_qtr / created_amount END AS wn_rate
FROM (SELECT acc_type_cont_rank_txt, count(*) AS n_opps, count(*) FILTER (WHERE won) AS n_won_in_qtr,
        CASE WHEN count(*) = count(opp_amount) THEN sum(opp_amount) END AS created_amount,
        CASE WHEN count(*) FILTER (WHERE won AND opp_amount IS NULL) = 0 THEN coalesce(sum(opp_amount) FILTER (WHERE won), 0) END AS won_in_qtr
      FROM (SELECT *, op_status = 'Closed Won' AND date_trunc('quarter', close_date) = date_trunc('quarter', opp_created_date) AS won
            FROM {first_rows_sql('slicer', 'opp_id, acc_type_cont_rank_txt')}) GROUP BY ALL)""", outcomes=True)

SCORECARD_BY_QUARTER_SQL = with_tables(
    scorecard_sql("(SELECT *, 'Q' || quarter(campaign_date) AS campaign_qtr FROM qualified)", "campaign_yr, campaign_qtr, campaign_type"), outcomes=True)

CAMPAIGN_SUB_TYPE_SCORECARD_SQL = with_tables(
    scorecard_sql("(SELECT q.*, e.campaign_sub_type FROM qualified q JOIN crm_events e ON e.event_row = q.touch_row)",
                  "campaign_yr, campaign_type, campaign_sub_type"), outcomes=True)
