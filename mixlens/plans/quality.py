"""Data-quality checks on the CRM log and the outcome table.

They find the rows and keys the attribution build would silently drop,
collapse or misread: missing ids and dates, repeated conversions, amounts
that disagree, repeated outcome ids and drifting account types.  All are
single-pass filters or grouped aggregates with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.functions import count_distinct_with_null, utc_date
from mixlens.plans.attribute import attributed
from mixlens.plans.prepare import is_event_type
from mixlens.rules import DEFAULT_RULES, Rules
from mixlens.schema import OPP_INFO

_MICROS_PER_DAY = 86_400_000_000


def validation_flags(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per (event_row, rule) for each rule a log row breaks."""
    conv = is_event_type(rules.conversion_type)
    touch = is_event_type(rules.contact_touch_type) | is_event_type(rules.lead_touch_type)
    checks = [
        ("no_event_type", F.col("event_type").isNull()),
        ("no_event_date", F.col("event_date").isNull()),
        ("conversion_without_ids", conv & (F.col("contact_id").isNull() | F.col("opp_id").isNull())),
        ("conversion_without_created_date", conv & F.col("opp_created_date").isNull()),
        ("touch_without_campaign", touch & F.col("campaign_id").isNull()),
        ("negative_amount", F.col("opp_amount") < 0),
    ]
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    rules_col = F.filter(broken, lambda x: x.isNotNull())
    return log.select("event_row", F.explode(rules_col).alias("rule"))


def duplicate_conversions(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Contact-opportunity pairs with several conversion rows, and the date the build keeps."""
    conv = log.filter(
        is_event_type(rules.conversion_type) & F.col("contact_id").isNotNull() & F.col("opp_id").isNotNull()
    ).select("contact_id", "opp_id", "event_row", utc_date("event_date").alias("d"))
    out = conv.groupBy("contact_id", "opp_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_distinct_with_null("d").alias("n_dates"),
        F.min_by(F.struct("event_row", "d"), F.col("event_row")).alias("kept"),
        F.min("d").alias("earliest_conv_date"),
    )
    return out.filter(F.col("n_rows") >= 2).select(
        "contact_id", "opp_id", "n_rows", "n_dates",
        F.col("kept.event_row").alias("kept_event_row"), F.col("kept.d").alias("kept_conv_date"),
        "earliest_conv_date",
    )


def opp_amount_conflicts(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Opportunities whose conversion rows carry two or more distinct amounts."""
    conv = log.filter(is_event_type(rules.conversion_type) & F.col("opp_id").isNotNull())
    out = conv.groupBy("opp_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("opp_amount").alias("n_amounts"),
        F.min("opp_amount").alias("min_amount"),
        F.max("opp_amount").alias("max_amount"),
        F.count_if(F.col("opp_amount").isNull()).alias("n_null"),
    )
    return out.filter(F.col("n_amounts") >= 2)


def outcome_id_conflicts(opp_info: DataFrame) -> DataFrame:
    """Outcome ids occurring more than once, with the number of distinct rows and stages."""
    out = opp_info.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*OPP_INFO)).alias("n_distinct_rows"),
        count_distinct_with_null("stage_name").alias("n_stages"),
    )
    return out.filter(F.col("n_rows") >= 2)


def unmatched_outcomes(mix: DataFrame, opp_info: DataFrame) -> DataFrame:
    """Attributed opportunities with no outcome row, with their number of pairs."""
    per_opp = attributed(mix).groupBy("opp_id").agg(F.count(F.lit(1)).alias("n_pairs"))
    ids = opp_info.select(F.col("id").alias("opp_id"))
    return per_opp.join(ids, on="opp_id", how="left_anti")


def account_type_drift(log: DataFrame) -> DataFrame:
    """Contacts whose rows carry two or more account types (null counting as one)."""
    out = log.filter(F.col("contact_id").isNotNull()).groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_distinct_with_null("account_type").alias("n_types"),
        F.min_by(F.struct("account_type"), F.col("event_row")).alias("first"),
    )
    return out.filter(F.col("n_types") >= 2).select(
        "contact_id", "n_rows", "n_types", F.col("first.account_type").alias("first_type")
    )


def late_arrivals(log: DataFrame, late_days: int = 30) -> DataFrame:
    """Per load month: rows, undated rows, rows loaded over ``late_days`` after the event, worst delay."""
    delay = F.unix_micros("loaded_at") - F.unix_micros("event_date")
    out = log.select(
        F.date_format(utc_date("loaded_at"), "yyyy-MM").alias("load_month"),
        F.col("event_date"),
        delay.alias("delay"),
    ).groupBy("load_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("event_date").isNull()).alias("n_no_date"),
        F.count_if(F.col("delay") > F.lit(late_days * _MICROS_PER_DAY)).alias("n_late"),
        F.max(F.floor(F.col("delay") / F.lit(_MICROS_PER_DAY))).cast("bigint").alias("max_delay_days"),
    )
    return out.orderBy("load_month")
