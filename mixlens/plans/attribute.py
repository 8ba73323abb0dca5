"""Linking campaign touches to the opportunities their contacts converted to.

A touch pairs with every opportunity of the same contact (many to many), so
each linked row carries the opportunity's full amount; reports must take
each opportunity once before summing.  The date rules run after the join: a
touch whose pairs all fail them disappears rather than becoming unmatched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.functions import days_between, label_missing, larger_lag, touch_lag_bucket
from mixlens.operators import left_join_on_nonnull_key
from mixlens.rules import DEFAULT_RULES, TOUCH_LAG_LABELS, Rules
from mixlens.schema import ATTRIBUTED, CAMPAIGN_MIX, LINKED, LINKED_OPP, TOUCHES
from mixlens.plans.prepare import touches_of_type


def _linkable(pairs: DataFrame) -> DataFrame:
    return pairs.select("contact_id", *LINKED_OPP)


def link_touches(touch_rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every touch with every opportunity of its contact; unmatched touches stay once.

    Keeps the touch's own ``account_type``.  Touches without a contact cannot
    match and are spread over partitions by their log row.  Keeps the
    internal ``touch_row``.
    """
    linked = left_join_on_nonnull_key(
        touch_rows.select(*TOUCHES, "touch_row"), _linkable(pairs), "contact_id", salt="touch_row"
    )
    linked = linked.withColumn("opp_cr_to_conv_cat", label_missing("opp_cr_to_conv_cat"))
    return linked.select(*LINKED, "touch_row")


def with_touch_lags(linked: DataFrame) -> DataFrame:
    """Add the three touch lags and their buckets."""
    out = linked.withColumns(
        {
            "camp_to_opp_conv_days": days_between("campaign_date", "opp_conv_date"),
            "camp_to_opp_cr_days": days_between("campaign_date", "opp_created_date"),
        }
    )
    out = out.withColumn(
        "camp_to_opp_cr_conv_max_days", larger_lag("camp_to_opp_conv_days", "camp_to_opp_cr_days")
    )
    return out.withColumns(
        {
            "camp_to_opp_conv_cat": touch_lag_bucket("camp_to_opp_conv_days"),
            "camp_to_opp_cr_cat": touch_lag_bucket("camp_to_opp_cr_days"),
            "camp_to_opp_cr_conv_max_cat": touch_lag_bucket("camp_to_opp_cr_conv_max_days"),
        }
    )


def campaign_mix(touch_rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The attribution table: touches linked to opportunities converted on or after the touch.

    A matched pair stays only when ``campaign_date <= opp_conv_date``; expired
    pairs are labelled by their lag buckets, not removed.
    """
    linked = link_touches(touch_rows, pairs)
    kept = linked.filter(F.col("opp_id").isNull() | (F.col("campaign_date") <= F.col("opp_conv_date")))
    return with_touch_lags(kept).select(*CAMPAIGN_MIX, "touch_row")


def _in_window(expiry_days: int) -> F.Column:
    lag = days_between("campaign_date", "opp_conv_date")
    return F.col("opp_conv_date").isNull() | lag.between(0, expiry_days)


def attribute_in_window(
    touch_rows: DataFrame, pairs: DataFrame, expiry_days: int = DEFAULT_RULES.expiry_days
) -> DataFrame:
    """Touches linked to conversions 0 to ``expiry_days`` days later; rows without a conversion date stay."""
    return link_touches(touch_rows, pairs).filter(_in_window(expiry_days))


def contact_only_mix(touch_rows: DataFrame, pairs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Contact touches attributed within the window, then lead touches appended unattributed.

    Touches of any other type are left out.
    """
    contact = attribute_in_window(touches_of_type(touch_rows, rules.contact_touch_type), pairs, rules.expiry_days)
    lead = touches_of_type(touch_rows, rules.lead_touch_type).select(*TOUCHES, "touch_row")
    lead = lead.select(
        *TOUCHES,
        *[F.lit(None).cast(contact.schema[c].dataType).alias(c) for c in LINKED_OPP],
        "touch_row",
    ).withColumn("opp_cr_to_conv_cat", label_missing("opp_cr_to_conv_cat"))
    return contact.unionByName(lead.select(*LINKED, "touch_row"))


def customer_prospect_pairs(mix: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows whose touched person is a Customer or Prospect account (exact text)."""
    return mix.filter(F.col("account_type").isin(*rules.account_types))


def exclude_90plus_pairs(mix: DataFrame) -> DataFrame:
    """Drop rows whose larger touch lag is in the ``90+ days`` bucket; null buckets stay."""
    top = TOUCH_LAG_LABELS[-1]
    return mix.filter(~F.coalesce(F.col("camp_to_opp_cr_conv_max_cat") == top, F.lit(False)))


def unexpired_pairs(mix: DataFrame, expiry_days: int = DEFAULT_RULES.expiry_days) -> DataFrame:
    """Unmatched rows, and matched rows whose larger touch lag is at most ``expiry_days``."""
    return mix.filter(F.col("opp_id").isNull() | (F.col("camp_to_opp_cr_conv_max_days") <= expiry_days))


def late_conversion_pairs(mix: DataFrame, max_days: int = DEFAULT_RULES.max_days) -> DataFrame:
    """Unmatched rows, and matched rows whose contact converted more than ``max_days`` after creation."""
    return mix.filter(F.col("opp_id").isNull() | (F.col("opp_cr_to_conv_days") > max_days))


def qualifying_pairs(mix: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows passing the account-type, expiry and timeliness rules of the campaign reports."""
    timely = F.col("opp_cr_to_conv_days") <= rules.max_days
    return unexpired_pairs(customer_prospect_pairs(mix, rules), rules.expiry_days).filter(timely)


def attributed(mix: DataFrame) -> DataFrame:
    """Matched touch and opportunity pairs in 23 columns (keeps the internal ``touch_row``)."""
    return mix.filter(F.col("opp_id").isNotNull()).select(*ATTRIBUTED, "touch_row")


def attributed_opp_ids(pairs: DataFrame) -> DataFrame:
    """The distinct opportunities linked to at least one touch."""
    return pairs.filter(F.col("opp_id").isNotNull()).select("opp_id").distinct()
