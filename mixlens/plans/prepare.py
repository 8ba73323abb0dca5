"""From the raw event log to conversions and campaign touches.

Two tables come out of the log.  ``opp_contacts`` holds one row per contact
and opportunity it converted to; ``touches`` one row per campaign membership.
Both keep the first log row of each key (lowest ``event_row``), because the
log repeats events and a later row may carry a different date.  Internal
columns ``conv_row`` and ``touch_row`` remember which log row was kept; the
reports use them to pick first rows and the public outputs drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.functions import (
    conversion_lag_bucket,
    days_between,
    rank_label,
    utc_date,
    year_at_least,
    year_quarter_label,
)
from mixlens.operators import first_per_key, ranks_with_nulls_apart
from mixlens.rules import DEFAULT_RULES, Rules
from mixlens.schema import NORMALIZED_DATES, OPP_CONTACTS, TOUCH_KEY, TOUCHES


def normalize_events(log: DataFrame) -> DataFrame:
    """Truncate four timestamps to UTC dates, add year and quarter labels, lower-case the event type."""
    out = log.withColumns({c: utc_date(c) for c in NORMALIZED_DATES})
    return out.withColumns(
        {
            "event_type": F.lower("event_type"),
            "create_yr_qtr": year_quarter_label("lead_created_date"),
            "event_yr_qtr": year_quarter_label("event_date"),
            "created_yr": F.year("lead_created_date"),
            "event_yr": F.year("event_date"),
        }
    )


def is_event_type(event_type: str) -> F.Column:
    """The row's event type, lower-cased but not trimmed, equals ``event_type``."""
    return F.lower(F.col("event_type")) == F.lit(event_type)


def conversion_events(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Conversion rows of opportunities created from ``first_year`` on, with both ids, before deduplication."""
    return log.filter(
        year_at_least("opp_created_date", rules.first_year)
        & F.col("contact_id").isNotNull()
        & F.col("opp_id").isNotNull()
        & is_event_type(rules.conversion_type)
    )


def campaign_events(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows of any type that carry a campaign id and are dated from ``first_year`` on."""
    return log.filter(F.col("campaign_id").isNotNull() & year_at_least("event_date", rules.first_year))


# Log columns each table keeps from a first row, besides its key and event_row.
CONVERSION_FIELDS = ("opp_amount", "opp_created_date", "event_date", "opportunity_source", "account_type", "keyplayer_role")
TOUCH_FIELDS = ("event_date", "campaign_type", "account_type")


def conversion_rows(log: DataFrame, rules: Rules = DEFAULT_RULES, extra: tuple[str, ...] = ()) -> DataFrame:
    """Conversion rows reduced to the pair key, the kept fields, ``event_row`` and ``extra`` columns."""
    return conversion_events(log, rules).select("contact_id", "opp_id", *CONVERSION_FIELDS, "event_row", *extra)


def touch_event_rows(log: DataFrame, rules: Rules = DEFAULT_RULES, extra: tuple[str, ...] = ()) -> DataFrame:
    """Campaign rows reduced to the touch key (event type lower-cased), the kept fields, ``event_row`` and ``extra`` columns."""
    return campaign_events(log, rules).select(
        "campaign_id", "lead_id", "contact_id", F.lower("event_type").alias("event_type"), *TOUCH_FIELDS, "event_row", *extra
    )


def pairs_from_first_rows(first: DataFrame, ranked: bool = True) -> DataFrame:
    """Finish ``opp_contacts`` from one conversion row per (contact_id, opp_id); without ``ranked``, ranks are null."""
    pairs = first.select(
        "contact_id",
        "opp_id",
        "opp_amount",
        utc_date("opp_created_date").alias("opp_created_date"),
        utc_date("event_date").alias("opp_conv_date"),
        "opportunity_source",
        "account_type",
        "keyplayer_role",
        F.col("event_row").alias("conv_row"),
    )
    pairs = pairs.withColumn("opp_conv_yr", F.year("opp_conv_date")).withColumn(
        "opp_cr_to_conv_days", days_between("opp_created_date", "opp_conv_date")
    )
    pairs = pairs.withColumn("opp_cr_to_conv_cat", conversion_lag_bucket("opp_cr_to_conv_days"))
    ranks = {"contact_rank": ["opp_id"], "acc_type_cont_rank": ["opp_id", "account_type"]}
    if not ranked:
        none = F.lit(None)
        pairs = pairs.withColumns({**{r: none.cast("int") for r in ranks}, "acc_type_cont_rank_txt": none.cast("string")})
        return pairs.select(*OPP_CONTACTS, "conv_row")
    pairs = ranks_with_nulls_apart(pairs, ranks, "opp_conv_date", "conv_row")
    pairs = pairs.withColumn("acc_type_cont_rank_txt", rank_label("account_type", "acc_type_cont_rank"))
    return pairs.select(*OPP_CONTACTS, "conv_row")


def touches_from_first_rows(first: DataFrame) -> DataFrame:
    """Finish ``touches`` from one campaign row per touch key."""
    out = first.select(
        "campaign_id", "lead_id", "contact_id", "event_type",
        utc_date("event_date").alias("campaign_date"), "campaign_type", "account_type",
        F.col("event_row").alias("touch_row"),
    ).withColumn("campaign_yr", F.year("campaign_date"))
    return out.select(*TOUCHES, "touch_row")


def opp_contacts(log: DataFrame, rules: Rules = DEFAULT_RULES, ranked: bool = True) -> DataFrame:
    """One row per (contact_id, opp_id) with conversion lag, lag bucket and ranks.

    The pair's first conversion row (lowest ``event_row``) decides its date.
    ``contact_rank`` orders the opportunity's contacts by conversion date with
    ties sharing the lowest rank; ``acc_type_cont_rank`` does the same within
    each account type.  Both cost two joins; without ``ranked`` they are null.  Keeps the internal column ``conv_row``.
    """
    first = first_per_key(conversion_rows(log, rules), ["contact_id", "opp_id"], ["event_row"])
    return pairs_from_first_rows(first, ranked)


def touches(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per campaign membership: (campaign, contact, lead, lower-cased event type).

    Conversion rows that carry a campaign id count as touches too.  Keeps the
    internal column ``touch_row``, the log row that was kept.
    """
    return touches_from_first_rows(first_per_key(touch_event_rows(log, rules), list(TOUCH_KEY), ["event_row"]))


def touches_of_type(touch_rows: DataFrame, event_type: str = DEFAULT_RULES.contact_touch_type) -> DataFrame:
    """Touches of one kind: ``campaign as contact`` by default, or ``campaign as lead``."""
    return touch_rows.filter(F.col("event_type") == F.lit(event_type.lower()))


def timely_conversions(pairs: DataFrame, max_days: int = DEFAULT_RULES.max_days) -> DataFrame:
    """Conversions at most ``max_days`` after creation; negative lags pass, null lags do not."""
    return pairs.filter(F.col("opp_cr_to_conv_days") <= max_days)


def first_contacts(pairs: DataFrame) -> DataFrame:
    """Each opportunity's first contacts, ties included."""
    return pairs.filter(F.col("contact_rank") == 1)


def primary_contacts(pairs: DataFrame, max_days: int = DEFAULT_RULES.max_days) -> DataFrame:
    """First contacts who converted within ``max_days`` of the opportunity's creation."""
    return timely_conversions(first_contacts(pairs), max_days)
