"""Adding each opportunity's outcome from the sales database.

The outcome table is keyed by opportunity id but may repeat an id; every
matching row gives one output row.  Rows without an opportunity are spread
over partitions instead of sharing one, and Spark broadcasts the outcome
side only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.functions import alliance_flag, opp_status, quarter_label
from mixlens.operators import left_join_on_nonnull_key
from mixlens.plans.attribute import attributed, qualifying_pairs
from mixlens.rules import DEFAULT_RULES, Rules
from mixlens.schema import CAMPAIGN_MIX, OPP_INFO, OUTCOME, SLICER


def outcome_rows(opp_info: DataFrame) -> DataFrame:
    """The seven outcome columns, with ``close_date`` as a date."""
    return opp_info.select(*[F.to_date("close_date").alias(c) if c == "close_date" else c for c in OPP_INFO])


def with_outcomes(
    df: DataFrame, opp_info: DataFrame, rules: Rules = DEFAULT_RULES, salt: str = "touch_row"
) -> DataFrame:
    """Append the outcome, status, close and creation periods and the alliance flag.

    ``salt`` names a column that spreads rows without an opportunity over
    partitions.
    """
    joined = left_join_on_nonnull_key(df, outcome_rows(opp_info), "opp_id", right_key="id", salt=salt)
    return joined.withColumns(
        {
            "op_status": opp_status("stage_name", rules.won_stage, rules.lost_stages),
            "closed_date_qtr": quarter_label("close_date"),
            "close_date_yr": F.year("close_date"),
            "create_date_qtr": quarter_label("opp_created_date"),
            "create_date_yr": F.year("opp_created_date"),
            "alliance": alliance_flag("alliance_resell"),
        }
    )


def slicer(mix: DataFrame, opp_info: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The flat table of attributed pairs with outcomes, without qualification filters."""
    return with_outcomes(attributed(mix), opp_info, rules).select(*SLICER, "touch_row")


def campaign_mix_outcomes(mix: DataFrame, opp_info: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every attribution row with its outcome columns."""
    return with_outcomes(mix, opp_info, rules).select(*CAMPAIGN_MIX, *OUTCOME, "touch_row")


def qualified(mix: DataFrame, opp_info: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Attribution rows passing the three qualification rules, with outcomes."""
    return with_outcomes(qualifying_pairs(mix, rules), opp_info, rules).select(*CAMPAIGN_MIX, *OUTCOME, "touch_row")


def outcome_lookup(mix: DataFrame, opp_info: DataFrame) -> DataFrame:
    """Outcome rows of attributed opportunities only, repeats kept.

    A left-semi join: each outcome row appears once whatever the number of
    pairs, and the distinct ids are found with a map-side combined aggregate.
    """
    ids = mix.filter(F.col("opp_id").isNotNull()).select(F.col("opp_id").alias("id")).distinct()
    return outcome_rows(opp_info).join(ids, on="id", how="left_semi")
