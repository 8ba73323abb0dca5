"""Dividing credit for converted opportunities among the campaigns that touched them.

The attribution table repeats an opportunity once per touch.  The reports here
share it out instead: by position (first touch, last touch, equal parts), by
what would be lost without a campaign type, or by following a lead to the
contact it became.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixlens.functions import label_missing, opp_status
from mixlens.operators import first_per_key
from mixlens.plans.attribute import campaign_mix, qualifying_pairs
from mixlens.plans.result_sql import MIX_COLUMNS, touch_bucket, with_tables
from mixlens.rules import DEFAULT_RULES, Rules
from mixlens.schema import CAMPAIGN_MIX

# Ends of a path of touches.
START, CONVERTED, NOT_CONVERTED = "start", "converted", "not converted"
# Log rows per block of a contact's day; touches are put in order block by block.
ORDER_BLOCK = 1 << 16


def attribution_model_comparison(mix: DataFrame, opp_info: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Credit of each campaign year and type under first-touch, last-touch and linear attribution.

    Every qualifying opportunity has one credit per model, so the models have
    equal totals.  Touches order by date, then log row.  An opportunity's
    amount is its largest one, 0 without any; it is won if the smallest stage
    name among its outcome rows is the won stage.

    Touches are first grouped per opportunity, campaign year and type.  An
    opportunity then has a handful of rows however often it was touched, and
    only those meet in one task.
    """
    when = F.struct("campaign_date", "touch_row")
    groups = (
        qualifying_pairs(mix, rules)
        .filter(F.col("opp_id").isNotNull())
        .groupBy("opp_id", "campaign_yr", "campaign_type")
        .agg(F.count(F.lit(1)).alias("n"), F.min(when).alias("first"), F.max(when).alias("last"), F.max("opp_amount").alias("amount"))
    )
    opp = Window.partitionBy("opp_id")
    shares = groups.select(
        "opp_id", "campaign_yr", "campaign_type",
        F.coalesce(F.max("amount").over(opp), F.lit(0.0)).alias("amount"),
        (F.col("first") == F.min("first").over(opp)).cast("double").alias("first"),
        (F.col("last") == F.max("last").over(opp)).cast("double").alias("last"),
        (F.col("n") / F.sum("n").over(opp)).alias("linear"),
    )
    credits = shares.unpivot(["opp_id", "campaign_yr", "campaign_type", "amount"], ["first", "last", "linear"], "model", "credit").filter("credit > 0")
    stages = opp_info.groupBy(F.col("id").alias("opp_id")).agg(F.min("stage_name").alias("stage"))
    won = opp_status("stage", rules.won_stage, rules.lost_stages) == "Closed Won"
    part = F.col("credit") * F.col("amount")
    return (
        credits.join(stages, "opp_id", "left")
        .groupBy("model", "campaign_yr", "campaign_type")
        .agg(
            F.sum("credit").alias("n_opps"),
            F.sum(part).alias("amount_open"),
            F.sum(F.when(won, part).otherwise(0.0)).alias("amount_won"),
        )
    )


def contact_paths(touch_rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Touches on each contact's path: ``contact_id``, ``state`` (campaign type), date, log row, ``converted``.

    A contact that converted is followed up to its first conversion, that day
    included, and has no path if none of its conversions has a date.
    """
    ends = pairs.groupBy("contact_id").agg(F.min("opp_conv_date").alias("end"), F.lit(True).alias("converted"))
    return (
        touch_rows.filter(F.col("contact_id").isNotNull())
        .select("contact_id", label_missing("campaign_type").alias("state"), "campaign_date", "touch_row")
        .join(ends, "contact_id", "left")
        .filter(F.col("converted").isNull() | (F.col("campaign_date") <= F.col("end")))
        .withColumn("converted", F.col("converted").isNotNull())
        .drop("end")
    )


def path_transitions(paths: DataFrame, block: int = ORDER_BLOCK) -> DataFrame:
    """How often each state follows another: ``kind`` (start, touch or end), ``state``, ``next``, ``n``.

    Touches are ordered within blocks of a contact's day, of at most ``block``
    rows, and the blocks then among each other.  A contact touched far more
    often than others so brings its blocks into one task, not its touches.
    """
    rows = paths.withColumn("block", F.floor(F.col("touch_row") / block))
    keys = ["contact_id", "campaign_date", "block"]
    follows = F.lead("state").over(Window.partitionBy(*keys).orderBy("touch_row"))
    inside = rows.select("state", follows.alias("next")).filter("next is not null")
    blocks = rows.groupBy(*keys).agg(
        F.min_by("state", "touch_row").alias("head"), F.max_by("state", "touch_row").alias("tail"), F.first("converted").alias("converted")
    )
    order = Window.partitionBy("contact_id").orderBy("campaign_date", "block")
    blocks = blocks.withColumns({"before": F.lag("tail").over(order), "after": F.lead("head").over(order)})
    end = F.when(F.col("converted"), CONVERTED).otherwise(NOT_CONVERTED)

    def step(kind: str, state: Column, following: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), state.alias("state"), following.alias("next"))

    steps = F.array(
        step("start", F.lit(START), F.when(F.col("before").isNull(), F.col("head"))),
        step("touch", F.col("tail"), F.col("after")),
        step("end", F.col("tail"), F.when(F.col("after").isNull(), end)),
    )
    moves = inside.select(F.lit("touch").alias("kind"), "state", "next").union(blocks.select(F.inline(steps)).filter("next is not null"))
    return moves.groupBy("kind", "state", "next").agg(F.count(F.lit(1)).alias("n"))


def removal_effects(counts: dict[tuple[str, str, str], int]) -> dict[str, tuple[float, float, float] | None]:
    """Per state: removal effect, share of credit and credited conversions, or None if nothing converts.

    ``counts`` holds transitions as (kind, state, next), kind being ``start``,
    ``touch`` or ``end``.  The chance h of reaching conversion solves h = Qh + b
    over the states; a state is removed by sending its arrivals nowhere.
    """
    states = sorted({s for kind, s, _ in counts if kind != "start"})
    at = {s: i for i, s in enumerate(states)}
    size = len(states)
    start, moves, ends = np.zeros(size), np.zeros((size, size)), np.zeros((size, 2))
    for (kind, state, following), n in counts.items():
        if kind == "start":
            start[at[following]] += n
        elif kind == "touch":
            moves[at[state], at[following]] += n
        else:
            ends[at[state], int(following == CONVERTED)] += n
    converted = ends[:, 1].sum()
    if not converted:
        return dict.fromkeys(states)
    leaving = moves.sum(axis=1) + ends.sum(axis=1)
    moves, reached, start = moves / leaving[:, None], ends[:, 1] / leaving, start / start.sum()

    def chance(removed: int | None = None) -> float:
        q, b = moves.copy(), reached.copy()
        if removed is not None:
            q[removed], b[removed] = 0.0, 0.0
        return float(start @ np.linalg.solve(np.eye(size) - q, b))

    whole = chance()
    effects = np.array([1 - chance(i) / whole for i in range(size)])
    shares = effects / effects.sum()
    return {s: (float(effects[i]), float(shares[i]), float(shares[i] * converted)) for s, i in at.items()}


def campaign_removal_effect(touch_rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """What share of converting contacts would be lost without each campaign type.

    Contacts move from type to type in the order of their touches and end
    converted or not.  Only the counts of transitions between types reach the
    driver, at most the square of the number of campaign types.
    """
    spark = touch_rows.sparkSession
    paths = contact_paths(touch_rows, pairs)
    counts = {(r.kind, r.state, r.next): r.n for r in path_transitions(paths).collect()}
    rows = [(s, *(found or (None, None, None))) for s, found in removal_effects(counts).items()]
    effects = spark.createDataFrame(rows, "campaign_type string, removal_effect double, credit_share double, converted_credit double")
    contacts = paths.select("contact_id", F.col("state").alias("campaign_type")).distinct()
    contacts = contacts.groupBy("campaign_type").agg(F.count(F.lit(1)).alias("n_contacts"))
    return contacts.join(effects, "campaign_type").select("campaign_type", "n_contacts", "removal_effect", "credit_share", "converted_credit")


def lead_touch_attribution(log: DataFrame, touch_rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Touches logged on a lead alone, attributed through the contact that lead became.

    A lead's contact is the one on its first log row that holds both ids.  The
    rows have the columns of the attribution table, where these touches stay
    unmatched, and can be appended to it.  Keeps the internal ``touch_row``.
    """
    both = log.filter(F.col("lead_id").isNotNull() & F.col("contact_id").isNotNull())
    became = first_per_key(both.select("lead_id", "contact_id", "event_row"), ["lead_id"], ["event_row"]).drop("event_row")
    lead_only = touch_rows.filter(F.col("contact_id").isNull() & F.col("lead_id").isNotNull()).drop("contact_id")
    matched = campaign_mix(lead_only.join(became, "lead_id"), pairs)
    return matched.filter(F.col("opp_id").isNotNull()).select(*CAMPAIGN_MIX, "touch_row")


# DuckDB statements of the results, for checking.
ATTRIBUTION_MODEL_COMPARISON_SQL = with_tables("""SELECT model, campaign_yr, campaign_type, sum(credit) AS n_opps, sum(credit * amount) AS amount_open,
  coalesce(sum(credit * amount) FILTER (WHERE stage = 'Closed Won'), 0) AS amount_won
FROM (
  SELECT q.*, m.model, i.stage, coalesce(max(opp_amount) OVER (PARTITION BY model, opp_id), 0) AS amount,
    CASE model WHEN 'linear' THEN 1 / count(*) OVER (PARTITION BY model, opp_id)
      WHEN 'first' THEN CAST(row_number() OVER (PARTITION BY model, opp_id ORDER BY campaign_date, touch_row) = 1 AS INTEGER)
      ELSE CAST(row_number() OVER (PARTITION BY model, opp_id ORDER BY campaign_date DESC, touch_row DESC) = 1 AS INTEGER) END AS credit
  FROM qualifying q CROSS JOIN (VALUES ('first'), ('last'), ('linear')) m(model)
  LEFT JOIN (SELECT id, min(stage_name) AS stage FROM opp_info GROUP BY id) i ON i.id = q.opp_id
  WHERE q.opp_id IS NOT NULL)
WHERE credit > 0 GROUP BY ALL""")

LEAD_TOUCH_ATTRIBUTION_SQL = with_tables(f"""SELECT {MIX_COLUMNS} FROM (
  SELECT t.* EXCLUDE (contact_id), o.* EXCLUDE (account_type, opp_cr_to_conv_cat), coalesce(opp_cr_to_conv_cat, '(Missing)') AS opp_cr_to_conv_cat,
    datediff('day', campaign_date, opp_conv_date) AS camp_to_opp_conv_days,
    datediff('day', campaign_date, opp_created_date) AS camp_to_opp_cr_days,
    CASE WHEN opp_created_date IS NOT NULL THEN greatest(camp_to_opp_conv_days, camp_to_opp_cr_days) END AS camp_to_opp_cr_conv_max_days,
    {touch_bucket('camp_to_opp_conv_days')} AS camp_to_opp_conv_cat, {touch_bucket('camp_to_opp_cr_days')} AS camp_to_opp_cr_cat,
    {touch_bucket('camp_to_opp_cr_conv_max_days')} AS camp_to_opp_cr_conv_max_cat
  FROM touches t
  JOIN (SELECT lead_id, min_by(contact_id, event_row) AS contact_id FROM crm_events
        WHERE lead_id IS NOT NULL AND contact_id IS NOT NULL GROUP BY lead_id) b ON b.lead_id = t.lead_id
  JOIN opp_contacts o ON o.contact_id = b.contact_id
  WHERE t.contact_id IS NULL AND t.campaign_date <= o.opp_conv_date)""")
