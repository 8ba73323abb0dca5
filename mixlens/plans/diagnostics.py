"""Diagnostics of the attribution build: frequencies, stage sizes, rank and lag statistics.

These reproduce the checks an analyst runs while building the attribution
table: value counts, row counts after each stage, distinct entities, how
contacts rank within opportunities and how long conversions take.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlens.functions import count_distinct_with_null, days_between, strict_sum
from mixlens.operators import asc_nulls_last_key, first_per_key, share_of_total
from mixlens.plans.prepare import timely_conversions
from mixlens.rules import DEFAULT_RULES, Rules


def value_counts(df: DataFrame, *cols: str, name: str = "n") -> DataFrame:
    """Rows per distinct value combination, null being a value."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).orderBy(
        F.desc(name), *[F.col(c).asc_nulls_last() for c in cols]
    )


def id_null_patterns(log: DataFrame) -> DataFrame:
    """Rows per combination of missing lead id and missing contact id."""
    return log.groupBy(
        F.col("lead_id").isNull().alias("lead_missing"), F.col("contact_id").isNull().alias("contact_missing")
    ).agg(F.count(F.lit(1)).alias("n")).orderBy("lead_missing", "contact_missing")


def stacked_value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, n) for several columns in one pass over ``df``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]))
    return (
        df.select(pairs.alias("p"))
        .groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("column_name", F.desc("n"), F.col("value").asc_nulls_last())
    )


def _stages(rules: Rules) -> dict[str, Column]:
    """Which rows of ``link_touches`` each later stage of the attribution keeps."""
    in_window = F.col("opp_conv_date").isNull() | days_between("campaign_date", "opp_conv_date").between(0, rules.expiry_days)
    mix = F.col("opp_id").isNull() | (F.col("campaign_date") <= F.col("opp_conv_date"))
    return {
        "contact_only_mix": (F.col("event_type") == rules.contact_touch_type) & in_window,
        "attribute_in_window": in_window,
        "link_touches": F.lit(True),
        "campaign_mix": mix,
        "customer_prospect_pairs": mix & F.col("account_type").isin(*rules.account_types),
    }


def stage_row_counts(log: DataFrame, pairs: DataFrame, linked: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Row counts of the log and of each stage of the attribution, all stages from one pass over ``linked``."""
    kept = _stages(rules)
    lead = F.when(F.col("event_type") == rules.lead_touch_type, F.col("touch_row"))
    counts = {name: F.count_if(kept[name]) for name in ("attribute_in_window", "link_touches", "campaign_mix")}
    # Touches of leads are appended once each, whatever they link to.
    counts |= {"touches": F.count_distinct("touch_row"), "contact_only_mix": F.count_if(kept["contact_only_mix"]) + F.count_distinct(lead)}
    stages = linked.agg(*[c.alias(name) for name, c in counts.items()])
    out = stages.unpivot([], list(counts), "stage", "n_rows")
    for name, df in (("event_log", log), ("opp_contacts", pairs)):
        out = out.unionByName(df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("stage", F.lit(name)))
    return out


def entity_counts(linked: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct opportunities, campaigns, contacts and leads per stage (null counts once), from one pass over ``linked``."""
    row = lambda name, opp: F.struct(F.lit(name).alias("stage"), opp.alias("opp_id"))
    stages = [F.when(F.coalesce(test, F.lit(False)), row(name, F.col("opp_id"))) for name, test in _stages(rules).items()]
    unattributed = F.when(F.col("event_type") == rules.lead_touch_type, row("contact_only_mix", F.lit(None).cast("string")))
    rows = linked.select("campaign_id", "contact_id", "lead_id", F.inline(F.array_compact(F.array(*stages, unattributed))))
    names = {"opp_id": "n_opps", "campaign_id": "n_campaigns", "contact_id": "n_contacts", "lead_id": "n_leads"}
    return rows.groupBy("stage").agg(*[count_distinct_with_null(c).alias(n) for c, n in names.items()])


def column_profile(df: DataFrame, order_col: str = "event_row") -> DataFrame:
    """One row per column: position, type, row count, null count and first value as text."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.col(c)).alias(f"_c{i}"))
        aggs.append(F.min_by(F.struct(F.col(c).cast("string").alias("v")), F.col(order_col)).alias(f"_f{i}"))
    one = df.agg(*aggs)
    types = dict(df.dtypes)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(c).alias("column_name"),
                    F.lit(types[c]).alias("data_type"),
                    F.col("_n").alias("n_rows"),
                    (F.col("_n") - F.col(f"_c{i}")).alias("n_nulls"),
                    F.col(f"_f{i}.v").alias("first_value"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )
    return one.select(rows.alias("r")).select("r.*").orderBy("position")


def rank_counts(pairs: DataFrame, by: Sequence[str] = ("account_type",)) -> DataFrame:
    """Contact-opportunity rows per ``by`` and contact rank."""
    return pairs.groupBy(*by, "contact_rank").agg(F.count(F.lit(1)).alias("n")).orderBy(
        *[F.col(c).asc_nulls_last() for c in by], "contact_rank"
    )


def timely_rank_counts(pairs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Timely conversions per contact rank."""
    return rank_counts(timely_conversions(pairs, rules.max_days), by=())


def max_rank_distribution(pairs: DataFrame) -> DataFrame:
    """Opportunities per highest contact rank, with shares."""
    per_opp = pairs.groupBy("opp_id").agg(F.max("contact_rank").alias("max_rank"))
    counts = per_opp.groupBy("max_rank").agg(F.count(F.lit(1)).alias("n"))
    return share_of_total(counts).orderBy("max_rank")


def contacts_per_opp(primary: DataFrame) -> DataFrame:
    """Opportunities per number of distinct primary contacts, with shares."""
    per_opp = primary.groupBy("opp_id").agg(F.count_distinct("contact_id").alias("n_contacts"))
    counts = per_opp.groupBy("n_contacts").agg(F.count(F.lit(1)).alias("n"))
    return share_of_total(counts).orderBy("n_contacts")


def lag_by_rank(pairs: DataFrame) -> DataFrame:
    """Mean and median conversion lag per rank, strict (null if any lag is null) and over known lags.

    Medians are exact.  Spark keeps each group's distinct lag values with
    their counts, which is small for day lags.
    """
    lag = F.col("opp_cr_to_conv_days")
    complete = F.count(F.lit(1)) == F.count(lag)
    return pairs.groupBy("contact_rank").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(lag).alias("n_known"),
        F.when(complete, F.avg(lag)).alias("mean_lag"),
        F.when(complete, F.median(lag)).cast("double").alias("median_lag"),
        F.avg(lag).alias("mean_lag_known"),
        F.median(lag).cast("double").alias("median_lag_known"),
    ).orderBy("contact_rank")


def late_lag_stats(pairs: DataFrame, min_days: int = DEFAULT_RULES.max_days) -> DataFrame:
    """Spread of the lag among first contacts who converted ``min_days`` or more days after creation."""
    lag = F.col("opp_cr_to_conv_days")
    rows = pairs.filter((F.col("contact_rank") == 1) & (lag >= min_days))
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(lag).alias("min_lag"),
        F.max(lag).alias("max_lag"),
        F.avg(lag).alias("mean_lag"),
        F.median(lag).cast("double").alias("median_lag"),
    )


def lag_box_stats(pairs: DataFrame, value: str = "opp_cr_to_conv_days", by: str = "contact_rank") -> DataFrame:
    """Quartiles, whiskers and outlier count per group, nulls dropped.

    Quartiles come from one exact percentile aggregate; the small table of
    fences is joined back to find the whiskers in a second aggregate.
    """
    rows = pairs.filter(F.col(value).isNotNull()).select(by, F.col(value).alias("v"))
    q = rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.percentile(F.col("v"), [0.25, 0.5, 0.75]).alias("q")
    ).select(
        by, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = q.select(by, (F.col("q1") - 1.5 * F.col("iqr")).alias("lo"), (F.col("q3") + 1.5 * F.col("iqr")).alias("hi"))
    w = rows.join(fences, on=by).groupBy(by).agg(
        F.min(F.when(F.col("v") >= F.col("lo"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("hi"), F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < F.col("lo")) | (F.col("v") > F.col("hi"))).alias("n_outliers"),
    )
    return q.join(w, on=by).select(
        by, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "n_outliers"
    ).orderBy(by)


def opp_total(pairs: DataFrame) -> DataFrame:
    """Number of opportunities and their total amount, each opportunity once.

    The row kept per opportunity is the one with the smallest account type
    (nulls last), then the lowest kept conversion row.
    """
    firsts = first_per_key(pairs.select("opp_id", "opp_amount", "account_type", "conv_row"), ["opp_id"],
                           [*asc_nulls_last_key("account_type"), "conv_row"])
    return firsts.agg(F.count(F.lit(1)).alias("n_opps"), strict_sum("opp_amount").alias("total_amount"))


def opp_totals(pairs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """:func:`opp_total` over all pairs, first contacts, and primary contacts, from one pass over ``pairs``."""
    first = F.col("contact_rank") == 1
    scopes = {"all": F.lit(True), "rank_1": first, "primary": first & (F.col("opp_cr_to_conv_days") <= rules.max_days)}
    tags = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in scopes.items()]))
    rows = pairs.select(F.explode(tags).alias("scope"), "opp_id", "opp_amount", "account_type", "conv_row")
    firsts = first_per_key(rows, ["scope", "opp_id"], [*asc_nulls_last_key("account_type"), "conv_row"])
    totals = firsts.groupBy("scope").agg(F.count(F.lit(1)).alias("n_opps"), strict_sum("opp_amount").alias("total_amount"))
    names = pairs.sparkSession.createDataFrame([(name,) for name in scopes], "scope string")
    # A scope without any opportunity has a total of 0, one with an unknown amount has none.
    amount = F.when(F.col("n_opps").isNull(), F.lit(0.0)).otherwise(F.col("total_amount"))
    found = names.join(totals, "scope", "left")
    return found.select("scope", F.coalesce("n_opps", F.lit(0)).cast("bigint").alias("n_opps"), amount.alias("total_amount"))


def timely_customer_prospect_totals(pairs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """:func:`opp_total` over timely conversions of Customer and Prospect contacts."""
    rows = timely_conversions(pairs, rules.max_days).filter(F.col("account_type").isin(*rules.account_types))
    return opp_total(rows)


def conversion_lag_buckets(pairs: DataFrame) -> DataFrame:
    """Conversions per account type and lag bucket, with distinct opportunities and shares."""
    counts = pairs.groupBy("account_type", "opp_cr_to_conv_cat").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("opp_id").alias("n_opps")
    )
    return share_of_total(counts).orderBy(F.col("account_type").asc_nulls_last(), F.col("opp_cr_to_conv_cat").asc_nulls_last())


def partner_ranking(lookup: DataFrame) -> DataFrame:
    """Outcome rows per active alliance partner, largest first, null partner last among ties."""
    return lookup.groupBy("active_alliance_partner").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.desc("n"), F.col("active_alliance_partner").asc_nulls_last()
    )
