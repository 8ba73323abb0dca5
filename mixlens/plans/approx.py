"""Approximate versions of the heaviest distinct counts and quantiles.

Exact distinct counts shuffle every distinct value; HyperLogLog++ sketches
(``approx_count_distinct``) merge map-side into a few kilobytes per group,
which keeps the always-on campaign and other huge groups cheap.  Quantiles
use Spark's Greenwald-Khanna summaries (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.functions import ratio

# Relative standard deviation asked of the distinct-count sketches.
SKETCH_RSD = 0.01
# Accuracy parameter of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_with_null(c: str, rsd: float = SKETCH_RSD) -> F.Column:
    """Approximate distinct values of ``c``, counting null as one more value when present."""
    has_null = F.coalesce(F.max(F.when(F.col(c).isNull(), F.lit(1)).otherwise(F.lit(0))), F.lit(0))
    return F.approx_count_distinct(c, rsd) + has_null.cast("bigint")


def approx_scorecard_counts(qualified_rows: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Campaign-type scorecard counts for every campaign year, from sketches."""
    out = qualified_rows.groupBy("campaign_yr", "campaign_type").agg(
        approx_distinct_with_null("campaign_id", rsd).alias("n_camp"),
        approx_distinct_with_null("lead_id", rsd).alias("n_leads"),
        approx_distinct_with_null("contact_id", rsd).alias("n_contacts"),
        approx_distinct_with_null("opp_id", rsd).alias("n_opps_open"),
    )
    out = out.withColumn("ops_per_memb", ratio("n_opps_open", F.col("n_leads") + F.col("n_contacts")))
    return out.orderBy(F.col("campaign_yr").asc_nulls_last(), F.desc("n_camp"), F.col("campaign_type").asc_nulls_last())


def approx_campaign_reach(touch_rows: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Exact touches and approximate distinct persons per campaign.

    A person is the contact id when present, else the lead id; the two id
    kinds carry different prefixes, so one text column identifies both.
    """
    person = F.coalesce(F.concat(F.lit("c:"), "contact_id"), F.concat(F.lit("l:"), "lead_id"))
    return touch_rows.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n_touches"), F.approx_count_distinct(person, rsd).alias("reach")
    ).orderBy(F.desc("n_touches"), "campaign_id")


def approx_lag_quantiles(pairs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of the conversion lag per contact rank; ``n`` is exact."""
    lag = F.col("opp_cr_to_conv_days")
    q = pairs.filter(lag.isNotNull()).groupBy("contact_rank").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(lag, [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    return q.select(
        "contact_rank", "n",
        F.col("q")[0].cast("int").alias("q1"), F.col("q")[1].cast("int").alias("median"), F.col("q")[2].cast("int").alias("q3"),
    ).orderBy("contact_rank")
