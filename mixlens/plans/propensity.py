"""Chance that an open opportunity is won, learned from closed ones.

Features describe how campaigns reached the opportunity (number of touches,
campaigns and contacts, touches per campaign type, touch and conversion
lags) and what the outcome table says about it (segment, alliance).  A
logistic regression from Spark ML is fitted on closed opportunities, won
against lost or otherwise closed, and scores the open ones.  Features are
built with grouped aggregates, so training data grows with the log while
each opportunity stays one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.plans.outcomes import campaign_mix_outcomes
from mixlens.session import reliable_checkpoint

from mixlens.plans.reports import first_rows

# Campaign types whose touch counts become features.
CAMPAIGN_TYPES = ("Email", "Webinar", "Event", "Content", "Paid Social", "Direct Mail")

NUMERIC = ["n_touches", "n_campaigns", "n_contacts", "min_touch_lag", "mean_touch_lag", "conv_lag",
           "log_amount", *[f"n_{t.lower().replace(' ', '_')}" for t in CAMPAIGN_TYPES]]


def opportunity_features(mix: DataFrame, mix_outcomes: DataFrame, types: Sequence[str] = CAMPAIGN_TYPES) -> DataFrame:
    """One row per attributed opportunity with touch features, outcome fields and ``label``.

    Touches are counted on ``mix``, before outcomes are joined, as an
    opportunity with several outcome rows would count each touch again.

    ``label`` is 1.0 for won, 0.0 for lost or otherwise closed, null for open.
    """
    rows = mix.filter(F.col("opp_id").isNotNull())
    per_type = [F.count_if(F.col("campaign_type") == t).alias(f"n_{t.lower().replace(' ', '_')}") for t in types]
    touch = rows.groupBy("opp_id").agg(
        F.count(F.lit(1)).alias("n_touches"),
        F.count_distinct("campaign_id").alias("n_campaigns"),
        F.count_distinct("contact_id").alias("n_contacts"),
        F.min("camp_to_opp_cr_conv_max_days").alias("min_touch_lag"),
        F.avg("camp_to_opp_cr_conv_max_days").alias("mean_touch_lag"),
        F.min("opp_cr_to_conv_days").alias("conv_lag"),
        *per_type,
    )
    firsts = first_rows(mix_outcomes.filter(F.col("opp_id").isNotNull())).select(
        "opp_id", "opp_amount", "op_status", "customer_segment_c", "alliance", "stage_name"
    )
    out = touch.join(firsts, on="opp_id")
    label = F.when(F.col("op_status") == "Closed Won", F.lit(1.0)).when(F.col("op_status") == "Closed Lost/Other", F.lit(0.0))
    return out.withColumns(
        {
            "log_amount": F.log1p(F.greatest(F.coalesce(F.col("opp_amount"), F.lit(0.0)), F.lit(0.0))),
            "segment": F.coalesce(F.col("customer_segment_c"), F.lit("(none)")),
            "label": label,
        }
    ).fillna(0.0, subset=["min_touch_lag", "mean_touch_lag", "conv_lag"])


def propensity_pipeline() -> Pipeline:
    """Indexing and one-hot encoding of the categorical fields, then logistic regression."""
    stages = [
        StringIndexer(inputCols=["segment", "alliance"], outputCols=["segment_ix", "alliance_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["segment_ix", "alliance_ix"], outputCols=["segment_vec", "alliance_vec"]),
        VectorAssembler(inputCols=[*NUMERIC, "segment_vec", "alliance_vec"], outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    return Pipeline(stages=stages)


def fit_propensity(features: DataFrame) -> PipelineModel:
    """Fit the pipeline on closed opportunities."""
    return propensity_pipeline().fit(features.filter(F.col("label").isNotNull()))


def held_out_auc(features: DataFrame, test_fraction: float = 0.3, seed: int = 7) -> float:
    """Area under the ROC curve on a random held-out share of closed opportunities."""
    closed = features.filter(F.col("label").isNotNull())
    train, test = closed.randomSplit([1 - test_fraction, test_fraction], seed=seed)
    model = propensity_pipeline().fit(train)
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))


def win_propensity(mix: DataFrame, opp_info: DataFrame) -> DataFrame:
    """Each open attributed opportunity with its estimated chance of being won; no rows if none is closed yet."""
    columns = ["opp_id", "stage_name", "opp_amount", "n_touches", "n_campaigns"]
    feats = reliable_checkpoint(mix.sparkSession, opportunity_features(mix, campaign_mix_outcomes(mix, opp_info)))
    if feats.filter(F.col("label").isNotNull()).isEmpty():
        return feats.select(*columns, F.lit(None).cast("double").alias("p_win")).filter(F.lit(False))
    scored = fit_propensity(feats).transform(feats.filter(F.col("label").isNull()))
    return scored.select(*columns, vector_to_array("probability")[1].alias("p_win"))
