"""How late log rows changed each campaign year's pipeline after it was first reported.

The attribution as it stood at the end of several years could be built once per
year.  Instead, each conversion and touch is kept with the years in which it was
the first row of its key, and a link holds in the years that both sides share.
So the log is linked once, however many years are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixlens.functions import days_between, utc_date
from mixlens.operators import first_per_key
from mixlens.plans.attribute import qualifying_pairs, with_touch_lags
from mixlens.plans.prepare import conversion_rows, touch_event_rows
from mixlens.plans.result_sql import utc_date_sql
from mixlens.rules import DEFAULT_RULES, Rules
from mixlens.schema import TOUCH_KEY


def _first_rows_over_time(rows: DataFrame, keys: list[str], last: int) -> DataFrame:
    """First rows per key as each period knew them, with the periods ``since`` and ``until`` in which they were first.

    ``rows`` has the ``period`` in which each row became known.  A key has at
    most one candidate per period, so the windows stay small.
    """
    known = first_per_key(rows, [*keys, "period"], ["event_row"])
    over_time = Window.partitionBy(*keys).orderBy("period")
    earlier = F.min("event_row").over(over_time.rowsBetween(Window.unboundedPreceding, -1))
    taking_over = known.withColumn("earlier", earlier).filter(F.col("earlier").isNull() | (F.col("event_row") < F.col("earlier")))
    until = F.coalesce(F.lead("period").over(over_time) - 1, F.lit(last))
    return taking_over.withColumn("until", until).withColumnRenamed("period", "since").drop("earlier", "event_row")


def attribution_restatement(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per year end and campaign year: qualified opportunities and amount as then known, and what changed since the year before.

    ``as_of_yr`` takes each year from ``first_year`` on in which rows were loaded.
    A campaign year has a row as long as it holds opportunities, and one more
    when it has lost its last ones.
    """
    loaded = F.greatest(F.year(utc_date("loaded_at")), F.lit(rules.first_year))
    # One value per calendar year.
    seen = log.select(F.year(utc_date("loaded_at")).alias("y")).filter(F.col("y") >= rules.first_year).distinct()
    years = sorted(r.y for r in seen.collect())
    listed = F.array(*[F.lit(y) for y in years]).cast("array<int>")
    last = len(years) - 1
    # The number of year ends before the row was loaded is the first one that knows it.
    period = F.size(F.filter(listed, lambda y: y < loaded))

    with_period = log.withColumn("period", period)
    conversions = _first_rows_over_time(conversion_rows(with_period, rules, extra=("period",)), ["contact_id", "opp_id"], last)
    touches = _first_rows_over_time(touch_event_rows(with_period, rules, extra=("period",)), list(TOUCH_KEY), last)
    pairs = conversions.select(
        "contact_id", "opp_id", "opp_amount", "since", "until",
        utc_date("opp_created_date").alias("opp_created_date"), utc_date("event_date").alias("opp_conv_date"),
    ).withColumn("opp_cr_to_conv_days", days_between("opp_created_date", "opp_conv_date"))
    touched = touches.select(
        "contact_id", "account_type", utc_date("event_date").alias("campaign_date"),
        F.col("since").alias("touch_since"), F.col("until").alias("touch_until"),
    )
    linked = touched.join(pairs, "contact_id").filter(F.col("campaign_date") <= F.col("opp_conv_date"))
    linked = linked.withColumns({"since": F.greatest("since", "touch_since"), "until": F.least("until", "touch_until")})
    kept = qualifying_pairs(with_touch_lags(linked.filter(F.col("since") <= F.col("until"))), rules)

    key = [F.year("campaign_date").alias("campaign_yr"), "opp_id"]
    spans = kept.groupBy(*key, "since", "until").agg(F.max("opp_amount").alias("amount"))
    opps = spans.withColumn("period", F.explode(F.sequence("since", "until"))).groupBy("campaign_yr", "opp_id", "period")
    opps = opps.agg(F.coalesce(F.max("amount"), F.lit(0.0)).alias("amount"))

    history = Window.partitionBy("campaign_yr", "opp_id").orderBy("period")
    stays = F.coalesce(F.lag("period").over(history) == F.col("period") - 1, F.lit(False))
    leaves = ~F.coalesce(F.lead("period").over(history) == F.col("period") + 1, F.lit(False)) & (F.col("period") < last)
    opps = opps.withColumns({"stays": stays, "leaves": leaves})
    change = lambda at, n, added, removed, amount: F.struct(
        at.alias("period"), n.alias("n"), added.alias("added"), removed.alias("removed"), amount.alias("amount")
    )
    none, one = F.lit(0), F.lit(1)
    here = change(F.col("period"), one, (~F.col("stays")).cast("int"), none, F.col("amount"))
    gone = change(F.col("period") + 1, none, none, one, F.lit(0.0))
    changes = opps.select("campaign_yr", F.inline(F.when(F.col("leaves"), F.array(here, gone)).otherwise(F.array(here))))
    table = changes.groupBy("period", "campaign_yr").agg(
        F.sum("n").alias("n_opps"), F.sum("added").alias("n_added"), F.sum("removed").alias("n_removed"), F.sum("amount").alias("amount")
    )
    by_year = Window.partitionBy("campaign_yr").orderBy("period")
    before = F.when(F.lag("period").over(by_year) == F.col("period") - 1, F.lag("amount").over(by_year))
    return table.select(
        F.get(listed, F.col("period")).alias("as_of_yr"), "campaign_yr", "n_opps", "n_added", "n_removed", "amount",
        (F.col("amount") - F.coalesce(before, F.lit(0.0))).alias("amount_change"),
    )


# DuckDB statement of the result: the attribution built anew for every year end.
ATTRIBUTION_RESTATEMENT_SQL = f"""WITH years AS (
  SELECT y, row_number() OVER (ORDER BY y) AS i
  FROM (SELECT DISTINCT CAST(year({utc_date_sql("loaded_at")}) AS INTEGER) AS y FROM crm_events) WHERE y >= 2018),
log AS (SELECT i, y, e.* FROM years JOIN crm_events e ON year({utc_date_sql("e.loaded_at")}) <= y),
conv AS (
  SELECT i, contact_id, opp_id, opp_amount, {utc_date_sql("opp_created_date")} AS created, {utc_date_sql("event_date")} AS converted
  FROM log WHERE year({utc_date_sql("opp_created_date")}) >= 2018 AND contact_id IS NOT NULL AND opp_id IS NOT NULL
    AND lower(event_type) = 'converted to opportunity'
  QUALIFY row_number() OVER (PARTITION BY i, contact_id, opp_id ORDER BY event_row) = 1),
touch AS (
  SELECT i, contact_id, account_type, {utc_date_sql("event_date")} AS touched
  FROM log WHERE campaign_id IS NOT NULL AND year({utc_date_sql("event_date")}) >= 2018
  QUALIFY row_number() OVER (PARTITION BY i, campaign_id, contact_id, lead_id, lower(event_type) ORDER BY event_row) = 1),
opps AS (
  SELECT t.i, CAST(year(touched) AS INTEGER) AS campaign_yr, opp_id, coalesce(max(opp_amount), 0) AS amount
  FROM touch t JOIN conv c ON t.i = c.i AND t.contact_id = c.contact_id
  WHERE account_type IN ('Customer', 'Prospect') AND touched <= converted AND datediff('day', created, converted) <= 14
    AND greatest(datediff('day', touched, converted), datediff('day', touched, created)) <= 90
  GROUP BY ALL),
changes AS (
  SELECT coalesce(a.i, b.i + 1) AS i, coalesce(a.campaign_yr, b.campaign_yr) AS campaign_yr, a.opp_id AS now_id, b.opp_id AS old_id,
    coalesce(a.amount, 0) AS amount, coalesce(b.amount, 0) AS old_amount
  FROM opps a FULL JOIN opps b ON a.i = b.i + 1 AND a.campaign_yr = b.campaign_yr AND a.opp_id = b.opp_id)
SELECT y AS as_of_yr, campaign_yr, count(now_id) AS n_opps, count(*) FILTER (WHERE old_id IS NULL) AS n_added,
  count(*) FILTER (WHERE now_id IS NULL) AS n_removed, sum(amount) AS amount, sum(amount) - sum(old_amount) AS amount_change
FROM changes JOIN years USING (i) GROUP BY ALL"""
