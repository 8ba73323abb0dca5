"""Whether touched contacts convert more often than comparable contacts without that touch.

Contacts are compared within a quarter, account type and length of history.  Only
counts of such groups are compared, never single contacts with each other, so a
group that holds most contacts costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixlens.functions import utc_date
from mixlens.plans.result_sql import utc_date_sql, with_tables
from mixlens.rules import DEFAULT_RULES, Rules

GROUP = ["quarter", "account_type", "history"]


def _quarter(date: Column | str) -> Column:
    """Quarters since year 0, so that the next quarter is one more."""
    return F.year(date) * 4 + F.quarter(date) - 1


def _histories(log: DataFrame, first: int) -> DataFrame:
    """Per contact, the quarters ``since`` to ``until`` (null: still) before which it had ``history`` log rows."""
    dated = log.filter(F.col("contact_id").isNotNull()).withColumn("quarter", _quarter(utc_date("event_date")))
    quarters = dated.groupBy("contact_id", "quarter").agg(
        F.count("quarter").alias("n"), F.min_by("account_type", "event_row").alias("account_type"), F.min("event_row").alias("row")
    )
    whole = Window.partitionBy("contact_id")
    so_far = whole.orderBy("quarter")
    return quarters.select(
        "contact_id",
        F.min_by("account_type", "row").over(whole).alias("account_type"),
        F.sum("n").over(so_far).alias("history"),
        F.greatest(F.col("quarter") + 1, F.lit(first)).alias("since"),
        F.lead("quarter").over(so_far).alias("until"),
        "quarter",
    ).filter(F.col("quarter").isNotNull()).drop("quarter")


def campaign_lift(log: DataFrame, touches: DataFrame, pairs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per campaign type: touched contacts that converted in the next quarter, against what their twins lead one to expect.

    Twins share the quarter, the account type and the number of earlier log
    rows, but were not touched by that type in the quarter.
    """
    # Without any conversion there is no last quarter, and no row.
    last = pairs.agg(F.coalesce(F.max(_quarter("opp_conv_date")) - 1, F.lit(0))).scalar()
    spans = _histories(log, rules.first_year * 4).withColumn("until", F.least("until", last)).filter(F.col("since") <= F.col("until"))

    converts = pairs.select("contact_id", (_quarter("opp_conv_date") - 1).alias("quarter")).dropna().distinct()
    exposed = touches.filter(F.col("contact_id").isNotNull()).select("contact_id", _quarter("campaign_date").alias("quarter"), "campaign_type").distinct()

    def placed(rows: DataFrame) -> DataFrame:
        """``rows`` of contacts and quarters with the contact's account type and history then."""
        return rows.join(spans, "contact_id").filter(F.col("quarter").between(F.col("since"), F.col("until")))

    sizes = spans.groupBy("account_type", "history", "since", "until").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.withColumn("quarter", F.explode(F.sequence("since", "until"))).select(*GROUP, "n", F.lit(0).alias("hits"))
    hits = placed(converts).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("hits")).select(*GROUP, F.lit(0).alias("n"), "hits")
    groups = sizes.unionByName(hits).groupBy(*GROUP).agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))

    touched = placed(exposed).join(converts.withColumn("hit", F.lit(1)), ["contact_id", "quarter"], "left")
    touched = touched.groupBy("campaign_type", *GROUP).agg(F.count(F.lit(1)).alias("n_touched"), F.count("hit").alias("touched_hits"))
    same = [touched[c].eqNullSafe(groups[c]) for c in GROUP]
    matched = touched.join(groups, same).select(
        "campaign_type", "n_touched", "touched_hits",
        (F.col("n") - F.col("n_touched")).alias("twins"), (F.col("hits") - F.col("touched_hits")).alias("twin_hits"),
    )
    has_twins = F.col("twins") > 0
    table = matched.groupBy("campaign_type").agg(
        F.sum("n_touched").alias("n_exposed"),
        F.sum(F.when(has_twins, F.col("n_touched")).otherwise(0)).alias("n_matched"),
        F.sum(F.when(has_twins, F.col("touched_hits")).otherwise(0)).alias("n_converted"),
        F.sum(F.when(has_twins, F.col("n_touched") * F.col("twin_hits") / F.col("twins")).otherwise(0.0)).alias("n_expected"),
    )
    return table.withColumn("lift", F.try_divide(F.col("n_converted").cast("double"), "n_expected"))


# DuckDB statement of the result, from every contact in every quarter.
CAMPAIGN_LIFT_SQL = with_tables(f"""SELECT campaign_type, count(*) AS n_exposed, count(*) FILTER (WHERE twins > 0) AS n_matched,
  count(*) FILTER (WHERE twins > 0 AND hit) AS n_converted, coalesce(sum(twin_hits / twins) FILTER (WHERE twins > 0), 0) AS n_expected,
  CASE WHEN n_expected > 0 THEN n_converted / n_expected END AS lift
FROM (
  WITH dates AS (SELECT contact_id, event_row, account_type, {utc_date_sql("event_date")} AS d FROM crm_events WHERE contact_id IS NOT NULL),
  contacts AS (SELECT contact_id, arg_min_null(account_type, event_row) AS account_type FROM dates GROUP BY ALL),
  quarters AS (SELECT CAST(unnest(generate_series(DATE '2018-01-01',
    (SELECT date_trunc('quarter', max(opp_conv_date)) FROM opp_contacts) - INTERVAL 3 MONTH, INTERVAL 3 MONTH)) AS DATE) AS q),
  conv AS (SELECT DISTINCT contact_id, CAST(date_trunc('quarter', opp_conv_date) - INTERVAL 3 MONTH AS DATE) AS q FROM opp_contacts),
  grid AS (
    SELECT c.contact_id, q, c.account_type, count(*) AS history, (c.contact_id, q) IN (SELECT (contact_id, q) FROM conv WHERE q IS NOT NULL) AS hit
    FROM contacts c JOIN dates e ON c.contact_id = e.contact_id JOIN quarters ON e.d < q GROUP BY c.contact_id, q, c.account_type),
  exposed AS (
    SELECT DISTINCT t.campaign_type, g.* FROM touches t JOIN grid g
    ON t.contact_id = g.contact_id AND CAST(date_trunc('quarter', t.campaign_date) AS DATE) = g.q),
  cells AS (SELECT q, account_type, history, count(*) AS n, count(*) FILTER (WHERE hit) AS hits FROM grid GROUP BY ALL),
  touched AS (SELECT campaign_type, q, account_type, history, count(*) AS n, count(*) FILTER (WHERE hit) AS hits FROM exposed GROUP BY ALL)
  SELECT e.campaign_type, e.hit, c.n - t.n AS twins, c.hits - t.hits AS twin_hits
  FROM exposed e
  JOIN cells c ON c.q = e.q AND c.account_type IS NOT DISTINCT FROM e.account_type AND c.history = e.history
  JOIN touched t ON t.q = e.q AND t.account_type IS NOT DISTINCT FROM e.account_type AND t.history = e.history
    AND t.campaign_type IS NOT DISTINCT FROM e.campaign_type)
GROUP BY campaign_type""")
