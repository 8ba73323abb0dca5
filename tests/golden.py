"""A small hand-made CRM log and outcome table with worked answers.

Every row is invented for the tests.  Each row exercises one rule: case
folding, first-row choice, tied and null ranks, the year filters, same-day
and next-day touches, expiry on conversion versus creation, a conversion that
carries a campaign id, and an opportunity without an outcome row.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mixlens.schema import EVENT_LOG

# event_row, event_type, event_date, lead_id, contact_id, campaign_id, campaign_type,
# opp_id, opp_amount, opp_created_date, account_type
LOG_ROWS = [
    (1, "Converted to Opportunity", "2018-04-01", "L1", "C1", None, None, "O1", 1000.0, "2018-04-01", "Customer"),
    (2, "converted to opportunity", "2018-03-30", "L1", "C1", None, None, "O1", 1000.0, "2018-04-01", "Customer"),
    (3, "converted to opportunity", "2018-04-01", None, "C2", None, None, "O1", 1000.0, "2018-04-01", "Prospect"),
    (4, "converted to opportunity", "2018-04-16", None, "C3", None, None, "O1", 1000.0, "2018-04-01", "Customer"),
    (5, "converted to opportunity", "2019-01-24", "L1", "C1", None, None, "O2", 500.0, "2019-01-10", "Customer"),
    (6, "converted to opportunity", None, None, "C4", None, None, "O3", 200.0, "2018-06-01", None),
    (7, "converted to opportunity", None, None, "C5", None, None, "O3", 200.0, "2018-06-01", None),
    (8, "converted to opportunity", "2018-01-05", None, "C6", None, None, "O4", 900.0, "2017-12-31", "Customer"),
    (9, "converted to opportunity", "2019-05-01", None, "C7", None, None, "O5", 300.0, "2019-05-11", "Prospect"),
    (10, "converted to opportunity", "2018-09-01", None, "C8", "K6", "Event", "O6", None, "2018-09-01", "Partner"),
    (11, "Campaign as Contact", "2018-01-01", "L1", "C1", "K1", "Webinar", None, None, None, "Customer"),
    (12, "campaign as contact", "2018-03-01", "L1", "C1", "K1", "Webinar", None, None, None, "Customer"),
    (13, "campaign as contact", "2018-04-01", None, "C2", "K1", "Webinar", None, None, None, "Prospect"),
    (14, "campaign as contact", "2018-04-02", None, "C2", "K2", "Email", None, None, None, "Prospect"),
    (15, "campaign as contact", "2018-03-20", None, "C3", "K2", "Email", None, None, None, "Customer"),
    (16, "campaign as lead", "2018-12-20", "L1", "C1", "K3", "Email", None, None, None, "Customer"),
    (17, "campaign as contact", "2019-01-05", "L1", "C1", "K4", "Webinar", None, None, None, "Customer"),
    (18, "campaign as contact", "2018-05-01", None, "C4", "K2", "Email", None, None, None, "Customer"),
    (19, "campaign as lead", "2018-02-01", "L9", None, "K1", "Webinar", None, None, None, None),
    (20, "campaign as contact", "2019-02-09", None, "C7", "K4", "Webinar", None, None, None, "Prospect"),
    (21, "campaign as contact", "2019-04-20", None, "C7", "K5", "Email", None, None, None, "Prospect"),
    (22, "campaign as contact", "2017-12-31", None, "C6", "K0", "Email", None, None, None, "Customer"),
    (23, "campaign as contact", "2018-01-02", None, "C6", "K1", "Webinar", None, None, None, "Customer"),
]

# id, customer_segment_c, close_date, stage_name, sub_bucket, alliance_resell, active_alliance_partner
OUTCOME_ROWS = [
    ("O1", "SMB", "2018-06-30", "Closed Won", "B1", "R1", "P1"),
    ("O2", "Enterprise", "2019-04-01", "Closed Won", "B2", None, "P1"),
    ("O3", "SMB", None, "Negotiation", "B1", None, None),
    ("O6", "SMB", "2018-10-01", "Closed Other", "B1", None, "P2"),
]

TS = T.TimestampType()
LOG_SCHEMA = T.StructType(
    [
        T.StructField(c, T.LongType() if c == "event_row" else T.DoubleType() if c == "opp_amount"
                      else TS if ("date" in c or c == "loaded_at") else T.StringType())
        for c in EVENT_LOG
    ]
)


def _ts(s: str | None) -> datetime | None:
    return None if s is None else datetime.fromisoformat(s).replace(tzinfo=timezone.utc)


def _d(s: str | None) -> date | None:
    return None if s is None else date.fromisoformat(s)


def log_frame(spark: SparkSession, rows=LOG_ROWS) -> DataFrame:
    out = []
    for (row, etype, edate, lead, contact, camp, ctype, opp, amount, created, acct) in rows:
        rec = dict.fromkeys(EVENT_LOG)
        rec.update(
            event_row=row, event_type=etype, event_date=_ts(edate), lead_id=lead, contact_id=contact,
            campaign_id=camp, campaign_type=ctype, opp_id=opp, opp_amount=amount,
            opp_created_date=_ts(created), account_type=acct, loaded_at=_ts("2020-01-01"),
        )
        out.append(tuple(rec[c] for c in EVENT_LOG))
    return spark.createDataFrame(out, LOG_SCHEMA)


OUTCOME_SCHEMA = T.StructType(
    [T.StructField(c, T.DateType() if c == "close_date" else T.StringType()) for c in
     ("id", "customer_segment_c", "close_date", "stage_name", "sub_bucket", "alliance_resell", "active_alliance_partner")]
)


def outcome_frame(spark: SparkSession, rows=OUTCOME_ROWS) -> DataFrame:
    return spark.createDataFrame([(r[0], r[1], _d(r[2]), *r[3:]) for r in rows], OUTCOME_SCHEMA)
