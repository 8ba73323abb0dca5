"""Attribution rules: every threshold and label list the build depends on."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Parameters of the attribution build and its reports.

    first_year
        Conversions count from opportunities created in this UTC year on, and
        touches from events dated in this year on.
    expiry_days
        A touch stops earning credit for an opportunity converted or created
        more than this many days after it.
    max_days
        A contact conversion is timely when it happens at most this many days
        after the opportunity was created.
    account_types
        Account types whose touches qualify for the campaign reports.
    """

    first_year: int = 2018
    expiry_days: int = 90
    max_days: int = 14
    account_types: tuple[str, ...] = ("Customer", "Prospect")
    # Stage names that count as won, and those that count as lost or otherwise closed.
    won_stage: str = "Closed Won"
    lost_stages: tuple[str, ...] = ("Closed Lost", "Closed Other", "Closed VCSP")
    # Event types of the log, compared after lower-casing.
    conversion_type: str = "converted to opportunity"
    contact_touch_type: str = "campaign as contact"
    lead_touch_type: str = "campaign as lead"
    scorecard_years: tuple[int, ...] = (2018, 2019)


DEFAULT_RULES = Rules()

# Upper bounds (inclusive) and labels of the creation-to-conversion lag buckets.
CONVERSION_LAG_BOUNDS = (0, 7, 14, 30, 90)
CONVERSION_LAG_LABELS = ("0 days", "1-7 days", "8-14 days", "15-30 days", "31-90 days", "90+ days")

# Upper bounds (inclusive) and labels of the touch-to-opportunity lag buckets.
TOUCH_LAG_BOUNDS = (0, 30, 90)
TOUCH_LAG_LABELS = ("0 days", "1-30 days", "31-90 days", "90+ days")

# Label given to a missing conversion-lag bucket once touches are linked.
MISSING_LABEL = "(Missing)"
