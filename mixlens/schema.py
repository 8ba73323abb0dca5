"""Column lists of the tables the build reads and produces, in output order."""

from __future__ import annotations

DW_COLUMNS = tuple(
    f"dw_{edge}_date_{side}_{stage}"
    for stage in ("ql", "qc")
    for side in ("before", "after")
    for edge in ("open", "close")
)

# Columns of the CRM event log, in table order.
EVENT_LOG = (
    "event_row", "lead_id", "lead_created_date", "campaign_id", "campaign_type",
    "campaign_sub_type", "opp_id", "opp_amount", "account_type", "alliance_resell",
    "opp_created_date", "keyplayer_role", *DW_COLUMNS, "contact_id", "event_type",
    "event_date", "conv_to_contact_date", "opportunity_source", "loaded_at",
)

# Timestamp columns of the log that the normalised log truncates to dates.
NORMALIZED_DATES = ("lead_created_date", "event_date", "conv_to_contact_date", "opp_created_date")

NORMALIZED_EVENTS = (*EVENT_LOG, "create_yr_qtr", "event_yr_qtr", "created_yr", "event_yr")

OPP_CONTACTS = (
    "contact_id", "opp_id", "opp_amount", "opp_created_date", "opp_conv_date", "opp_conv_yr",
    "opportunity_source", "account_type", "keyplayer_role", "opp_cr_to_conv_days",
    "opp_cr_to_conv_cat", "contact_rank", "acc_type_cont_rank", "acc_type_cont_rank_txt",
)

TOUCHES = (
    "campaign_id", "lead_id", "contact_id", "event_type", "campaign_date", "campaign_yr",
    "campaign_type", "account_type",
)
TOUCH_KEY = ("campaign_id", "contact_id", "lead_id", "event_type")

# Opportunity columns a touch gains when linked to a conversion.
LINKED_OPP = tuple(c for c in OPP_CONTACTS if c not in ("contact_id", "account_type"))

LINKED = (*TOUCHES, *LINKED_OPP)

TOUCH_LAGS = (
    "camp_to_opp_conv_days", "camp_to_opp_cr_days", "camp_to_opp_cr_conv_max_days",
    "camp_to_opp_conv_cat", "camp_to_opp_cr_cat", "camp_to_opp_cr_conv_max_cat",
)

CAMPAIGN_MIX = (*LINKED, *TOUCH_LAGS)

ATTRIBUTED = (
    "contact_id", "opp_id", "campaign_id", "lead_id", "opp_amount", "opp_created_date",
    "opp_conv_date", "opp_conv_yr", "opportunity_source", "account_type", "keyplayer_role",
    "opp_cr_to_conv_days", "opp_cr_to_conv_cat", "contact_rank", "acc_type_cont_rank",
    "acc_type_cont_rank_txt", "camp_to_opp_conv_days", "camp_to_opp_cr_days",
    "camp_to_opp_cr_conv_max_days", "camp_to_opp_cr_conv_max_cat", "camp_to_opp_conv_cat",
    "camp_to_opp_cr_cat", "campaign_type",
)

OPP_INFO = (
    "id", "customer_segment_c", "close_date", "stage_name", "sub_bucket", "alliance_resell",
    "active_alliance_partner",
)

OUTCOME = (
    *OPP_INFO[1:], "op_status", "closed_date_qtr", "close_date_yr", "create_date_qtr",
    "create_date_yr", "alliance",
)

SLICER = (*ATTRIBUTED, *OUTCOME)
CAMPAIGN_MIX_OUTCOMES = (*CAMPAIGN_MIX, *OUTCOME)

# Declared columns of the raw CSV export and their types; everything else is inferred.
EXPORT_DECLARED_STRINGS = (
    "lead_id", "campaign_id", "campaign_type", "campaign_sub_type", "opp_id", "account_type",
    "alliance_resell", "keyplayer_role",
)
EXPORT_DECLARED_DOUBLES = ("opp_amount",)
EXPORT_DECLARED_TIMESTAMPS = ("lead_created_date", "opp_created_date", *DW_COLUMNS)

# Columns the ingest types as timestamps: the declared ones plus the two log dates.
INGEST_TIMESTAMPS = (
    "lead_created_date", "opp_created_date", "event_date", "conv_to_contact_date", *DW_COLUMNS,
)
