"""Readers of the CRM log and outcome tables, and the sinks of the build."""

from mixlens.sources.crm import read_crm_events, read_export_text, read_opp_info, read_table
from mixlens.sources.jdbc import fetch_by_keys, read_opp_info_jdbc
from mixlens.sources.sinks import write_csv_export, write_scorecards, write_table

__all__ = [
    "fetch_by_keys",
    "read_crm_events",
    "read_export_text",
    "read_opp_info",
    "read_opp_info_jdbc",
    "read_table",
    "write_csv_export",
    "write_scorecards",
    "write_table",
]
