"""mixlens: campaign attribution and sales-pipeline analytics on Spark.

The library reads a CRM event log and a table of opportunity outcomes, links
every campaign touch to the opportunities its contact converted to afterwards,
applies the attribution rules in :class:`mixlens.rules.Rules`, and builds win
rates, yearly pipeline totals, campaign scorecards, data-quality reports and
flat exports.  Every operator is a ``DataFrame -> DataFrame`` function, so the
whole build is one lazy Spark plan from scan to report.
"""

from mixlens.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
