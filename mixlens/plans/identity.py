"""Grouping lead and contact ids that belong to one person.

A log row that carries both a lead id and a contact id links them; links
chain transitively, so a person's ids form one connected component.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlens.operators.components import connected_components


def _node(column: str, kind: str) -> Column:
    """An id with its kind, ordered by the id's text first; null where the row has no such id."""
    return F.when(F.col(column).isNotNull(), F.struct(F.col(column).alias("id"), F.lit(kind).alias("k")))


def person_identity_groups(log: DataFrame) -> DataFrame:
    """One row per lead or contact id with its group (smallest id text) and group size."""
    lead, contact = _node("lead_id", "lead"), _node("contact_id", "contact")
    # A row with one id links it to itself, which keeps unlinked ids as groups of one.
    links = log.select(F.coalesce(lead, contact).alias("a"), F.coalesce(contact, lead).alias("b")).distinct()
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("id.id").alias("id"), F.col("id.k").alias("id_kind"), F.col("component.id").alias("group_id"), "group_size"
    )
