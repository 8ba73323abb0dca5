"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.session import reliable_checkpoint


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(``id``, ``component``) for every id in ``edges``, component = smallest id of its group.

    Each step links every id's neighbours to the smallest id around it, first
    the larger neighbours and then the smaller ones, until every group is a
    star around its smallest id.  The number of steps grows with the logarithm
    of the longest path.  Edges with a null end are ignored; an edge from an
    id to itself makes a group of one.
    """
    spark = edges.sparkSession
    ends = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).dropna()
    nodes = ends.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    links = reliable_checkpoint(
        spark,
        ends.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
    )
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        # Larger neighbours move to the smallest id around.
        links = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Smaller neighbours, and the id itself, move to the smallest of them.
        lowest = links.groupBy("u").agg(F.min("v").alias("m"))
        moved = links.join(lowest, "u")
        links = reliable_checkpoint(
            spark,
            moved.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(lowest).distinct(),
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(links.withColumnRenamed("u", "id"), "id", "left").select(
        "id", F.coalesce("v", "id").alias("component")
    )
