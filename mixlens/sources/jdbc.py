"""Opportunity outcomes from a sales database over JDBC.

The caller supplies the URL, table and credentials; nothing is built into the
library.  Executors read the table in parallel when a partition column or a
list of predicates is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.schema import OPP_INFO


def read_opp_info_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    predicates: Sequence[str] | None = None,
) -> DataFrame:
    """The seven outcome columns of ``table``, read by executors."""
    props = dict(properties or {})
    if predicates:
        df = spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    elif partition_column:
        df = spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
            numPartitions=num_partitions, properties=props,
        )
    else:
        df = spark.read.jdbc(url, table, properties=props)
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower[c]).alias(c) for c in OPP_INFO])


def fetch_by_keys(
    source: DataFrame, keys: DataFrame, on: str = "id", key: str = "opp_id", in_database: bool = False
) -> DataFrame:
    """Rows of ``source`` whose ``on`` equals some non-null ``keys[key]``, each once.

    The source is read in parallel and left-semi-joined, whatever the number
    of keys.  With ``in_database`` the keys become an ``IN`` filter that the
    database applies, so only matching rows leave it; they pass through the
    driver, so ask for this only with few keys.
    """
    distinct = keys.filter(F.col(key).isNotNull()).select(F.col(key).alias(on)).distinct()
    if in_database:
        return source.filter(F.col(on).isin(*[r[0] for r in distinct.collect()]))
    return source.join(distinct, on=on, how="left_semi")
