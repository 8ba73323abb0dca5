"""Tables kept in buckets of their keys, so that a change rewrites only the buckets it touches.

A version of a table is one row that names the folder of each bucket.  A batch
writes new folders for the buckets it changed, then a version that names these
and, for all other buckets, the folders they already had.  Readers see the
change when the version is complete, so a stop midway leaves the table as it was.

Versions carry the number of their batch.  A batch always starts from the
version before it, so repeating it after a stop gives the same result.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixlens.sources.sinks import _fs, current_run, new_run_id, write_table

BUCKETS = 32


def bucket_of(*keys: Column | str, buckets: int = BUCKETS) -> Column:
    """The bucket number of a row with these keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def bucket_numbers(rows: DataFrame, bucket: Column) -> set[int]:
    """The buckets that ``rows`` fall in: at most as many values as there are buckets."""
    return {r[0] for r in rows.select(bucket.alias("b")).distinct().collect()}


@dataclass(frozen=True)
class Version:
    """One version of a table: the schema of its rows and the folder of each bucket that has any."""

    spark: SparkSession
    schema: T.StructType
    folders: dict[int, str]

    def read(self, only: Collection[int] | None = None) -> DataFrame:
        """All rows, or those of the buckets in ``only``; other buckets' files are not opened."""
        paths = [path for bucket, path in sorted(self.folders.items()) if only is None or bucket in only]
        if not paths:
            return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema])
        return self.spark.read.schema(self.schema).parquet(*paths)


def _versions(name: str) -> str:
    return f"{name}_versions"


def _batch(batch_id: int) -> str:
    return f"{batch_id:012d}"


def latest_version(spark: SparkSession, root: str, name: str, before_batch: int | None = None) -> Version | None:
    """The newest version of table ``name`` under ``root``, or the newest from before a batch; None if there is none."""
    path = current_run(spark, root, _versions(name), None if before_batch is None else _batch(before_batch))
    if path is None:
        return None
    row = spark.read.parquet(path).first()
    return Version(spark, T.StructType.fromJson(json.loads(row["schema"])), {int(b): path for b, path in json.loads(row["folders"]).items()})


def read_buckets(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of the newest version of table ``name``."""
    version = latest_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"no complete version of {name} under {root}")
    return version.read()


def replace_buckets(
    rows: DataFrame, bucket: Column, changed: Collection[int], root: str, name: str, batch_id: int
) -> Version:
    """Publish a version in which ``rows`` are the whole content of the ``changed`` buckets.

    Rows must fall in those buckets.  All other buckets keep their files.  A
    bucket that holds a large share of the rows is written by several tasks.
    """
    spark, run = rows.sparkSession, f"{_batch(batch_id)}-{new_run_id()}"
    before = latest_version(spark, root, name, before_batch=batch_id)
    folders = {b: path for b, path in (before.folders if before else {}).items() if b not in changed}
    if changed:
        path = f"{root.rstrip('/')}/{name}/run={run}"
        placed = rows.withColumn("_bucket", bucket).hint("rebalance", F.col("_bucket"))
        placed.write.mode("errorifexists").partitionBy("_bucket").parquet(path)
        fs, base, _ = _fs(spark, path)
        names = [s.getPath().getName() for s in fs.listStatus(base) if s.isDirectory()]
        folders |= {int(n.removeprefix("_bucket=")): f"{path}/{n}" for n in names if n.startswith("_bucket=")}
    version = spark.range(0, 1, 1, 1).select(F.lit(rows.schema.json()).alias("schema"), F.lit(json.dumps(folders)).alias("folders"))
    write_table(version, root, _versions(name), run)
    return Version(spark, rows.schema, folders)
