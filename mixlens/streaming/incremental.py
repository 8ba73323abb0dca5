"""Incremental attribution from a streaming log.

The log arrives as Parquet files in a folder, mostly in ``event_row`` order
but with rows up to two years late.  No row is ever dropped for lateness, so
there is no watermark: the state is the set of first rows per key, which is
exactly what the batch build deduplicates to.

All tables are kept in buckets (:mod:`mixlens.sources.buckets`), and a batch
rewrites only those it changes.  Each micro-batch, in ``foreachBatch``:

1. merges its conversions into the first row per contact and opportunity, and
   ranks the contacts of the opportunities in those buckets again;
2. merges its touches into the first row per touch key;
3. links touches again in the buckets that hold a new touch, or a contact
   with a conversion that is new, dated differently or ranked differently.

Structured Streaming records the source offsets in its checkpoint, so a
restart resumes after the last committed batch.  A batch repeated after a stop
starts from the tables as they were before it, so nothing is lost or counted
twice.  Readers use :func:`mixlens.sources.buckets.read_buckets`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixlens.operators import first_per_key
from mixlens.plans import attribute as att
from mixlens.plans import prepare as prep
from mixlens.rules import DEFAULT_RULES, Rules
from mixlens.schema import CAMPAIGN_MIX, OPP_CONTACTS, TOUCH_KEY
from mixlens.sources.buckets import BUCKETS, Version, bucket_numbers, bucket_of, latest_version, replace_buckets

PAIR_KEY = ("contact_id", "opp_id")


def _start(job, source: DataFrame, available_now: bool, processing_time: str | None):
    writer = source.writeStream.foreachBatch(job.process_batch).option("checkpointLocation", f"{job.root.rstrip('/')}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


@dataclass
class IncrementalAttribution:
    """Maintains ``opp_contacts`` and ``campaign_mix`` under ``root`` from a streaming log.

    ``root`` must be a folder every executor can reach; the stream's own
    checkpoint lives in ``root/_checkpoint``.  ``buckets`` is fixed by the
    first batch: choose it so that one bucket is a few tasks' work.
    """

    root: str
    rules: Rules = DEFAULT_RULES
    buckets: int = BUCKETS

    def _merged(self, name: str, fresh: DataFrame, keys: tuple[str, ...], bucket: Column, batch_id: int) -> tuple[Version, set[int]]:
        """Merge ``fresh`` into state ``name`` (lowest event_row per key); returns the state and the buckets written."""
        changed = bucket_numbers(fresh, bucket)
        state = latest_version(fresh.sparkSession, self.root, name, before_batch=batch_id)
        rows = fresh if state is None else state.read(changed).unionByName(fresh)
        return replace_buckets(first_per_key(rows, list(keys), ["event_row"]), bucket, changed, self.root, name, batch_id), changed

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        by_opp = bucket_of("opp_id", buckets=self.buckets)
        by_contact = bucket_of("contact_id", buckets=self.buckets)
        # Touches without a contact are never linked, so they may lie anywhere.
        by_person = bucket_of(F.coalesce("contact_id", "lead_id"), buckets=self.buckets)

        before = latest_version(batch.sparkSession, self.root, "opp_contacts", before_batch=batch_id)
        conversions, opps = self._merged("state_conversions", prep.conversion_rows(batch, self.rules), PAIR_KEY, by_opp, batch_id)
        ranked = prep.pairs_from_first_rows(conversions.read(opps)).select(*OPP_CONTACTS)
        pairs = replace_buckets(ranked, by_opp, opps, self.root, "opp_contacts", batch_id)
        # Pairs never leave the table, so every change shows as a row that was not there before.
        new = pairs.read(opps) if before is None else pairs.read(opps).subtract(before.read(opps))

        touches, people = self._merged("state_touches", prep.touch_event_rows(batch, self.rules), TOUCH_KEY, by_person, batch_id)
        people = people | bucket_numbers(new, by_contact)
        of_people = pairs.read().filter(by_contact.isin(*people)) if people else pairs.read([])
        mix = att.campaign_mix(prep.touches_from_first_rows(touches.read(people)), of_people).select(*CAMPAIGN_MIX)
        replace_buckets(mix, by_person, people, self.root, "campaign_mix", batch_id)

    def start(self, source: DataFrame, available_now: bool = True, processing_time: str | None = None):
        return _start(self, source, available_now, processing_time)


@dataclass
class TouchCountsStream:
    """Maintains daily touch counts per campaign under ``root``.

    State: the distinct contacts and leads of each campaign and day.  A batch
    adds its row counts to those of the version before it.
    """

    root: str
    buckets: int = BUCKETS

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark, key = batch.sparkSession, ["campaign_id", "event_day"]
        rows = batch.filter(F.col("campaign_id").isNotNull() & F.col("event_date").isNotNull()).select(
            "campaign_id", prep.utc_date("event_date").alias("event_day"), "contact_id", "lead_id"
        )
        bucket = bucket_of(*key, buckets=self.buckets)
        changed = bucket_numbers(rows, bucket)
        counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
        people = rows.select(
            *key,
            F.explode(F.array(
                F.struct(F.lit("contact").alias("kind"), F.col("contact_id").alias("person")),
                F.struct(F.lit("lead").alias("kind"), F.col("lead_id").alias("person")),
            )).alias("p"),
        ).select(*key, "p.kind", "p.person").filter(F.col("person").isNotNull())
        old_counts = latest_version(spark, self.root, "touch_counts", before_batch=batch_id)
        if old_counts is not None:
            counts = counts.unionByName(old_counts.read(changed).select(*key, "n_rows"))
        old_people = latest_version(spark, self.root, "state_people", before_batch=batch_id)
        if old_people is not None:
            people = people.unionByName(old_people.read(changed))
        seen = replace_buckets(people.distinct(), bucket, changed, self.root, "state_people", batch_id)
        totals = counts.groupBy(*key).agg(F.sum("n_rows").cast("bigint").alias("n_rows"))
        distinct = seen.read(changed).groupBy(*key).agg(
            F.count_if(F.col("kind") == "contact").alias("n_contacts"),
            F.count_if(F.col("kind") == "lead").alias("n_leads"),
        )
        result = totals.join(distinct, on=key, how="left").fillna(0, subset=["n_contacts", "n_leads"])
        replace_buckets(result, bucket, changed, self.root, "touch_counts", batch_id)

    def start(self, source: DataFrame, available_now: bool = True, processing_time: str | None = None):
        return _start(self, source, available_now, processing_time)


def log_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """All Parquet files of the table at ``path``, and those that arrive later, read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_to_completion(query) -> None:
    """Wait for an ``availableNow`` query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
