"""Quality classifier: logistic regression on hashed word n-grams.

Features are hashes of words, word pairs, runs of up to three word shapes (how
a word begins and ends), and repeats of the word before.  Weights are learned
by follow-the-regularised-leader updates in a fixed number of shards, whose
weights are then averaged.  A score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.llm.words import NON_SPACE, mix, split_words, text_slices
from mixlens.sources.crm import read_table

SLOTS = 1 << 18
# Labelled texts to learn from at most, and the groups in which they are learned.
TRAINING_TEXTS = 16_000
SHARDS = 8
PASSES = 3
# Step size, its offset, and the penalties on the absolute and squared weights.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.001, 0.01

# Letters, capitals and digits stand for their kind; other characters for themselves.
_KIND = np.arange(256, dtype=np.uint64)
_KIND[[b for b in range(256) if b > 127 or chr(b).islower()]] = 1
_KIND[[b for b in range(128) if chr(b).isupper()]] = 2
_KIND[[b for b in range(128) if chr(b).isdigit()]] = 3


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all features of the texts, with repeats, and the text each belongs to."""
    words = split_words(data, offsets, NON_SPACE)
    if not len(words.start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    h = words.hashes()
    first, second, last = (words.start, np.minimum(words.start + 1, words.end - 1), words.end - 1)
    shape = _KIND[data[first]] << np.uint64(16) | _KIND[data[second]] << np.uint64(8) | _KIND[data[last]]
    pair = words.row[1:] == words.row[:-1]
    triple = pair[1:] & pair[:-1]
    shapes = shape[:-1] << np.uint64(24) | shape[1:]
    found = [
        (mix(h ^ np.uint64(1)), words.row),
        (mix(h[:-1] * np.uint64(3) ^ h[1:])[pair], words.row[1:][pair]),
        (mix(shape ^ np.uint64(1 << 50)), words.row),
        (mix(shapes ^ np.uint64(1 << 51))[pair], words.row[1:][pair]),
        (mix(mix(shapes[:-1]) ^ shape[2:])[triple], words.row[2:][triple]),
        (mix((h[1:] == h[:-1]).astype(np.uint64) + np.uint64(1 << 52))[pair], words.row[1:][pair]),
    ]
    slots = np.concatenate([x for x, _ in found]) >> np.uint64(46)
    return slots.astype(np.int64), np.concatenate([row for _, row in found])


def _leader(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weights that follow from the summed gradients ``z`` and squared gradients ``n``."""
    return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)


def _train(shard: pd.DataFrame) -> pd.DataFrame:
    """Weights learned from one shard of (text, label); slot -1 is the constant term."""
    examples = []
    for at, to, data, offsets in text_slices(pa.array(shard["text"], pa.large_string())):
        slots, rows = features(data, offsets)
        order = np.argsort(rows, kind="stable")
        ends = np.cumsum(np.bincount(rows, minlength=to - at))
        for i, part in enumerate(np.split(slots[order], ends[:-1])):
            found, times = np.unique(part, return_counts=True)
            found = np.append(found, SLOTS)
            times = np.append(_scaled(times, len(part)), 1.0)
            examples.append((found, times, shard["label"].iloc[at + i]))
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
    turns = np.random.default_rng(len(examples))
    for _ in range(PASSES):
        for i in turns.permutation(len(examples)):
            slots, x, label = examples[i]
            w = _leader(z[slots], n[slots])
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[slots] += g - (np.sqrt(n[slots] + g * g) - np.sqrt(n[slots])) / ALPHA * w
            n[slots] += g * g
    used = np.flatnonzero(n)
    return pd.DataFrame({"slot": used, "weight": _leader(z[used], n[used])})


def _scaled(times: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """Feature values: ten times the share of a feature among all of its text."""
    return 10 * times / np.maximum(total, 1)


def learn_quality(labelled: DataFrame, training_texts: int = TRAINING_TEXTS) -> np.ndarray:
    """Weights from ``labelled`` (``text``, ``label`` 0 or 1); the last one is the constant term.

    About ``training_texts`` rows at most are used, chosen by a hash of the
    text.  Rows without a label are left out; without any row all weights are 0.
    """
    labelled = labelled.select("text", F.col("label").cast("double").alias("label")).filter("label is not null")
    share = min(1.0, training_texts / max(1, labelled.count()))
    turn = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    chosen = labelled.filter(turn < int(share * (1 << 30))).withColumn("shard", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(SHARDS)))
    learned = (
        chosen.groupBy("shard")
        .applyInPandas(lambda rows: _train(rows), "slot bigint, weight double")
        .groupBy("slot")
        .agg(F.avg("weight").alias("weight"))
        .toPandas()
    )
    weights = np.zeros(SLOTS + 1, np.float32)
    weights[learned["slot"]] = learned["weight"]
    return weights


def _scores(weights: np.ndarray):
    """Arrow function: (doc_id, text) to (doc_id, score)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.zeros(len(batch))
            for at, to, data, offsets in text_slices(batch.column("text")):
                slots, rows = features(data, offsets)
                total = np.bincount(rows, minlength=to - at)
                score[at:to] = _scaled(np.bincount(rows, weights[slots], to - at), total) + weights[SLOTS]
            score = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], names=["doc_id", "score"])

    return run


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row of ``docs`` (``doc_id``, ``text``).

    Null and empty texts get the score of the constant term alone; repeated
    rows get equal scores; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(_scores(weights), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = learn_quality(docs.filter(~held_out).join(labels.filter(~held_out), "doc_id"))
    return score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
