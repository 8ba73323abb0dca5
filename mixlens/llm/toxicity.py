"""Toxicity classifier: a factorization machine over hashed terms.

Terms are words and the beginnings of longer words, hashed into slots.  Terms
that say something about the label, on their own, are found by counting the
labelled texts.  The machine gives each of them a weight and a short vector; the
products of the vectors stand for pairs of terms, so an insult can count for
more next to the mention of a group, which weights alone cannot express.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.llm.words import ALPHANUMERIC, Words, mix, split_words, text_slices
from mixlens.sources.crm import read_table

SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
# Bytes of a longer word that form a term of their own.
BEGINNINGS = (5, 7)
# Standard deviations by which a term must be over- or under-represented in toxic texts to be kept.
SIGNIFICANT = 5.0
# Labelled texts to fit the machine on at most.
TRAINING_TEXTS = 16_000
FACTORS = 8
PASSES = 5
RATE, SHRINK, FIRST_SIZE = 0.2, 0.001, 0.1


@dataclass
class Model:
    """Kept slots in ascending order, their weights and vectors, and the constant term."""

    slots: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    constant: float


def distinct_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the distinct terms of each text, and the text each belongs to, in the order of the texts."""
    words = split_words(data, offsets, ALPHANUMERIC)
    if not len(words.start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = [(words.hashes(), words.row)]
    for size in BEGINNINGS:
        longer = words.end - words.start > size
        start, row = words.start[longer], words.row[longer]
        found.append((Words(data, start, start + size, row, words.counts).hashes() ^ np.uint64(size), row))
    slots = np.concatenate([mix(h) >> np.uint64(64 - SLOT_BITS) for h, _ in found]).astype(np.int64)
    both = np.unique(np.concatenate([row for _, row in found]) << SLOT_BITS | slots)
    return both & (SLOTS - 1), both >> SLOT_BITS


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, label) to the texts and toxic texts that hold each slot; slot -1 stands for every text."""
    texts, toxic = np.zeros(SLOTS + 1, np.int64), np.zeros(SLOTS + 1, np.int64)
    for batch in batches:
        label = batch.column("label").to_numpy(zero_copy_only=False).astype(bool)
        for at, to, data, offsets in text_slices(batch.column("text")):
            slots, rows = distinct_terms(data, offsets)
            texts += np.bincount(np.append(slots, np.full(to - at, SLOTS)), minlength=SLOTS + 1)
            toxic += np.bincount(np.append(slots[label[at:to][rows]], np.full(label[at:to].sum(), SLOTS)), minlength=SLOTS + 1)
    used = np.flatnonzero(texts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.where(used == SLOTS, -1, used)), pa.array(texts[used]), pa.array(toxic[used])], names=["slot", "texts", "toxic"]
    )


def telling_terms(labelled: DataFrame) -> np.ndarray:
    """Slots whose share of toxic texts is far from that of all texts, from every row of ``labelled``."""
    counts = labelled.select("text", "label").mapInArrow(_count_terms, "slot bigint, texts bigint, toxic bigint")
    counts = counts.groupBy("slot").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    total = counts.filter("slot = -1").first()
    if total is None:
        return np.zeros(0, np.int64)
    rate = F.lit(total.toxic / total.texts)
    spread = F.col("texts") * rate * (1 - rate) * (1 - F.col("texts") / total.texts)
    apart = F.abs(F.col("toxic") - F.col("texts") * rate) / F.sqrt(spread + 0.5)
    kept = counts.filter((F.col("slot") >= 0) & (F.col("texts") >= 3) & (apart > SIGNIFICANT))
    return np.sort(kept.select("slot").toPandas()["slot"].to_numpy(np.int64))


def _kept_terms(slots: np.ndarray):
    """Arrow function: (text, label) to (terms, label), terms being places in ``slots``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(SLOTS, -1, np.int32)
        place[slots] = np.arange(len(slots))
        for batch in batches:
            for at, to, data, offsets in text_slices(batch.column("text")):
                found, rows = distinct_terms(data, offsets)
                inside = place[found] >= 0
                ends = np.searchsorted(rows[inside], np.arange(to - at + 1)).astype(np.int32)
                terms = pa.ListArray.from_arrays(ends, pa.array(place[found][inside]))
                yield pa.RecordBatch.from_arrays([terms, batch.column("label").slice(at, to - at)], names=["terms", "label"])

    return run


def fit(terms: list[np.ndarray], labels: np.ndarray, size: int) -> np.ndarray:
    """Rows of weight and vector per term, the last one holding the constant term, by adaptive gradient steps."""
    turns = np.random.default_rng(size)
    weights, factors = np.zeros(size + 1), turns.normal(0, FIRST_SIZE, (size + 1, FACTORS))
    weights_seen, factors_seen = np.full(size + 1, 0.01), np.full((size + 1, FACTORS), 0.01)
    for _ in range(PASSES):
        for i in turns.permutation(len(terms)):
            t = terms[i]
            all_terms, own = np.append(t, size), factors[t]
            total = own.sum(axis=0)
            raw = weights[all_terms].sum() + 0.5 * (total @ total - (own * own).sum())
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[i]
            step = error + SHRINK * weights[all_terms]
            weights_seen[all_terms] += step * step
            weights[all_terms] -= RATE * step / np.sqrt(weights_seen[all_terms])
            steps = error * (total - own) + SHRINK * own
            factors_seen[t] += steps * steps
            factors[t] = own - RATE * steps / np.sqrt(factors_seen[t])
    return np.column_stack([weights, factors])


def learn_toxicity(docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> Model:
    """Learn from texts of ``docs`` (``doc_id``, ``text``) and their ``labels`` (``doc_id``, ``label`` 0 or 1).

    About ``training_texts`` labels at most are used, chosen by a hash of the id.
    So few can be sent to every task, and no text is shuffled.  The machine is
    fitted in one task, on texts reduced to the kept terms.  Null ids and labels
    are left out; without any label every text scores 0.
    """
    labels = labels.select("doc_id", F.col("label").cast("int").alias("label")).dropna()
    share = min(1.0, training_texts / max(1, labels.count()))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    slots = telling_terms(labelled)
    size = len(slots)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"terms": [], "label": []}), *frames])
        if len(rows):
            yield pd.DataFrame({"row": range(size + 1), "values": list(fit(list(rows["terms"]), rows["label"].to_numpy(float), size))})

    texts = labelled.select("text", "label").mapInArrow(_kept_terms(slots), "terms array<int>, label int")
    learned = texts.repartition(1).mapInPandas(run, "row int, values array<double>").toPandas().sort_values("row")
    if not len(learned):
        return Model(slots[:0], np.zeros(0), np.zeros((0, FACTORS)), -np.inf)
    values = np.stack(learned["values"])
    return Model(slots, values[:-1, 0], values[:-1, 1:], float(values[-1, 0]))


def _scores(model: Model):
    """Arrow function: (doc_id, text) to (doc_id, score)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(SLOTS, -1, np.int32)
        place[model.slots] = np.arange(len(model.slots))
        squares = (model.factors**2).sum(axis=1)
        for batch in batches:
            raw = np.zeros(len(batch))
            for at, to, data, offsets in text_slices(batch.column("text")):
                slots, rows = distinct_terms(data, offsets)
                terms = place[slots]
                terms, rows = terms[terms >= 0], rows[terms >= 0]
                total = np.bincount(rows, model.weights[terms] - 0.5 * squares[terms], to - at)
                for factor in model.factors.T:
                    total = total + 0.5 * np.bincount(rows, factor[terms], to - at) ** 2
                raw[at:to] = total
            with np.errstate(over="ignore"):
                score = 1 / (1 + np.exp(-raw - model.constant))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], names=["doc_id", "score"])

    return run


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) for every row of ``docs`` (``doc_id``, ``text``).

    Null and empty texts get the score of the constant term alone; repeated
    rows get equal scores; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(_scores(model), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = learn_toxicity(docs, labels.filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
