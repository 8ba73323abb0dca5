"""Language-model scoring with a hashed maximum-entropy model.

Every word, also one that training lacks, belongs to one of 65,536 classes by
its hash.  Classes are nested: each split of a set of classes in two is a softmax
of its own, from the word before, the word before that (a skip feature) and the
pair of both, all hashed into tables of weights.  Within its class, a word has its
smoothed share of the class's tokens.  Without any weight the model is that of
single-word frequencies.

Training sees every text.  Each round of updates fits the weights of one kind of
feature: tasks sum what followed each feature and what the model expected, and
the weights move by the log of their ratio.  Counts of all words, a table that
grows with the corpus, are joined with those words of a text that are not among
the most frequent ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.llm.storage import stored
from mixlens.llm.words import NON_SPACE, mix, split_words, text_slices
from mixlens.sources.crm import read_table

# Splits from the set of all classes down to a single class.
SPLITS = 16
CLASSES = 1 << SPLITS
# The first splits settle most about a word, so each has twice as many weights as a later one.
FIRST_SPLITS = SPLITS // 2
# Kinds of features, in the order in which their weights are fitted.
FEATURES = ("word before", "pair of words before", "skipped word")
# Weights of each kind: three quarters of a power of two near so many times the number of distinct words, within these powers.
WEIGHTS_PER_WORD = 32
LEAST_BITS, MOST_BITS = 13, 21
# Weights whose sums travel together in one row.
PART = 1 << 7
# Tokens that a training task reads at least, so that its sums are smaller than its texts.
TASK_TOKENS = 1 << 22
# Tokens whose splits are worked out at a time, so that all arrays on the way stay in the processor's cache.
BLOCK_TOKENS = 1 << 13
# Words whose counts every task holds; the rest is looked up by a join.
FREQUENT = 1 << 17
# Added to each count, and to observed and expected counts of a feature.
SMOOTHING = 0.1
PRIOR = 1.0

END = np.uint64(0x5851F42D4C957F2D)
START = np.uint64(0x14057B7EF767814F)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text closed by ``END``, and the number of tokens per text."""
    words = split_words(data, offsets, NON_SPACE)
    counts = words.counts + 1
    found = np.full(counts.sum(), END)
    inside = np.ones(len(found), bool)
    inside[np.cumsum(counts) - 1] = False
    found[inside] = words.hashes()
    return found, counts


def _batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if parts := [_tokens(data, offsets)[0] for _, _, data, offsets in text_slices(batch.column(0))]:
            found, n = np.unique(np.concatenate(parts), return_counts=True)
            yield _batch(token=found.view(np.int64), n=n.astype(np.int64))


@dataclass
class Vocabulary:
    """Counts of the most frequent tokens, sorted by hash; totals over all tokens."""

    tokens: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Count of each token, 0 if it is not among the most frequent."""
        if not len(self.tokens):
            return np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        return np.where(self.tokens[at] == tokens, self.counts[at], 0)


def _vocabulary(counts: DataFrame) -> Vocabulary:
    """The most frequent tokens of ``counts`` (``token``, ``n``), ``FREQUENT`` at most."""
    level = F.floor(F.log2("n") * 8)
    # A few hundred levels at most, whatever the number of tokens.
    levels = counts.groupBy(level.alias("level")).agg(F.count("*"), F.sum("n")).collect()
    lowest, size = None, 0
    for at, n, _ in sorted(levels, reverse=True):
        size += n
        if size > FREQUENT:
            break
        lowest = at
    found = counts.filter(level >= lowest if lowest is not None else F.lit(False)).toArrow()
    tokens, n = found["token"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(tokens)
    return Vocabulary(tokens[order], n[order], sum(x[2] for x in levels), sum(x[1] for x in levels))


def _class_sizes(counts: DataFrame) -> np.ndarray:
    """Smoothed number of training tokens in each class."""
    group = F.shiftrightunsigned("token", 64 - SPLITS).cast("int")
    # One row for each class at most.
    found = counts.groupBy(group.alias("class")).agg((F.sum("n") + SMOOTHING * F.count("*")).alias("size")).toArrow()
    sizes = np.full(CLASSES, SMOOTHING)
    sizes[found["class"].to_numpy()] += found["size"].to_numpy()
    return sizes


def _features(tokens: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Hash of each kind of feature for every token; ``START`` stands before a text begins."""
    first = np.cumsum(counts) - counts
    one, two = np.roll(tokens, 1), np.roll(tokens, 2)
    one[first] = two[first] = START
    two[first[counts > 1] + 1] = START
    return [one, mix(one * np.uint64(3) + two), mix(two)]


@dataclass
class Weights:
    """Smoothed class sizes, and one table of weights for each kind of feature fitted so far."""

    sizes: np.ndarray
    bits: int
    tables: list[np.ndarray]

    @cached_property
    def odds(self) -> np.ndarray:
        """Odds (log) of the upper half at each split, by its number, before any weight is added."""
        found, sizes = np.zeros(CLASSES, np.float32), self.sizes
        for depth in reversed(range(SPLITS)):
            halves = np.log(sizes.reshape(-1, 2))
            found[1 << depth : 2 << depth] = halves[:, 1] - halves[:, 0]
            sizes = sizes.reshape(-1, 2).sum(axis=1)
        return found

    @property
    def size(self) -> int:
        """Number of weights of each kind of feature."""
        return 3 << (self.bits - 2)

    def places(self, feature: np.ndarray, split: np.ndarray, depth: int) -> np.ndarray:
        """Where the weight of each feature at each split is kept: every depth has a stretch of its own, small enough to stay in cache."""
        first = depth < FIRST_SPLITS
        bits = self.bits - SPLITS.bit_length() + first
        mixed = split * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= feature
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        mixed >>= np.uint64(64 - bits)
        mixed += np.uint64((depth if first else depth + FIRST_SPLITS) << bits)
        return mixed.view(np.int64)

    def splits(self, tokens: np.ndarray, features: list[np.ndarray]) -> Iterator[tuple[slice, list[np.ndarray], np.ndarray, np.ndarray]]:
        """All splits above the tokens' classes, one depth after the other, for ``BLOCK_TOKENS`` tokens at a time.

        Yields which tokens they are, the places of their weights (of each kind of feature fitted so far and of
        the next one), whether the class is in the upper half, and the odds (log) of that.
        """
        features = features[: len(self.tables) + 1]
        for depth in range(SPLITS):
            for at in range(0, len(tokens), BLOCK_TOKENS):
                part = slice(at, at + BLOCK_TOKENS)
                path = tokens[part] >> np.uint64(63 - depth)
                split = path >> np.uint64(1)
                split |= np.uint64(1 << depth)
                odds = self.odds[split.view(np.int64)]
                places = [self.places(feature[part], split, depth) for feature in features]
                for table, place in zip(self.tables, places, strict=False):
                    odds += table[place]
                path &= np.uint64(1)
                yield part, places, path.astype(bool), odds

    def log10(self, tokens: np.ndarray, features: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each token's class after its context, less the log10 size of the class."""
        found = -np.log(self.sizes)[(tokens >> np.uint64(64 - SPLITS)).view(np.int64)]
        # The log of 1 + exp(x) is that of 1 + exp(-|x|), and x where that is positive; factors of 2 at most need one log.
        factors = np.ones(len(tokens))
        for part, _, upper, odds in self.splits(tokens, features):
            odds *= 1 - 2 * upper.astype(np.float32)
            found[part] -= np.maximum(odds, 0)
            factors[part] *= 1 + np.exp(-np.abs(odds))
        return (found - np.log(factors)) / np.log(10)


def _followers(weights: Weights):
    """Arrow function: sums for each weight of the next kind of feature, in parts of ``PART`` weights.

    They are how often the feature was followed by the lower and by the upper half, and how often the upper was expected.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Side by side, as each token adds to two of the three.
        sums = np.zeros(3 * weights.size)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                tokens, counts = _tokens(data, offsets)
                for _, places, upper, odds in weights.splits(tokens, _features(tokens, counts)):
                    at = places[-1] * 3
                    np.add.at(sums, at + upper, 1.0)
                    at += 2
                    np.add.at(sums, at, (1 / (1 + np.exp(-odds))).astype(np.float64))
        sums = sums.reshape(-1, 3 * PART)
        for parts in np.array_split(np.flatnonzero(sums.any(axis=1)), 16):
            yield _batch(part=parts.astype(np.int32), sums=pa.array([sums[part].tobytes() for part in parts], pa.binary()))

    return run


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sums of each part, and find how far its weights move: the log of observed over expected counts."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, found in zip(batch["part"].to_pylist(), batch["sums"], strict=True):
            found = np.frombuffer(found.as_buffer())
            if part in sums:
                sums[part] += found
            else:
                sums[part] = found.copy()
    for part, found in sums.items():
        lower, upper, expected = found.reshape(-1, 3).T
        ratio = lambda seen, expected: np.log((seen + PRIOR) / (np.maximum(expected, 0) + PRIOR))
        step = ratio(upper, expected) - ratio(lower, lower + upper - expected)
        yield _batch(part=np.array([part], np.int32), steps=pa.array([step.astype(np.float32).tobytes()], pa.binary()))


def _fit(texts: DataFrame, weights: Weights, rounds: int) -> Weights:
    """``weights`` with one more kind of feature after each round over all of ``texts``.

    One feature of a kind is active at a time, so its weight can move the whole
    way to where expected and observed counts agree.
    """
    for _ in range(rounds):
        sums = texts.mapInArrow(_followers(weights), "part int, sums binary")
        # One row for each part of the weights at most.
        found = stored(sums.repartition("part").mapInArrow(_steps, "part int, steps binary"), "weights").toArrow()
        table = np.zeros((weights.size // PART, PART), np.float32)
        for part, steps in zip(found["part"].to_pylist(), found["steps"].to_pylist(), strict=True):
            table[part] = np.frombuffer(steps, np.float32)
        weights = Weights(weights.sizes, weights.bits, [*weights.tables, table.ravel()])
    return weights


@dataclass
class LanguageModel:
    """Counts of all training tokens (``token``, ``n``), the most frequent of them, and the weights."""

    counts: DataFrame
    vocabulary: Vocabulary
    weights: Weights


def learn_language(docs: DataFrame, rounds: int = len(FEATURES)) -> LanguageModel:
    """A model of all texts in ``docs`` (``text``); a null text is empty.

    ``rounds`` is the number of kinds of features to fit, in the order of ``FEATURES``.
    """
    texts = docs.select("text")
    counts = texts.mapInArrow(_count_tokens, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
    counts = stored(counts, "token-counts")
    vocabulary = _vocabulary(counts)
    bits = min(max(int(WEIGHTS_PER_WORD * vocabulary.distinct).bit_length(), LEAST_BITS), MOST_BITS)
    texts = texts.coalesce(int(vocabulary.total) // TASK_TOKENS + 1)
    return LanguageModel(counts, vocabulary, _fit(texts, Weights(_class_sizes(counts), bits, []), rounds))


SCORED = "n_tokens bigint, n_seen bigint, seen double, classes double, rest array<bigint>"


def _scores(vocabulary: Vocabulary, weights: Weights):
    """Arrow function: what a text's classes and frequent tokens add to its scores, and the tokens that are left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, offsets in text_slices(batch.column("text")):
                tokens, counts = _tokens(data, offsets)
                row = np.repeat(np.arange(to - at), counts)
                n = vocabulary.find(tokens)
                left = n == 0
                add = lambda x, row=row, size=to - at: np.bincount(row, x, size)
                ends = np.concatenate(([0], np.cumsum(add(left)))).astype(np.int32)
                yield _batch(
                    doc_id=batch.column("doc_id").slice(at, to - at),
                    n_tokens=counts.astype(np.int64),
                    n_seen=add(~left).astype(np.int64),
                    seen=add(np.where(left, 0.0, np.log10(n + SMOOTHING))),
                    classes=add(weights.log10(tokens, _features(tokens, counts))),
                    rest=pa.ListArray.from_arrays(ends, pa.array(tokens[left].view(np.int64))),
                )

    return run


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probabilities of every text in ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``base_score`` (smoothed single-word
    frequencies) and ``score`` (the model).  Null texts are empty; repeated rows
    get equal scores; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    vocabulary = model.vocabulary
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {SCORED}"
    parts = docs.mapInArrow(_scores(vocabulary, model.weights), schema)
    parts = stored(parts.withColumn("row", F.monotonically_increasing_id()), "token-scores")
    # A token that training lacks has the log of the smoothing, -1; known ones add the difference.
    gain = F.log10(F.col("n") + SMOOTHING) - float(np.log10(SMOOTHING))
    rest = parts.select("row", F.explode("rest").alias("token")).join(model.counts, "token")
    rest = rest.groupBy("row").agg(F.sum(gain).alias("gain"), F.count("*").alias("n_gain"))
    left = F.coalesce("gain", F.lit(0.0)) + F.size("rest") * float(np.log10(SMOOTHING))
    every = float(np.log10(vocabulary.total + SMOOTHING * (vocabulary.distinct + 1)))
    return parts.join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_seen") + F.coalesce("n_gain", F.lit(0))).alias("n_known"),
        (F.col("seen") + left - F.col("n_tokens") * every).alias("base_score"),
        (F.col("seen") + left + F.col("classes")).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document; a tenth of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    model = learn_language(docs.filter(~held_out))
    total = F.lit(int(model.vocabulary.total)).cast("long")
    scores = score_texts(docs, model).withColumns({"held_out": held_out, "train_tokens": total})
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
