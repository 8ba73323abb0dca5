"""Language identification by word-first backoff.

A word that the training texts hold adds its log frequency in each language.
An unseen word is read character by character: at each place the longest known
character n-gram counts, or else the next shorter one.  The language with the
largest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.llm.words import mix, text_slices
from mixlens.sources.crm import read_table

UNKNOWN = "und"
# Labelled texts that train one language at most, and the longest character n-gram.
TEXTS_PER_LANGUAGE = 3000
LONGEST = 4
# Words and n-grams seen less often in training are treated as unseen.
MIN_COUNT = 2
SMOOTHING = 0.1

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: whether it is a letter, and a code of its lower-case form."""
    letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    lower = np.arange(0x110000, dtype=np.uint64)
    for i in np.flatnonzero(letters):
        small = chr(i).lower()
        if len(small) == 1:
            lower[i] = ord(small)
    return letters, mix(lower + np.uint64(1))


@dataclass
class Letters:
    """Words of a run of texts as ranges of code points, with running hashes."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    sums: np.ndarray
    inverses: np.ndarray

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the characters in each range; equal ranges anywhere have equal hashes."""
        return mix((self.sums[end] - self.sums[start]) * self.inverses[start] + (end - start).astype(np.uint64))


def _letters(data: np.ndarray, offsets: np.ndarray) -> Letters:
    is_letter, codes = _characters()
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    # Text borders, in characters: bytes that continue a character do not count.
    begun = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    borders = begun[offsets]
    powers = np.full(len(points) + 1, _BASE, np.uint64)
    inverses = np.full(len(points) + 1, _INVERSE, np.uint64)
    powers[0] = inverses[0] = 1
    powers, inverses = np.multiply.accumulate(powers), np.multiply.accumulate(inverses)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes[points] * powers[:-1])))
    inside = is_letter[points]
    edge = np.zeros(len(points) + 1, bool)
    edge[borders] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Letters(start, end, np.searchsorted(borders, start, "right") - 1, sums, inverses)


def _grams(words: Letters, which: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every n-gram inside the chosen words, and the word it lies in."""
    count = np.maximum(words.end[which] - words.start[which] - size + 1, 0)
    word = np.repeat(which, count)
    step = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
    return words.start[word] + step, word


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (order 0) and character n-grams per language."""
    for batch in batches:
        codes, names = pd.factorize(batch.column("lang").to_pandas())
        for at, _, data, offsets in text_slices(batch.column("text")):
            words = _letters(data, offsets)
            every = np.arange(len(words.start))
            for order in range(LONGEST + 1):
                start, word = _grams(words, every, order) if order else (words.start, every)
                hashes = words.hashes(start, start + order if order else words.end)
                code = codes[at + words.row[word]]
                for c in np.unique(code):
                    found, n = np.unique(hashes[code == c], return_counts=True)
                    counts = {"lang": names[c], "order": np.int32(order), "hash": found.view(np.int64), "n": n.astype(np.int64)}
                    yield pa.RecordBatch.from_pandas(pd.DataFrame(counts).astype({"order": "int32"}), preserve_index=False)


@dataclass
class LanguageModel:
    """Log frequencies per language: ``keys[n]`` are sorted hashes, ``logs[n]`` their rows; n = 0 holds words."""

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]

    def _find(self, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = self.keys[size]
        if not len(keys):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return at, keys[at] == hashes

    def sums(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text: summed log frequency in each language, and whether it has a letter."""
        words = _letters(data, offsets)
        rows = len(offsets) - 1
        total = np.zeros((rows, len(self.languages)))
        add = lambda row, logs: np.stack([np.bincount(row, x, rows) for x in logs.T], axis=1) if len(row) else 0
        at, known = self._find(0, words.hashes(words.start, words.end))
        total += add(words.row[known], self.logs[0][at[known]])
        unseen = np.flatnonzero(~known)
        taken = np.zeros(len(words.sums), bool)
        for size in range(LONGEST, 0, -1):
            start, word = _grams(words, unseen, size)
            left = ~taken[start]
            start, word = start[left], word[left]
            at, known = self._find(size, words.hashes(start, start + size))
            taken[start[known]] = True
            total += add(words.row[word[known]], self.logs[size][at[known]])
        return total, np.bincount(words.row, minlength=rows) > 0


def learn_languages(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Frequencies from ``docs`` of ``text`` and ``lang``.

    Each language is learned from about ``texts_per_language`` of its texts at
    most, chosen by a hash of the text, so the model does not grow with the
    corpus.  Rows without a language are left out.
    """
    docs = docs.select("text", "lang").filter("lang is not null and text is not null")
    steps = 1 << 30
    share = F.lit(0)
    # One row for each language.
    for lang, n in docs.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == lang, F.lit(int(steps * min(1.0, texts_per_language / n)))).otherwise(share)
    chosen = docs.filter(F.pmod(F.xxhash64("text"), F.lit(steps)) < share)
    counts = (
        chosen.mapInArrow(_count_parts, "lang string, order int, hash bigint, n bigint")
        .groupBy("lang", "order", "hash")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= MIN_COUNT)
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    keys, logs = [], []
    for size in range(LONGEST + 1):
        part = counts[counts["order"] == size]
        hashes, at = np.unique(part["hash"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
        table = np.zeros((len(hashes), len(languages)))
        table[at, np.searchsorted(languages, part["lang"])] = part["n"]
        total = table.sum(axis=0) + SMOOTHING * (len(hashes) + 1)
        keys.append(hashes)
        logs.append(np.log((table + SMOOTHING) / total))
    return LanguageModel(languages, keys, logs)


def _predictions(model: LanguageModel):
    """Arrow function: the likeliest language of each text and its probability."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            best, score = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
            for at, to, data, offsets in text_slices(batch.column("text")) if model.languages else ():
                sums, lettered = model.sums(data, offsets)
                chance = np.exp(sums - sums.max(axis=1, keepdims=True))
                best[at:to] = np.where(lettered, sums.argmax(axis=1), best[at:to])
                score[at:to] = np.where(lettered, 1 / chance.sum(axis=1), 0)
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(names[best], pa.string()), pa.array(score)],
                names=[*kept.schema.names, "lang_pred", "score"],
            )

    return run


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs`` (``doc_id``, ``text``).

    Texts that are null or have no letter, and all texts if no language was
    learned, are ``und`` with score 0.  Of equally likely languages the first
    by name wins.  Other columns are ignored; repeated rows get equal results.
    """
    docs = docs.select("doc_id", "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    return docs.mapInArrow(_predictions(model), schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    found = identify_languages(docs, learn_languages(docs.filter(~held_out)))
    return found.withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score")
