"""Word n-gram Jaccard join with parity sketches.

A document's set holds its distinct word shingles.  Two sets whose Jaccard
similarity is at least p differ in at most ``min(|A|, |B|) * (1 - p) / p``
shingles.  Every shingle flips bits of a parity sketch, so the number of
differing parts of two sketches never exceeds the number of differing
shingles.  The sketch of a size band is cut into more blocks than a linked
pair of that band can differ in; by the pigeonhole principle a linked pair
agrees on whole blocks, and an equi-join on blocks finds it.  Of a set with d
differences to allow for, the d + 1 fullest blocks are enough: they are the ones
least likely to agree by chance or through a passage that many texts share.
Candidates are then verified against the sets themselves.

Equal sets are merged before the join.  In each block every set is compared
with a few hubs, in two turns, which merges most groups.  Only sets that are still
apart after that are compared with each other, so large groups of copies do not
expand into all their pairs, and no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.llm.storage import stored
from mixlens.llm.words import NON_SPACE, mix, split_words, text_slices
from mixlens.operators.components import connected_components
from mixlens.sources.crm import read_table

HASH_BITS = 50
SKETCH_WORDS = 4
# Sets of a block that all others are compared with in one turn, and the number of turns.
HUBS = 8
TURNS = 2
# Block keys that a set brings to the full comparison, to count each pair once.
LOWEST_KEYS = 32
# Block keys are dealt out in this many passes, so that only a part of them is on disk at a time.
PASSES = 4

_STEP = np.uint64(0x9FB21C651E98DF25)
_SALT = np.uint64(0x2545F4914F6CDD1D)


def _shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after another, and where each text's begin."""
    words = split_words(data, offsets, NON_SPACE)
    h, rows = words.hashes(), len(offsets) - 1
    size = max(0, len(h) - width + 1)
    joined, inside = np.zeros(size, np.uint64), np.ones(size, bool)
    for i in range(width):
        joined = (joined ^ h[i : i + size]) * _STEP
        joined ^= joined >> np.uint64(31)
    if size:
        inside = words.row[:size] == words.row[width - 1 :]
    row, joined = words.row[:size][inside], joined[inside]
    # A text with fewer words is one shingle as a whole.
    first = words.first()
    for r in np.flatnonzero((words.counts > 0) & (words.counts < width)):
        whole = np.uint64(words.counts[r])
        for x in h[first[r] : first[r] + words.counts[r]]:
            whole = mix(np.array([whole ^ x]))[0]
        row, joined = np.append(row, r), np.append(joined, whole)
    bits = np.uint64(HASH_BITS)
    keys = np.sort(row.astype(np.uint64) << bits | mix(joined) >> np.uint64(64 - HASH_BITS))
    if len(keys):
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    begins = np.searchsorted(keys, np.arange(rows + 1, dtype=np.uint64) << bits)
    return keys & np.uint64((1 << HASH_BITS) - 1), begins


def most_differences(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Most shingles in which a set of ``size`` and a linked set of at least that size can differ."""
    return size * (100 - percent) // percent


@cache
def _levels() -> np.ndarray:
    """Differences that each size band allows for, growing by half from band to band."""
    steps = [0, 1, 2, 3]
    while steps[-1] < 1 << 40:
        steps.append(steps[-1] * 3 // 2)
    return np.array(steps)


def _agreeing(differences: int) -> int:
    """Blocks that form one key: more of them in small sets, whose blocks hold few shingles."""
    return 3 if differences <= 3 else 2 if differences <= 9 else 1


def _block_keys(shingles: np.ndarray, level: int, percent: int) -> np.ndarray:
    """Join keys of one set in one size band.

    A set that can differ from a linked one in d shingles shares all but d of
    its filled blocks with it.  If both are ordered alike, the first d + 1 of
    each then have a block in common.
    """
    differences = int(_levels()[level])
    together = _agreeing(differences)
    # Some blocks stay empty, so large sets have more of them than they need.
    blocks = differences + together if together > 1 else differences * 7 // 5 + 2
    # Blocks are ranges of the hash, so sorted shingles are in block order.
    block = (shingles >> np.uint64(20)) * np.uint64(blocks) >> np.uint64(HASH_BITS - 20)
    begins = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
    parity = np.zeros(blocks, np.uint64)
    parity[block[begins]] = np.bitwise_xor.reduceat(mix(shingles ^ _SALT), begins)
    base = np.uint64(level) << np.uint64(40)
    if together == 1:
        keys = mix(parity ^ mix(base + np.arange(blocks, dtype=np.uint64)))
        needed = min(differences, most_differences(len(shingles), percent)) + 1
        if len(begins) < needed:
            # Two such sets may only agree on blocks that are empty in both.
            return keys
        filled = keys[block[begins]]
        held = np.diff(begins, append=len(shingles))
        return filled[np.lexsort((filled, -held))[:needed]]
    keys = np.full(1, base, np.uint64)
    chosen = np.array(list(combinations(range(blocks), together)))
    for i in range(together):
        keys = mix(keys ^ parity[chosen[:, i]]) + chosen[:, i].astype(np.uint64)
    return keys


def join_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of one set; sets that are linked but not equal have one in common.  ``shingles`` are sorted."""
    size = len(shingles)
    # Bands that the smaller set of a pair may lie in, if this set is the larger or the smaller one.
    low = np.searchsorted(_levels(), most_differences(-(-size * percent // 100), percent))
    high = np.searchsorted(_levels(), most_differences(size, percent))
    found = [_block_keys(shingles, n, percent) for n in range(max(low, 1), high + 1)]
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


PARTS = [f"p{i}" for i in range(SKETCH_WORDS)]
PROFILE = f"doc_id bigint, text_key bigint, n_shingles bigint, set_id bigint, {', '.join(f'{p} bigint' for p in PARTS)}, keys array<bigint>"


def _profiles(percent: int, width: int):
    """Arrow function: set size, fingerprint, parity sketch and join keys of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, offsets in text_slices(batch.column(1)):
                shingles, begins = _shingles(data, offsets, width)
                sizes = np.diff(begins)
                marks, flips = mix(shingles), (mix(shingles ^ _STEP) >> np.uint64(56)).astype(np.int64)
                prints = np.zeros(to - at, np.uint64)
                sketches = np.zeros((to - at, SKETCH_WORDS), np.int64)
                keys = [np.zeros(0, np.uint64)] * (to - at)
                for r in np.flatnonzero(sizes):
                    part = slice(begins[r], begins[r + 1])
                    prints[r] = np.add.reduce(marks[part])
                    odd = np.bincount(flips[part], minlength=64 * SKETCH_WORDS) & 1
                    sketches[r] = np.packbits(odd.astype(np.uint8)).view(np.int64)
                    keys[r] = join_keys(shingles[part], percent)
                ends = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(keys).view(np.int64)))
                columns = [*(batch.column(i).slice(at, to - at) for i in (0, 2)), sizes.astype(np.int64), prints.view(np.int64)]
                columns += [*np.ascontiguousarray(sketches.T), lists]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                    names=["doc_id", "text_key", "n_shingles", "set_id", *PARTS, "keys"],
                )

    return run


def _sets(width: int):
    """Arrow function: the shingle hashes of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, offsets in text_slices(batch.column(1)):
                shingles, begins = _shingles(data, offsets, width)
                lists = pa.ListArray.from_arrays(begins.astype(np.int32), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, to - at), lists], names=["set_id", "shingles"])

    return run


def _side(sets: DataFrame, name: str) -> DataFrame:
    """Sets as one end of a pair."""
    return sets.select(
        F.col("set_id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("n_shingles", *PARTS)]
    )


def _may_link(percent: int) -> Column:
    """Whether sizes and parity sketches leave room for a link between sets a and b."""
    smaller = F.least("n_shingles_a", "n_shingles_b")
    apart = sum((F.bit_count(F.col(f"{p}_a").bitwiseXOR(F.col(f"{p}_b"))) for p in PARTS), F.lit(0))
    return (100 * smaller >= percent * F.greatest("n_shingles_a", "n_shingles_b")) & (
        percent * apart <= (100 - percent) * smaller
    )


def _linked(pairs: DataFrame, sets: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) of set ids whose similarity reaches ``percent``, counted on the ``whole`` sets."""
    possible = pairs.distinct().join(_side(sets, "a"), "a").join(_side(sets, "b"), "b").filter(_may_link(percent))
    shared = F.size(F.array_intersect("x", "y"))
    return (
        possible.select("a", "b")
        .join(whole.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(whole.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b")
        .filter(100 * shared >= percent * (F.size("x") + F.size("y") - shared))
        .select("a", "b")
    )


def _still_apart(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``members`` (``key``, ``set_id``) of blocks that hold several groups, with the group as ``label``.

    Sets that resemble each other share many blocks.  Of blocks with the same
    members one is enough to compare them, so the others are left out.
    """
    if groups is None:
        members = members.withColumn("label", F.col("set_id"))
    else:
        members = members.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").select(
            "key", "set_id", F.coalesce("component", "set_id").alias("label")
        )
    held = [F.bit_xor(F.xxhash64("set_id", F.lit(i))).alias(f"held_{i}") for i in range(2)]
    mixed = members.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most"), F.count("*").alias("size"), *held)
    chosen = mixed.filter("least != most").groupBy("size", "held_0", "held_1").agg(F.min("key").alias("key"))
    return members.join(chosen.select("key"), "key")


def _shared_blocks(filled: DataFrame, sets: DataFrame, part: int) -> DataFrame:
    """Members of the blocks that several sets have in common, for one part of all block keys."""
    keys = F.filter("keys", lambda key: F.pmod(key, F.lit(PASSES)) == part)
    chosen = filled.select("set_id", "doc_id", keys.alias("keys")).join(sets.select("set_id", "doc_id"), ["set_id", "doc_id"])
    # Repeated rows go, so that each set is once in a block.
    chosen = chosen.dropDuplicates(["set_id", "doc_id"])
    return stored(_still_apart(chosen.select("set_id", F.explode("keys").alias("key")), None), "parity-blocks")


def _hub_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Every member paired with a few of its block's sets, other ones each turn, that are in other groups."""
    drawn = [
        F.min(F.struct(F.xxhash64("set_id", F.lit(turn * HUBS + i)), F.col("set_id").alias("hub"), F.col("label").alias("its")))
        for i in range(HUBS)
    ]
    hubs = members.groupBy("key").agg(F.array_distinct(F.array(*drawn)).alias("hubs"))
    return (
        members.join(hubs, "key")
        .select("set_id", "label", F.inline("hubs"))
        .filter("label != its")
        .select(F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b"))
    )


def _all_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of a block's members that are in different groups and whose sketches leave room for a link.

    Sets that resemble each other meet in many blocks.  Each brings its lowest
    block keys along, and a pair is dropped where these show that it also meets
    in a block with a lower key.
    """
    lowest = members.groupBy("set_id").agg(F.slice(F.array_sort(F.collect_list("key")), 1, LOWEST_KEYS).alias("lowest"))
    known = members.join(lowest, "set_id")
    ends = [
        known.withColumnsRenamed({"set_id": x, "label": f"label_{x}", "key": f"key_{x}", "lowest": f"lowest_{x}"}).join(_side(sets, x), x)
        for x in "ab"
    ]
    apart = (F.col("a") < F.col("b")) & (F.col("label_a") != F.col("label_b"))
    met_before = F.coalesce(F.array_min(F.array_intersect("lowest_a", "lowest_b")) < F.col("key_a"), F.lit(False))
    return ends[0].join(ends[1], (F.col("key_a") == F.col("key_b")) & apart & _may_link(percent) & ~met_before).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a word-shingle similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words
    are runs without white space, A-Z lower-cased.  Returns one row per input
    row: ``doc_id``, ``text_key`` (a hash of the text), ``n_shingles`` (set size)
    and ``component_id``, the smallest document id that links reach.  A null or blank text has an empty
    set and stays alone.  Repeated rows share a group.  A row without an id
    takes the group of an equal set, else null.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    profile = stored(docs.mapInArrow(_profiles(percent, width), PROFILE), "parity-profile")
    filled = profile.filter("n_shingles > 0 and doc_id is not null")
    sets = stored(
        filled.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), *[F.min(c).alias(c) for c in ("n_shingles", *PARTS)]),
        "parity-sets",
    )
    members = reduce(DataFrame.union, [_shared_blocks(filled, sets, part) for part in range(PASSES)])
    holders = sets.join(members.select("set_id").distinct(), "set_id", "left_semi").select("set_id", "doc_id")
    whole = docs.select("doc_id", "text").join(holders, "doc_id").select("set_id", "text")
    whole = stored(whole.mapInArrow(_sets(width), "set_id bigint, shingles array<bigint>"), "parity-shingles")
    links = None
    for turn in range(TURNS + 1):
        # Blocks first merge around a few hubs; what then is still apart is compared in full.
        chosen = _hub_pairs(members, turn) if turn < TURNS else _all_pairs(members, sets, percent)
        found = stored(_linked(chosen, sets, whole, percent), "parity-links")
        links = found if links is None else links.union(found)
        groups = connected_components(links)
        if turn < TURNS:
            members = stored(_still_apart(members.select("key", "set_id"), groups), "parity-blocks")
    label = F.coalesce("component", "set_id")
    named = sets.select("set_id", "doc_id").join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn("label", label)
    lowest = named.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    named = named.join(lowest, "label").select("set_id", "component_id")
    return profile.join(named, "set_id", "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest id, and all blank texts.

    Repeated rows go too.  A row without an id only goes if its words equal
    those of a row with one.
    """
    groups = stored(near_duplicates(docs, width, percent), "near-copies").filter("n_shingles > 0 and component_id is not null")
    mark = lambda key: F.xxhash64(F.col("doc_id").cast("bigint"), key).alias("mark")
    # A group is named after its smallest id, so all rows but those of that id go.
    named = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    heads = groups.filter(named)
    first = heads.groupBy("doc_id").agg(F.min("text_key").alias("first"))
    repeated = heads.join(first, "doc_id").filter("text_key != first")
    others = groups.filter(~named).select(mark("text_key")).union(repeated.select(mark("text_key"))).distinct()
    rows = docs.select(F.struct("*").alias("row"), mark(F.xxhash64("text")))
    # Both steps need the texts dealt by the same column, so they move once.
    return rows.join(others, "mark", "left_anti").dropDuplicates(["mark"]).select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of ``documents``: three-word shingles, nine tenths alike."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=90).drop("text_key")
