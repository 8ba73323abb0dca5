"""Trie of conversation prefixes: which openings conversations share, and what sharing them saves.

Every prefix has a digest.  A count-min sketch of all digests comes first: where
it estimates one, no other conversation starts alike, and that node and all
below it follow from the conversation alone.  Only the other prefixes, which
may be shared, are shuffled and grouped exactly.  Sums over a subtree need no walk
through the tree: each node's share is booked on its smallest conversation, and
a node adds up what is booked on its members at its own depth or below.

Conversations are handled in blocks of turns, so one that holds a large part of
all turns is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixlens.llm.storage import stored
from mixlens.llm.words import mix

# Turns of a conversation, and ids of conversations that end alike, that are handled together.
BLOCK = 1 << 12
ENDS = 1 << 16
# Hash functions of the sketch, cells per turn, and most cells (as bits, 8 MB for each function).
HASHES = 2
CELLS_PER_TURN = 8
MOST_CELLS = 1 << 26

WORD = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _running(rows: DataFrame, block: Column, order: list[Column], values: dict[str, tuple[Callable, Column]], join: dict[str, Callable]) -> DataFrame:
    """Add running aggregates over each conversation, put together from those of its blocks.

    ``values`` names each one's aggregate function and column, and ``join`` how
    that of the blocks before is added to that of the row's own block.
    """
    inside = Window.partitionBy("conv_id", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_block", block)
    totals = rows.groupBy("conv_id", "_block").agg(*[f(c).alias(n) for n, (f, c) in values.items()])
    carried = totals.select("conv_id", "_block", *[f(n).over(before).alias(f"_{n}") for n, (f, _) in values.items()])
    out = rows.withColumns({n: f(c).over(inside) for n, (f, c) in values.items()}).join(carried, ["conv_id", "_block"])
    return out.withColumns({n: join[n](F.col(n), F.coalesce(f"_{n}", F.lit(0))) for n in values}).drop("_block", *[f"_{n}" for n in values])


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id``, ``depth``, digests of the prefix and its parent, words, and whether it is the last."""
    add, flip = lambda a, b: a + b, lambda a, b: a.bitwiseXOR(b)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        F.xxhash64(role, text).alias("x"),
        F.xxhash64(text, F.lit(1), role).alias("y"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"),
    ).filter("conv_id is not null")
    first = F.lit(-(1 << 62))
    order = [F.col("turn").asc_nulls_first(), F.col("x"), F.col("y")]
    rows = _running(said, F.coalesce(F.floor(F.col("turn") / BLOCK), first), order, {"depth": (F.sum, F.lit(1).cast("bigint"))}, {"depth": add})
    # The place goes into the hash, so equal digests mean equal turns in equal order.
    rows = rows.withColumns({"x": F.xxhash64("depth", "x"), "y": F.xxhash64("depth", "y")})
    digests = {"p": (F.bit_xor, F.col("x")), "q": (F.bit_xor, F.col("y"))}
    rows = _running(rows, F.floor(F.col("depth") / BLOCK), [F.col("depth")], digests, {"p": flip, "q": flip})
    sizes = rows.groupBy("conv_id").agg(F.max("depth").alias("size"))
    return rows.join(sizes, "conv_id").select(
        "conv_id", "depth", "words",
        F.struct("p", "q").alias("prefix"),
        F.struct(flip(F.col("p"), F.col("x")).alias("p"), flip(F.col("q"), F.col("y")).alias("q")).alias("parent"),
        (F.col("depth") == F.col("size")).alias("ends"),
    )


def _cell(digest: np.ndarray, i: int, cells: int) -> np.ndarray:
    """Cell of each digest under hash function ``i``."""
    return (mix(digest.astype(np.int64).view(np.uint64) + np.uint64(i + 1)) & np.uint64(cells - 1)).astype(np.int64)


def _shared_cells(prefixes: DataFrame, cells: int) -> np.ndarray:
    """Bit per cell of the count-min sketch, one row for each hash function: whether it counts more than one prefix."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch.column(0).to_numpy()
            found = np.concatenate([_cell(digests, i, cells) + i * cells for i in range(HASHES)])
            cell, times = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(times)], names=["cell", "n"])

    counts = prefixes.select("prefix.p").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    several = counts.filter("n > 1").groupBy(F.expr("cell div 8").alias("byte")).agg(F.expr("bit_or(1 << cast(cell % 8 as int))").alias("bits"))
    found = several.toPandas()
    bits = np.zeros(HASHES * cells // 8, np.uint8)
    bits[found["byte"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return bits.reshape(HASHES, -1)


def _screened(prefixes: DataFrame, bits: np.ndarray) -> DataFrame:
    """Add ``shared`` and ``parent_shared``: False only where no other conversation has that prefix."""
    cells = bits.shape[1] * 8

    def shared(digests: np.ndarray) -> np.ndarray:
        out = np.ones(len(digests), bool)
        for i in range(HASHES):
            cell = _cell(digests, i, cells)
            out &= bits[i][cell >> 3] >> (cell & 7).astype(np.uint8) & 1 == 1
        return out

    @F.pandas_udf("boolean")
    def may_be_shared(digests: pd.Series) -> pd.Series:
        return pd.Series(shared(digests.to_numpy()))

    return prefixes.withColumns(
        {"shared": may_be_shared("prefix.p"), "parent_shared": (F.col("depth") == 1) | may_be_shared("parent.p")}
    )


def _end_hashes(ends: DataFrame) -> DataFrame:
    """(``prefix``, ``ends_sha256``) from (``prefix``, ``conv_id``): hash of all ids in order, comma-joined.

    Ids are joined in blocks.  The hash of a node then reads its blocks one by
    one, so a node where very many conversations end needs little memory.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    blocks = ends.groupBy("prefix", F.floor(F.col("conv_id") / ENDS).alias("block")).agg(ids.alias("ids"))
    blocks = blocks.select("prefix.p", "prefix.q", "block", "ids").repartition("p", "q").sortWithinPartitions("p", "q", "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, hashlib.sha256()
        done: list[tuple[int, int, str]] = []
        for batch in batches:
            for p, q, ids in zip(*(batch.column(c).to_pylist() for c in ("p", "q", "ids"))):
                if at == (p, q):
                    digest.update(b",")
                else:
                    if at:
                        done.append((*at, digest.hexdigest()))
                    at, digest = (p, q), hashlib.sha256()
                digest.update(ids.encode())
            yield _hashes(done)
            done = []
        yield _hashes([(*at, digest.hexdigest())] if at else [])

    return blocks.mapInArrow(run, "p bigint, q bigint, ends_sha256 string").select(F.struct("p", "q").alias("prefix"), "ends_sha256")


def _hashes(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    p, q, text = ([r[i] for r in rows] for i in range(3))
    return pa.RecordBatch.from_arrays([pa.array(p, pa.int64()), pa.array(q, pa.int64()), pa.array(text, pa.string())], names=["p", "q", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns``, the empty one included.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns follow each other by ``turn``, null first; equal numbers
    get a fixed order.  Null roles and texts count as empty, and rows without
    a ``conv_id`` are left out.  ``conversations`` may name further ``conv_id``
    that have no turns.  Repeated rows are turns of their own.

    Returned are ``conv_id`` (smallest member, a member being a conversation that
    starts with the prefix), ``depth`` (number of turns), ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in the subtree),
    ``saved_tokens`` (words that need not be repeated in the subtree: those of each
    node's last turn, for every member but one) and ``ends_sha256`` (of the ids of
    members that end here).  Without any conversation there are no rows.
    """
    prefixes = stored(_prefixes(turns), "conversation-prefixes")
    cells = 1 << max(12, (CELLS_PER_TURN * max(1, prefixes.count()) - 1).bit_length())
    rows = stored(_screened(prefixes, _shared_cells(prefixes, min(cells, MOST_CELLS))), "screened-prefixes")

    # The empty prefix: every conversation is a member.
    none = F.struct(F.lit(0).cast("bigint").alias("p"), F.lit(0).cast("bigint").alias("q"))
    begun = prefixes.filter("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).filter("conv_id is not null").distinct()
        begun = begun.unionByName(ids.join(begun, "conv_id", "left_anti").withColumn("ends", F.lit(True)))
    roots = begun.select(
        "conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(0).cast("bigint").alias("words"), none.alias("prefix"), none.alias("parent"), "ends"
    )
    members = rows.filter("shared").select(*roots.columns).unionByName(roots)

    single = rows.filter("not shared")
    nodes = members.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.min("words").alias("words"), F.count(F.lit(1)).alias("n_convs"),
    )
    nodes = stored(nodes, "shared-prefixes")
    below = nodes.filter("depth > 0").select("parent").unionByName(single.filter("parent_shared").select("parent"))
    children = below.groupBy(F.col("parent").alias("prefix")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "prefix", "left").fillna(0, ["n_children"]), "shared-prefixes")

    # Each node books its savings, and itself if it is a leaf, on its smallest conversation.
    booked = nodes.select(
        "conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saves"), (F.col("n_children") == 0).cast("bigint").alias("leaf")
    )
    own = members.select("conv_id", "depth", "prefix").join(booked, ["conv_id", "depth"], "left").fillna(0, ["saves", "leaf"])
    tails = single.filter("ends").select("conv_id", "depth", F.lit(None).cast(own.schema["prefix"].dataType).alias("prefix"), F.lit(0).alias("saves"), F.lit(1).alias("leaf"))
    add = lambda a, b: a + b
    sums = {"saved_tokens": (F.sum, F.col("saves")), "n_leaves": (F.sum, F.col("leaf"))}
    # Blocks are numbered downwards, so that the running sums come from below.
    summed = _running(own.union(tails), -F.floor(F.col("depth") / BLOCK), [F.desc("depth")], sums, dict.fromkeys(sums, add))
    subtrees = summed.filter("prefix is not null").groupBy("prefix").agg(*[F.sum(c).alias(c) for c in sums])

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    smallest = nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    exact = nodes.join(subtrees, "prefix").join(_end_hashes(members.filter("ends").select("prefix", "conv_id")), "prefix", "left")
    exact = exact.fillna(NO_ENDS, ["ends_sha256"])
    one = F.lit(1).cast("bigint")
    alone = single.select(
        "conv_id", "depth", "parent", "parent_shared", one.alias("n_convs"), (~F.col("ends")).cast("bigint").alias("n_children"), one.alias("n_leaves"),
        F.lit(0).cast("bigint").alias("saved_tokens"), F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NO_ENDS).alias("ends_sha256"),
    )
    # A tail below its first node has itself as parent, so only first nodes look theirs up.
    tops = alone.filter("parent_shared").drop("parent_shared").unionByName(exact.filter("depth > 0").select(*[c for c in alone.columns if c != "parent_shared"]))
    found = tops.join(smallest, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "conv_id"))
    parts = [
        exact.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("bigint")),
        found,
        alone.filter("not parent_shared").withColumn("parent_conv_id", F.col("conv_id")),
    ]
    return parts[0].select(*columns).union(parts[1].select(*columns)).union(parts[2].select(*columns))
