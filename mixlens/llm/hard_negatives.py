"""Hard negatives: rows of another label that lie almost as close to an anchor as its positives.

All rows are ordered along a Hilbert curve and written as blocks of neighbours.
Each block carries the smallest and largest value of every dimension.  Interval
arithmetic on these bounds tells the range of scores that a block can hold for an
anchor, so only blocks that can reach one of its windows are read and scored.
What is found is exact; how many blocks can be left out depends on how much
the vectors cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixlens.llm.storage import stored

BLOCK_ROWS = 1024
# Anchors that are searched for together, and groups whose bounds are sent to the tasks at a time.
GROUP_ANCHORS = 2048
GROUPS_AT_ONCE = 2048
# Most blocks that meet a group in one task.
TASK_BLOCKS = 256
# Dimensions and bits of each that the curve runs through; the widest dimensions are taken.
CURVE_DIMENSIONS, CURVE_BITS = 15, 4

LIST = pa.list_(pa.int32())
BLOCK = "block bigint, ids array<bigint>, labels array<bigint>, vectors array<int>, low array<int>, high array<int>"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``points`` (whole numbers of ``bits`` bits) on the Hilbert curve through their grid."""
    x = points.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        below = (one << np.uint64(bit)) - one
        for axis in x:
            on = (axis >> np.uint64(bit)) & one == 1
            swapped = np.where(on, 0, (x[0] ^ axis) & below).astype(np.uint64)
            x[0] ^= np.where(on, below, swapped)
            if axis is not x[0]:
                axis ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint64(bit)) & one == 1, (one << np.uint64(bit)) - one, 0).astype(np.uint64)
    keys = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in x ^ turn:
            keys = keys << one | (axis >> np.uint64(bit)) & one
    return keys.astype(np.int64)


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of ``size`` values; shorter ones end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), size), np.int32)
    out[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _whole_rows(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows that take part, with whole-number components."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole)
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), scaled.alias("vector"))


def _ranges(rows: DataFrame) -> np.ndarray:
    """Smallest and largest value of each dimension over all rows."""
    ends = rows.select(F.posexplode("vector")).groupBy("pos").agg(F.min("col").alias("low"), F.max("col").alias("high")).toPandas().sort_values("pos")
    return ends[["low", "high"]].to_numpy(np.int64).T


def _blocks(rows: DataFrame, ranges: np.ndarray, block_rows: int) -> DataFrame:
    """``rows`` as blocks of neighbours on the Hilbert curve, with the range of each dimension."""
    size = ranges.shape[1]
    wide = np.argsort(ranges[0] - ranges[1], kind="stable")[:CURVE_DIMENSIONS]
    low, width = ranges[0][wide], np.maximum(ranges[1] - ranges[0], 1)[wide]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (_matrix(batch.column("vector"), size)[:, wide] - low) * ((1 << CURVE_BITS) - 1) // width
            yield pa.RecordBatch.from_arrays([pa.array(hilbert_keys(cells, CURVE_BITS)), *batch.columns], names=["place", *batch.schema.names])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"vec_id": pa.array([], pa.int64()), "label": pa.array([], pa.int64()), "vector": pa.array([], LIST)})
        for batch in batches:
            held = pa.concat_tables([held, pa.Table.from_batches([batch]).select(held.column_names).cast(held.schema)])
            while len(held) >= block_rows:
                yield packed(held.slice(0, block_rows))
                held = held.slice(block_rows)
        if len(held):
            yield packed(held)

    def packed(part: pa.Table) -> pa.RecordBatch:
        part = part.sort_by("vec_id").combine_chunks()
        values = _matrix(part["vector"].combine_chunks(), size)
        columns = [part["vec_id"].to_numpy(), part["label"].to_numpy(), values.ravel(), values.min(axis=0), values.max(axis=0)]
        return pa.RecordBatch.from_arrays([pa.array([c], pa.list_(pa.from_numpy_dtype(c.dtype))) for c in columns], names=["ids", "labels", "vectors", "low", "high"])

    ordered = rows.mapInArrow(place, "place bigint, vec_id bigint, label bigint, vector array<int>")
    ordered = ordered.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    return ordered.mapInArrow(pack, BLOCK.partition(", ")[2]).select(F.monotonically_increasing_id().alias("block"), "*")


def _unpacked(table: pa.Table, i: int) -> tuple[np.ndarray, ...]:
    """Ids, labels, vectors and ranges of one block."""
    ids, labels, vectors, low, high = (np.asarray(table[c][i].values) for c in ("ids", "labels", "vectors", "low", "high"))
    return ids, labels, vectors.reshape(len(ids), -1).astype(np.float64), low.astype(np.float64), high.astype(np.float64)


def _best(scores: np.ndarray, ids: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` highest scores of each row and their ids; of equal scores the smallest id comes first."""
    order = np.lexsort((ids, -scores), axis=-1)[..., :wanted]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


def _found_in(group: tuple[np.ndarray, ...], low: np.ndarray, high: np.ndarray, blocks: Iterator[tuple[np.ndarray, ...]], same: bool, wanted: int):
    """Best scores in each anchor's windows ``low`` to ``high`` and their ids, over rows of its own label or of others."""
    anchor_ids, anchor_labels, anchors, *_ = group
    scores = np.full((*low.shape, wanted), -np.inf)
    ids = np.full(scores.shape, np.iinfo(np.int64).max)
    for row_ids, row_labels, rows, least, most in blocks:
        ends = anchors * least, anchors * most
        lowest, highest = np.minimum(*ends).sum(axis=1), np.maximum(*ends).sum(axis=1)
        needed = (highest[:, None] >= np.maximum(low, scores[:, :, -1])) & (lowest[:, None] <= high)
        read = np.flatnonzero(needed.any(axis=1))
        if not len(read):
            continue
        reached = anchors[read] @ rows.T
        fits = (anchor_labels[read, None] == row_labels) == same
        fits &= anchor_ids[read, None] != row_ids
        for w in range(low.shape[1]):
            inside = np.where(fits & (reached >= low[read, w, None]) & (reached <= high[read, w, None]), reached, -np.inf)
            top, its = [scores[read, w]], [ids[read, w]]
            for _ in range(min(wanted, len(row_ids))):
                # Rows are in the order of their ids, so the first of equal scores has the smallest.
                at = inside.argmax(axis=1)[:, None]
                top.append(np.take_along_axis(inside, at, 1))
                its.append(np.where(np.isfinite(top[-1]), row_ids[at], np.iinfo(np.int64).max))
                np.put_along_axis(inside, at, -np.inf, 1)
            scores[read, w], ids[read, w] = _best(np.hstack(top), np.hstack(its), wanted)
    return scores, ids


FOUND = "anchor_id bigint, window int, id bigint, score bigint"


def _rows_found(group: tuple[np.ndarray, ...], scores: np.ndarray, ids: np.ndarray) -> dict[str, np.ndarray]:
    anchor, window, place = np.nonzero(np.isfinite(scores))
    at = (anchor, window, place)
    return {"anchor_id": group[0][anchor], "window": window.astype(np.int32), "id": ids[at], "score": scores[at].astype(np.int64)}


def _search(groups: DataFrame, windows: DataFrame, blocks: DataFrame, same: bool, wanted: int) -> DataFrame:
    """The best ``wanted`` rows in every window (``anchor_id``, ``window``, ``low``, ``high``): FOUND and their ``rank``.

    ``windows`` are matched to their group by its column ``group``.  Blocks that no
    window of a group can reach are left out before they are read.
    """
    spark = groups.sparkSession
    reach = windows.groupBy("group").agg(
        F.min("low").alias("least"), F.max("high").alias("most"), F.collect_list(F.struct("anchor_id", "window", "low", "high")).alias("windows")
    )
    asked = stored(groups.withColumnRenamed("block", "group").join(reach, "group"), "anchor-windows")
    n_blocks, n_groups = blocks.count(), max(1, asked.count())
    lanes = min(max(-(-n_blocks // TASK_BLOCKS), -(-2 * spark.sparkContext.defaultParallelism // n_groups)), max(1, n_blocks))
    waves = -(-n_groups // GROUPS_AT_ONCE)

    def chosen(boxes: list) -> object:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            low, high = (np.array([b[c] for b in boxes], np.float64) for c in ("low", "high"))
            least, most = (np.array([b[c] for b in boxes], np.float64) for c in ("least", "most"))
            names = np.array([b["group"] for b in boxes], np.int64)
            for batch in batches:
                for block, *ends in zip(*(batch.column(c).to_pylist() for c in ("block", "low", "high"))):
                    products = [a * np.array(b, np.float64) for a in (low, high) for b in ends]
                    may = (np.max(products, axis=0).sum(axis=1) >= least) & (np.min(products, axis=0).sum(axis=1) <= most)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(may.sum(), block)), pa.array(names[may])], names=["block", "group"])

        return run

    def search(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        if not len(ours) or not len(theirs):
            return pa.table({"anchor_id": [], "window": [], "id": [], "score": []}).cast(pa.schema([("anchor_id", pa.int64()), ("window", pa.int32()), ("id", pa.int64()), ("score", pa.int64())]))
        group = _unpacked(ours, 0)
        rows = ours["windows"][0].values.flatten()
        anchor, window, least, most = (np.asarray(x) for x in rows)
        order = np.argsort(group[0])
        at = order[np.searchsorted(group[0], anchor, sorter=order)]
        low, high = np.full((len(group[0]), window.max() + 1), np.inf), np.full((len(group[0]), window.max() + 1), -np.inf)
        low[at, window], high[at, window] = least, most
        return pa.table(_rows_found(group, *_found_in(group, low, high, (_unpacked(theirs, i) for i in range(len(theirs))), same, wanted)))

    found = None
    for wave in range(waves):
        ours = asked.filter(F.pmod(F.xxhash64("group"), F.lit(waves)) == wave)
        boxes = [r.asDict() for r in ours.select("group", "low", "high", "least", "most").collect()]
        if not boxes:
            continue
        pairs = blocks.select("block", "low", "high").mapInArrow(chosen(boxes), "block bigint, group bigint")
        read = blocks.join(pairs, "block").withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(lanes)))
        spread = ours.withColumn("lane", F.explode(F.sequence(*(F.lit(x).cast("bigint") for x in (0, lanes - 1)))))
        part = spread.groupBy("group", "lane").cogroup(read.groupBy("group", "lane")).applyInArrow(search, FOUND)
        found = part if found is None else found.union(part)
    if found is None:
        return spark.createDataFrame([], FOUND + ", rank int")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= wanted)


def _nearest_in_own_group(positives: int):
    """Arrow function: for each anchor a score that its last positive reaches at least, from the anchors of its own group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for i in range(len(table)):
                group = _unpacked(table, i)
                shape = (len(group[0]), 1)
                scores, _ = _found_in(group, np.full(shape, -np.inf), np.full(shape, np.inf), iter([group]), True, positives)
                least = np.where(np.isfinite(scores[:, 0, -1]), scores[:, 0, -1], -(2.0**62)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(least), table["block"][i].as_py())), pa.array(group[0]), pa.array(least)], names=["group", "anchor_id", "low"])

    return run


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Hard negatives for each anchor and each of its nearest rows of the same label.

    ``vectors`` needs ``vec_id`` (unique), ``label`` and ``embedding``; other columns are
    only read by ``is_anchor``.  Components are multiplied by ``scale`` and rounded
    down, and a score is the inner product of two rows; higher ones come first,
    and smaller ids among equals.  An anchor's positives are its first rows of the same
    label; for each, the first rows of other labels are returned whose score is
    ``low`` to ``high`` percent of the positive's.

    Rows without an id or label, or with a missing or non-finite component, take
    no part.  Shorter vectors count as ending in zeros.  Equal vectors are rows of
    their own.  Returned are ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    anchors = vectors.filter(is_anchor)
    columns = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    rows = stored(_whole_rows(vectors, scale), "whole-vectors")
    ranges = _ranges(rows)
    if not ranges.size:
        return vectors.sparkSession.createDataFrame([], columns)
    if ranges.shape[1] * float(np.abs(ranges).max()) ** 2 >= 2**53:
        raise ValueError("the components are too large for exact scores; use a smaller scale")
    blocks = stored(_blocks(rows, ranges, block_rows), "vector-blocks")
    groups = stored(_blocks(_whole_rows(anchors, scale), ranges, GROUP_ANCHORS), "anchor-groups")

    nearest = groups.mapInArrow(_nearest_in_own_group(positives), "group bigint, anchor_id bigint, low bigint")
    windows = stored(nearest.withColumns({"window": F.lit(0), "high": F.lit(1 << 62)}), "positive-windows")
    close = stored(_search(groups, windows, blocks, True, positives), "positives")
    close = close.join(windows.select("anchor_id", "group"), "anchor_id").select(
        "anchor_id", "group", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.ceil(F.col("score") * low / 100).alias("low"), F.floor(F.col("score") * high / 100).alias("high"),
    )
    far = _search(groups, close.filter("low <= high"), blocks, False, negatives)
    return far.join(close, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
