"""Benchmark decontamination with one Aho-Corasick automaton.

Benchmark questions and answers are cut into windows of consecutive words.  An
automaton over all windows reads each document once, whatever the number of
windows.  Normalising swaps single bytes, so a match maps straight back to its
place in the original text.

Words are runs of letters, digits and characters outside ASCII, A-Z lower-cased.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from mixlens.llm.storage import stored
from mixlens.sources.crm import read_table

WINDOW = 10
# Benchmark characters in one automaton.  A larger benchmark is dealt to several
# automata, which read the documents one after another.
AUTOMATON_CHARS = 4_000_000

# Separators become spaces, A-Z lower case, all else stays.
_NORMAL = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

RANGE = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
FOUND_SCHEMA = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("words", T.ArrayType(RANGE)),
        T.StructField("places", T.ArrayType(RANGE)),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)
FOUND = to_arrow_schema(FOUND_SCHEMA)


def item_windows(items: list[tuple[str | None, str]], window: int = WINDOW) -> dict[str, list[str]]:
    """Windows of all items and the ids of the items that hold them; a shorter item is one window."""
    found: dict[str, set[str | None]] = {}
    for item_id, text in items:
        words = text.encode().translate(_NORMAL).decode("latin-1").split(" ")
        words = [w for w in words if w]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            found.setdefault(f" {' '.join(words[i : i + window])} ", set()).add(item_id)
    return {key: sorted(ids - {None}) for key, ids in found.items()}


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching word ranges joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def find_windows(text: str, automaton: ahocorasick.Automaton | None) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, merged ranges of words inside benchmark windows, and the items they come from."""
    # One character per byte; the words are those between single spaces.
    words = text.encode().translate(_NORMAL).split()
    if automaton is None or not words:
        return len(words), [], set()
    joined = f" {b' '.join(words).decode('latin-1')} "
    hits, items = [], set()
    for end, (size, ids) in automaton.iter(joined):
        hits.append((end, size))
        items.update(ids)
    if not hits:
        return len(words), [], items
    spaces = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 32)
    last = np.searchsorted(spaces, [end for end, _ in hits])
    return len(words), merged([(int(e) - size, int(e)) for e, (_, size) in zip(last, hits, strict=True)]), items


def places(text: str, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Character offsets in the original text of ranges of words."""
    data = text.encode()
    raw = np.frombuffer(data, np.uint8)
    inside = np.frombuffer(data.translate(_NORMAL), np.uint8) != 32
    begins = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    ends = np.flatnonzero(inside & ~np.concatenate((inside[1:], [False]))) + 1
    chars = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    return [{"start": int(chars[begins[a]]), "end": int(chars[ends[b - 1]])} for a, b in ranges]


_built: dict[str, ahocorasick.Automaton | None] = {}


def _automaton(key: str, windows: dict[str, list[str]]) -> ahocorasick.Automaton | None:
    """The automaton over ``windows``, built once in each worker process."""
    if key not in _built:
        _built.clear()
        made = ahocorasick.Automaton()
        for text, ids in windows.items():
            made.add_word(text, (text.count(" ") - 1, ids))
        if windows:
            made.make_automaton()
        _built[key] = made if windows else None
    return _built[key]


def _scan(windows: dict[str, list[str]]):
    """Arrow function: what one automaton finds in (row, text), joined with what earlier ones found."""
    key = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(key, windows)
        for batch in batches:
            before = batch.column("found") if "found" in batch.schema.names else None
            found = []
            for i, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                n_words, ranges, items = find_windows(text, automaton)
                if before is not None:
                    old = before[i].as_py()
                    ranges = merged([*ranges, *((r["start"], r["end"]) for r in old["words"])])
                    items.update(old["items"])
                words = [{"start": a, "end": b} for a, b in ranges]
                found.append((n_words, words, places(text, ranges) if ranges else [], sorted(items)))
            columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate(FOUND.types)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), pa.StructArray.from_arrays(columns, fields=list(FOUND))],
                names=["row", "text", "found"],
            )

    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str], window: int = WINDOW) -> DataFrame:
    """Places of ``docs`` that repeat a benchmark window.

    ``docs`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``.
    Returns one row per input row: ``row``, a struct of the columns ``keep``,
    and ``found``, a struct of ``n_words``, ``words`` (ranges of words inside
    windows, from 0), ``places`` (the same in characters of the original text)
    and ``items`` (sorted ids of benchmark items).  Null texts have no words.
    A window of an item without an id is found but adds no id.
    """
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text is not null")
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // AUTOMATON_CHARS))
    rows = docs.select(F.struct(*keep).alias("row"), "text")
    schema = T.StructType([*rows.schema.fields, T.StructField("found", FOUND_SCHEMA)])
    for i in range(blocks):
        items = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()
        rows = rows.mapInArrow(_scan(item_windows(items, window)), schema)
        if i < blocks - 1:
            rows = stored(rows, "benchmark-places")
    return rows.select("row", "found")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark window, with the columns they came with."""
    return find_contamination(docs, benchmark, docs.columns).filter(F.size("found.words") == 0).select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in windows of ``benchmark``, and the items concerned."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"), ["doc_id"])
    n_hit = F.aggregate("found.words", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return found.select(
        "row.doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.col("found.places").alias("places"),
    )
