"""Byte-level BPE encoding and decoding with a public rank file.

A long text is cut into overlapping chunks.  Each chunk is split into
pre-tokens on its own, and neighbours are stitched at the first place behind
the seam where both begin a pre-token: from there on they agree.  The pieces
between such places are encoded separately, in parallel if asked, and give the
same ids as the whole text.  Decoding joins the raw bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixlens.sources.crm import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# The pattern that splits text into pre-tokens for these rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 12
OVERLAP = 1 << 8
# Characters that a pre-token's start may depend on behind it.
LOOK_AHEAD = 4
# Text characters or ids in one returned Arrow batch.
BATCH = 1 << 22

_pre_tokens = regex.compile(PATTERN)
_word_end = regex.compile(r"(?<=[\p{L}\p{N}])[ \n]")


@cache
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's content, built once in each worker process."""
    found = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=found, special_tokens={})


def _starts(text: str, begin: int, end: int) -> np.ndarray:
    """Where pre-tokens begin when reading starts at ``begin`` and sees the text up to ``end``."""
    found = np.fromiter((m.start() for m in _pre_tokens.finditer(text, begin, end)), np.int64)
    return found if end == len(text) else found[found < end - LOOK_AHEAD]


def pieces(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[str]:
    """``text`` cut where pre-tokens begin, into pieces of about ``chunk`` characters."""
    cuts, seam = [0], chunk
    while seam < len(text):
        # Chunks agree at once where a word ends at white space, as no pre-token goes on there.
        if sure := _word_end.search(text, seam, seam + overlap):
            cuts.append(sure.start())
            seam = cuts[-1] + chunk
            continue
        reach, common = overlap, np.zeros(0, np.int64)
        while not len(common):
            end = min(seam + reach, len(text))
            common = np.intersect1d(_starts(text, cuts[-1], end), _starts(text, seam, end), assume_unique=True)
            # White space at the end of a piece would be split in another way.
            common = common[[not text[i - 1].isspace() for i in common]] if len(common) else common
            if end == len(text):
                break
            reach *= 4
        if not len(common):
            break
        cuts.append(int(common[0]))
        seam = cuts[-1] + chunk
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


def encode(text: str, ranks: bytes, chunk: int = CHUNK, threads: int = 1) -> np.ndarray:
    """Token ids of one text."""
    encoding = _encoding(ranks)
    if len(text) <= chunk:
        return encoding.encode_to_numpy(text, disallowed_special=())
    found = encoding.encode_ordinary_batch(pieces(text, chunk), num_threads=threads)
    return np.concatenate([np.array(ids, np.uint32) for ids in found])


def _encoder(ranks: bytes, chunk: int):
    """Arrow function: (row, text) to (row, ids), ids as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size, at = [], 0, 0
            for i, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                found.append(encode(text, ranks, chunk).astype("<u4").tobytes())
                size += len(text)
                if size >= BATCH or i == len(batch) - 1:
                    rows = batch.column("row").slice(at, len(found))
                    yield pa.RecordBatch.from_arrays([rows, pa.array(found, pa.binary())], names=["row", "ids"])
                    found, size, at = [], 0, i + 1

    return run


def _decoder(ranks: bytes):
    """Arrow function: add the bytes that the ids stand for to (row, ids)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        tokens = [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
        for batch in batches:
            found, size, at = [], 0, 0
            for i, ids in enumerate(batch.column("ids")):
                ids = np.frombuffer(ids.as_py() or b"", "<u4")
                found.append(b"".join(map(tokens.__getitem__, ids.tolist())))
                size += len(ids)
                if size >= BATCH or i == len(batch) - 1:
                    part = batch.slice(at, len(found))
                    columns = [part.column("row"), part.column("ids"), pa.array(found, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=["row", "ids", "decoded"])
                    found, size, at = [], 0, i + 1

    return run


def read_ranks(path: str) -> bytes:
    """Content of a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, keep: list[str], chunk: int = CHUNK) -> DataFrame:
    """``row`` (a struct of the columns ``keep``) and ``ids`` of every row of ``docs``, which needs ``text``.

    ``ids`` holds little-endian unsigned 32-bit integers.  Null and empty texts
    have no ids; repeated rows are encoded each.
    """
    rows = docs.select(F.struct(*keep).alias("row"), "text")
    schema = T.StructType([rows.schema["row"], T.StructField("ids", T.BinaryType())])
    return rows.mapInArrow(_encoder(ranks, chunk), schema)


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` (``row``, ``ids``) with the ``decoded`` bytes; null ids decode to nothing."""
    schema = T.StructType([*encoded.select("row", "ids").schema.fields, T.StructField("decoded", T.BinaryType())])
    return encoded.select("row", "ids").mapInArrow(_decoder(ranks), schema)


def round_trip(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``doc_id``, ``ids``, their number and digest, and the digest of the decoded bytes for every row of ``docs``."""
    ranks = read_ranks(os.path.join(tokenizer_dir, RANK_FILE))
    rows = docs.select(F.struct("doc_id").alias("row"), "text")
    encoded, decoded = _encoder(ranks, CHUNK), _decoder(ranks)
    schema = T.StructType([rows.schema["row"], *(T.StructField(c, T.BinaryType()) for c in ("ids", "decoded"))])
    # One pass does both, so that a task keeps one tokenizer in memory.
    return rows.mapInArrow(lambda batches: decoded(encoded(batches)), schema).select(
        "row.doc_id",
        "ids",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token digests of every document, by the ranks in the folder that ``TOKENIZER_DIR`` names."""
    return round_trip(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"]).drop("ids")
