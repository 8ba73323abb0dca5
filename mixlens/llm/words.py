"""Vectorised word splitting and hashing of Arrow text columns.

Words are maximal runs of bytes that a lookup table marks as word bytes.  Both
tables treat every byte above 0x7F as part of a word, so a UTF-8 character is
never cut.  Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at a time; longer texts are handled alone.
SLICE_BYTES = 1 << 20
MAX_ROWS = 1 << 14


def _table(separators: bytes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


# Everything but space, tab and the line breaks 0x0A to 0x0D.
NON_SPACE = _table(b" \t\n\x0b\x0c\r")
# Letters, digits and everything outside ASCII.
ALPHANUMERIC = _table(bytes(b for b in range(128) if not chr(b).isalnum()))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(0, 2**64, size=256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES[LOWER]
_BASE = 0x9E3779B97F4A7C17
_INVERSE = pow(_BASE, -1, 2**64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """Words of consecutive texts: byte ranges, owning row, and words per row."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    counts: np.ndarray

    def first(self) -> np.ndarray:
        """Index of each row's first word."""
        return np.concatenate(([0], np.cumsum(self.counts)[:-1])) if len(self.counts) else self.counts

    def hashes(self, lower: bool = True) -> np.ndarray:
        """A 64-bit hash per word, over its bytes with A-Z lower-cased if asked."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        powers, inverses = _power_tables(len(self.data))
        terms = (_LOWER_CODES if lower else _BYTE_CODES)[self.data]
        terms *= powers[: len(terms)]
        np.cumsum(terms, out=terms)
        total = terms[self.end - 1]
        begun = self.start > 0
        total[begun] -= terms[self.start[begun] - 1]
        return mix(total * inverses[self.start] + (self.end - self.start).astype(np.uint64))


def split_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``; ``offsets[0]`` must be 0."""
    inside = table[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = inside[edges]
    edges = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[edges] = inside[edges]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    counts = np.diff(np.searchsorted(start, offsets))
    return Words(data, start, end, np.repeat(np.arange(len(counts)), counts), counts)


def text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, last row, bytes, offsets) for runs of rows of bounded size; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
        to = min(max(to, at + 1), at + MAX_ROWS, len(texts))
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to
