"""Words of whole texts as arrays of 64-bit hashes.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``. Texts are
read straight from Arrow's buffers and handled in slices of a quarter megabyte,
so memory depends on the longest single text, not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.staging import in_small_batches

SLICE_BYTES = 1 << 18
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD_BASE, _CHECK_BASE = 0xD6E8FEB86659FD93, 0xA0761D6478BD642F
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i from 0 to n - 1 at least."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 12), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int = _WORD_BASE) -> np.ndarray:
    """One hash for each range ``values[start:end]``; equal sequences give equal hashes."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(base, n)[:n], out=sums[1:])
    back = powers(pow(base, -1, 1 << 64), n + 1)
    return mix((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


#: A random number for each byte at each of the first places of a word.
_PLACES = mix(np.arange(1, (1 << 14) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).reshape(64, 256)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each word: the sum of random numbers that stand for its bytes and their places."""
    sizes = ends - starts
    before = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(before, sizes)
    values = _PLACES[place & 63, data[place + np.repeat(starts, sizes)]]
    if len(far := np.flatnonzero(place >= 64)):
        values[far] = mix(values[far] + (place[far] >> 6).astype(np.uint64))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return mix(sums[before + sizes] - sums[before] + sizes.astype(np.uint64))


@dataclass
class Words:
    """The words of some consecutive texts, in order."""

    first: int            # index of the first text in the batch
    bounds: np.ndarray    # texts + 1: where each text's words begin
    hashes: np.ndarray    # one 64-bit hash per word
    starts: np.ndarray    # byte positions in data
    ends: np.ndarray
    data: np.ndarray      # the bytes of these texts
    offsets: np.ndarray   # texts + 1: where each text begins in data

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owner(self) -> np.ndarray:
        """For each word the number of its text among these texts."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every run of ``size`` words inside one text."""
        at = np.arange(max(0, len(self.hashes) - size + 1))
        owner = self.owner
        at = at[owner[at] == owner[at + size - 1]] if len(at) else at
        return at, range_hashes(self.hashes, at, at + size)


def texts(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its values (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def read_words(column: pa.Array | pa.ChunkedArray, lower: bool = False, space: np.ndarray = _SPACE) -> Iterator[Words]:
    """The words of every text of a column; ``lower`` folds A-Z first.

    ``space`` marks the byte values that stand between words.
    """
    data, offsets = texts(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        part, at = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        inside = ~space[part]
        begins, finishes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        finishes[:-1] &= ~inside[1:]
        edges = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(part))]
        begins[edges] = inside[edges]
        finishes[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        hashes = word_hashes(_LOWER[part] if lower else part, starts, ends)
        yield Words(first, np.searchsorted(starts, at), hashes, starts, ends, part, at)
        first = last


def with_word_count(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the number of words of each whole text (null: 0) as ``name``."""

    @F.pandas_udf("long")
    def count(values: pd.Series) -> pd.Series:
        parts = [part.counts for part in read_words(pa.array(values, pa.string(), from_pandas=True))]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0, np.int64))

    return in_small_batches(rows).withColumn(name, count(F.col(text).cast("string")))
