"""Words of whole texts as numpy arrays, a bounded slice of an Arrow batch at a time.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Bytes of text that are held as word arrays at once; a longer text makes a slice of its own.
SLICE_BYTES = 2_000_000
#: Rows that Spark hands to a Python worker at once.
BATCH_ROWS = "1000"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def small_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches sent to Python workers, as texts can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``SLICE_BYTES``."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            limit = (ends[start - 1] if start else 0) + SLICE_BYTES
            stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, size: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < size:
        steps = np.full(max(size, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array without nulls, and where each string starts and ends in them."""
    wide = 8 if pa.types.is_large_string(strings.type) else 4
    _, offsets, data = strings.buffers()
    if not len(strings) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    at = np.frombuffer(offsets, f"i{wide}")[strings.offset:strings.offset + len(strings) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[at[0]:at[-1]], at - at[0]


def hashes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each string; equal strings hash alike in every process."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data))[:len(data)], out=sums[1:])
    return mix((sums[at[1:]] - sums[at[:-1]]) * _power(_INVERSE, len(data) + 1)[at[:-1]])


@dataclass
class Words:
    """Words of a slice of texts, in order; row i has the words first[i] to first[i + 1]."""

    first: np.ndarray
    strings: pa.Array
    data: np.ndarray
    at: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return hashes(self.data, self.at)

    def count_bytes(self, flags: np.ndarray) -> np.ndarray:
        """For each word, how many of its bytes are set in ``flags`` (256 booleans)."""
        sums = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(flags[self.data], out=sums[1:])
        return sums[self.at[1:]] - sums[self.at[:-1]]


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Split whole texts into words; null has none. ``lower`` turns A-Z into a-z."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = lists.flatten()
    full = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    seen = np.concatenate(([0], np.cumsum(full)))
    starts = lists.offsets.to_numpy() - lists.offsets[0].as_py() if len(lists) else np.zeros(1, np.int64)
    flat = flat.filter(pa.array(full))
    return Words(seen[starts], flat, *string_bytes(flat))


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for each run of ``size`` values."""
    n = max(0, len(values) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + values[k:k + n]
    return mix(out)


def growing_windows(values: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """``windows(values, size)`` for each size from 1 to ``most``, each made from the one before."""
    raw = np.zeros(len(values), np.uint64)
    for k in range(min(most, len(values))):
        raw = raw[:len(values) - k] * np.uint64(_BASE) + values[k:]
        yield mix(raw)
