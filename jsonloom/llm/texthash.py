"""Hashes of any span of a text, for whole Arrow batches at once.

A prefix polynomial hash modulo 2**64 answers "what is the hash of bytes
``start`` to ``stop``" with two look-ups, so n-grams, words, shingles and
suffixes of millions of bytes are hashed without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def symbol_values(data: np.ndarray) -> np.ndarray:
    """64-bit values to hash: of bytes, or of the numbers that stand for whole words."""
    return BYTE_VALUES[data] if data.dtype == np.uint8 else mix(data.astype(np.uint64) + np.uint64(1))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    if len(_powers[0]) < n:
        for i, b in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES + 1), b, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


class SpanHash:
    """Hashes of spans of one byte buffer (or of any array of 64-bit values)."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.power, self.inverse = powers(n + 1)
        self.prefix = np.zeros(n + 1, np.uint64)
        np.cumsum(values * self.power[:n], out=self.prefix[1:])

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.prefix[stop] - self.prefix[start]) * self.inverse[start])

    def grams(self, n: int) -> np.ndarray:
        """Hash of the ``n`` values that start at each position."""
        count = len(self.prefix) - n
        if count <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.prefix[n:] - self.prefix[:count]) * self.inverse[:count])


def slices(batches: Iterable[pa.RecordBatch], column: str,
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``size`` bytes in each slice.

    A single longer text is never cut; it makes a slice of its own.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in one buffer, and the offsets between them. Nulls count as empty."""
    whole = pa.array(column.to_pylist(), pa.large_binary()) if len(column) < 4 and column.offset else column
    whole = pc.fill_null(whole.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(whole.buffers()[1], np.int64)[whole.offset:whole.offset + len(whole) + 1]
    if not len(whole) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(whole) + 1, np.int64)
    data = np.frombuffer(whole.buffers()[2], np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def lowered(data: np.ndarray) -> np.ndarray:
    """``A`` to ``Z`` in lower case; every other byte as it is."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and stop of each word of the texts in a joined buffer, and each text's first word.

    Words are parted by the space and the bytes 9 to 13, and by the ends of texts.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    stops = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, stops, np.searchsorted(starts, offsets)
