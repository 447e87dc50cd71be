"""Word hashes of whole text columns, computed on the column's bytes.

A word is a run of bytes outside a set of ASCII delimiters, so UTF-8 texts
can be cut without decoding them.  A-Z count as a-z unless asked otherwise.  Each word becomes a
64-bit hash; equal words have equal hashes everywhere, and two different
words share one with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at a time; a longer word is still taken whole.
SEGMENT = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_EXACT_VALUES = np.random.default_rng(20250101).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES = _EXACT_VALUES.copy()
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]


def byte_classes(*ranges: tuple[int, int, int]) -> np.ndarray:
    """Class of each byte: 1, or what the inclusive (first, last, class) ranges say.
    Class 0 is what separates words."""
    classes = np.ones(256, dtype=np.uint8)
    for first, last, kind in ranges:
        classes[first:last + 1] = kind
    return classes


#: Words as runs of anything but white space.
SPACED = byte_classes((0x20, 0x20, 0), (0x09, 0x0D, 0))
#: Words as runs of ASCII letters, digits and anything beyond ASCII.
ALPHANUMERIC = byte_classes((0x00, 0x2F, 0), (0x3A, 0x60, 0), (0x7B, 0x7F, 0), (0x41, 0x5A, 1))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a fixed bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash factor and of its inverse, made once per process."""

    up = down = np.zeros(0, dtype=np.uint64)

    @classmethod
    def upto(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < count:
            cls.up, cls.down = _powers(_FACTOR, count), _powers(_INVERSE, count)
        return cls.up, cls.down


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and where each row starts (one more entry than
    rows); a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[starts[0]:starts[-1]]
    return data, starts - starts[0]


def _segments(inside: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut points that never fall inside a word."""
    start, size = 0, len(inside)
    while start < size:
        stop = min(start + SEGMENT, size)
        while stop < size and inside[stop - 1]:
            gap = np.flatnonzero(~inside[stop:stop + SEGMENT])
            stop = stop + int(gap[0]) + 1 if len(gap) else min(stop + SEGMENT, size)
        yield start, stop
        start = stop


class Words:
    """All words of a text column: `hashes`, `first` and `last` byte in `data`,
    `rows`, where each row's words start, and `bounds`, where its bytes do (one
    more entry each than rows)."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, classes: np.ndarray, cuts: np.ndarray | None = None,
                 exact: bool = False):
        """`cuts[a, b]` True also ends a word between bytes of classes a and b.
        `exact` tells A-Z from a-z."""
        values = _EXACT_VALUES if exact else _BYTE_VALUES
        self.data, rows = text_bytes(column)
        self.bounds = rows
        kinds = classes[self.data]
        inside = kinds > 0
        apart = ~inside[:-1] | ~inside[1:]
        if cuts is not None:
            apart |= cuts.ravel()[kinds[:-1] * np.uint8(cuts.shape[1]) + kinds[1:]]
        apart[rows[(rows > 0) & (rows < len(inside))] - 1] = True
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= apart
        closes[:-1] &= apart
        self.first, self.last = np.flatnonzero(opens), np.flatnonzero(closes)
        self.rows = np.searchsorted(self.first, rows)
        self.hashes = np.empty(len(self.first), dtype=np.uint64)
        for start, stop in _segments(inside):
            i, j = np.searchsorted(self.first, [start, stop])
            up, down = _Powers.upto(stop - start)
            sums = np.zeros(stop - start + 1, dtype=np.uint64)
            np.cumsum(values[self.data[start:stop]] * up[:stop - start], out=sums[1:])
            first = self.first[i:j] - start
            self.hashes[i:j] = mix((sums[self.last[i:j] + 1 - start] - sums[first]) * down[first])


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` words, by the run's first word."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        total = total * np.uint64(_FACTOR) + hashes[i:i + count]
    return mix(total)


def small_batches(batches: Iterator[pa.RecordBatch], text: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about `size` bytes of text, one row at least,
    so that arrays over a slice's bytes stay small."""
    for batch in batches:
        column = batch.column(text)
        ends = text_bytes(column)[1][1:]
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
