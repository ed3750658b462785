"""Texts of Arrow batches as byte arrays, and hashes of any part of them.

The operators that run in Python tasks work on a few megabytes of text at a
time: the texts of a slice lie end to end in one byte array, and the hash of
any span follows from two prefix sums, so no loop runs over documents, words
or characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

SLICE_BYTES = 1 << 20
U64 = np.uint64
_STEP = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, U64), "down": np.ones(1, U64)}


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes with every input bit spread over the whole word."""
    h = h ^ (h >> U64(31))
    h *= U64(0xBF58476D1CE4E5B9)
    h ^= h >> U64(29)
    h *= U64(0x94D049BB133111EB)
    h ^= h >> U64(32)
    return h


# One odd random number for each byte value.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=U64) * U64(_STEP)) | U64(1)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2^64."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 1 << 64))):
            steps = np.full(n, base, U64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


class SpanHashes:
    """Hashes of spans of a sequence of 64-bit values (by default, bytes)."""

    def __init__(self, values: np.ndarray):
        if values.dtype == np.uint8:
            values = BYTE_VALUES[values]
        up, self.down = powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, U64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal spans have equal hashes, wherever they lie."""
        length = (end - start).astype(U64)
        return mixed((self.sums[end] - self.sums[start]) * self.down[start] + length)

    def rolling(self, length: int) -> np.ndarray:
        """The hash of the span of ``length`` values from every position."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, U64)
        return mixed((self.sums[length:] - self.sums[:n]) * self.down[:n] + U64(length))


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, low = np.cumsum(sizes, dtype=np.int64), 0
        while low < batch.num_rows:
            base = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(low, high - low)
            low = high


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column end to end, and where each begins (one entry more
    than texts).  A NULL text is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    size = int(at[-1] - at[0])
    bytes_ = np.frombuffer(data, np.uint8, size, int(at[0])) if size else np.zeros(0, np.uint8)
    return bytes_, at - at[0]


def whitespace(data: np.ndarray) -> np.ndarray:
    """Where the bytes are a space, tab, line feed or another ASCII white space."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word
    (one entry more than texts).  Words never reach over two texts."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~whitespace(data)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:][inside] = True
    ends[:-1] &= ~inside | begins
    ends[0] = False
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return start, end, np.searchsorted(start, offsets)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every span, one span after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


ARROW_TYPES = {"string": pa.string(), "binary": pa.binary(), "int": pa.int32(), "bigint": pa.int64(),
               "double": pa.float64(), "boolean": pa.bool_()}


def schema_of(columns: str) -> pa.Schema:
    """The Arrow schema of columns given as ``name type, name type``."""
    return pa.schema([(n, ARROW_TYPES[t]) for n, t in (c.split() for c in columns.split(", "))])


def packed(values: np.ndarray) -> bytes:
    """Integers compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(size, -1).T).view(kind).ravel()


def merged_spans(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans that overlap or touch within a row joined into one, ordered by row and start."""
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order], end[order]
    if not len(row):
        return row, start, end
    room = int(end.max()) + 2
    reach = np.maximum.accumulate(end + row * room)
    heads = np.append(True, start[1:] + row[1:] * room > reach[:-1])
    first = np.flatnonzero(heads)
    last = np.append(first[1:], len(row)) - 1
    return row[first], start[first], reach[last] - row[first] * room
