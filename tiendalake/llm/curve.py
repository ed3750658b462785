"""Packing similar documents next to each other along a space-filling curve.

The tokens of a document, hashed into a vector, are projected onto a few
random directions; every coordinate is spread evenly over a grid, and the
cell's place on a Hilbert curve is the document's key.  Documents are sorted by
that key, so neighbours share words, and a range of the curve is cut into
training sequences from end to end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import saved_table
from .texts import joined, mixed, slices
from .tokens import encode_column, encoder

DIMENSIONS = 4
BITS = 15
AXES = [f"_axis{i}" for i in range(DIMENSIONS)]


def directions(ids: np.ndarray) -> np.ndarray:
    """The random direction of each token id, a row of values from -1 to 1 per dimension."""
    seeds = ids.astype(np.uint64) + np.uint64(1)
    hashes = [mixed(seeds * np.uint64(0x9E3779B97F4A7C15 + 2 * d)) for d in range(DIMENSIONS)]
    return np.stack([h.view(np.int64) / 2.0**63 for h in hashes])


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of grid cells, given as one row per dimension.

    From the coarsest bit on, each half-space flips or swaps the axes below it
    so that the curve leaves it where the next one begins; the bits that are
    left, read across the axes in Gray code, count the cells passed.
    """
    axes = cells.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for d in range(len(axes)):
            upper = (axes[d] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axes[d]) & low)
            axes[0] ^= np.where(upper, low, swap)
            axes[d] ^= swap
    for d in range(1, len(axes)):
        axes[d] ^= axes[d - 1]
    flips = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= flips
    keys = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> bit & 1)
    return keys


def token_vectors(docs: DataFrame, tokenizer: str, end_id: int, kind: str, id_column: str, text_column: str) -> DataFrame:
    """``(id, ids, axes)``: each document's token ids as integers of ``kind``,
    ``end_id`` last, and the projection of its hashed token vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = directions(np.arange(1 << 16))
        for batch in slices(batches, text_column):
            ids, at = encode_column(batch.column(1), tokenizer, end_id)
            size = np.dtype(kind).itemsize
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [
                None, pa.py_buffer(np.ascontiguousarray(at * size)), pa.py_buffer(ids.astype(kind).tobytes())])
            axes = [np.add.reduceat(axis[ids & 0xFFFF], at[:-1]) / np.diff(at) for axis in known]
            yield pa.RecordBatch.from_arrays([batch.column(0), data.cast(pa.binary()), *map(pa.array, axes)], ["id", "ids", *AXES])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        run, f"id {id_type}, ids binary, " + ", ".join(f"{a} double" for a in AXES))


def curve_key(vectors: DataFrame) -> Column:
    """Each document's place on the curve.  Quantiles over all documents
    spread every axis evenly over the grid."""
    steps = [i / 64 for i in range(65)]
    found = vectors.agg(*[F.percentile_approx(a, steps) for a in AXES]).first()

    @F.pandas_udf("bigint")
    def key(*axes: pd.Series) -> pd.Series:
        cells = [np.interp(a, q, steps) * ((1 << BITS) - 1) for a, q in zip(axes, found, strict=True)]
        return pd.Series(hilbert_keys(np.stack(cells).astype(np.int64)))

    return key(*AXES) if found[0] else F.lit(0).cast("bigint")


class Line:
    """Parts of documents laid end to end: ``table`` has a row for each, ``ids`` all their tokens."""

    def __init__(self, table: pa.Table, ids: np.ndarray):
        self.table, self.ids = table, ids

    def cut(self, bounds: np.ndarray, first_sequence: int, keep_ids: bool) -> pa.RecordBatch:
        """The pieces between ``bounds``, the places where sequences begin and, last, end."""
        begin, start, length = self._places()
        edges = np.union1d(begin[begin < bounds[-1]], bounds)
        low, size = edges[:-1], np.diff(edges)
        part = np.searchsorted(begin, low, side="right") - 1
        sequence = np.searchsorted(bounds, low, side="right") - 1
        raw = memoryview(self.ids.astype("<u4").tobytes())
        crc = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(low.tolist(), size.tolist(), strict=True)]
        rows = self.table.take(pa.array(part)).combine_chunks()
        out = {"id": rows["id"], "start": start[part] + low - begin[part], "length": size, "ids_crc32": np.array(crc, np.int64),
               "doc_tokens": rows["doc_tokens"], "sequence_id": first_sequence + sequence, "offset": low - bounds[sequence]}
        if keep_ids:
            out["ids"] = pa.ListArray.from_arrays(edges.astype(np.int32), pa.array(self.ids[: edges[-1]].astype(np.int32)))
        return pa.table(out).combine_chunks().to_batches()[0]

    def after(self, bound: int) -> Line:
        """What lies behind ``bound``."""
        begin, start, length = self._places()
        part = int(np.searchsorted(begin + length, bound, side="right"))
        gone = np.maximum(bound - begin[part:], 0)
        rest = self.table.slice(part).select(["id", "doc_tokens"])
        rest = rest.append_column("start", pa.array(start[part:] + gone)).append_column("length", pa.array(length[part:] - gone))
        return Line(rest, self.ids[bound:])

    def _places(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        length = self.table["length"].to_numpy()
        return np.cumsum(length) - length, self.table["start"].to_numpy(), length


def powers_of_two(n: int) -> np.ndarray:
    """The bounds of parts that sum to n, each a power of two, the largest first."""
    return np.cumsum([0, *[1 << b for b in reversed(range(n.bit_length())) if n >> b & 1]])


def packed_along_curve(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, keep_ids: bool = False,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where every token of every document goes in sequences of ``capacity``.

    Similar documents lie next to each other, in one sequence or in
    neighbouring ones; a document is cut where a sequence ends.  Each task
    packs its range of the curve as one line of tokens, and what is left at the
    range's end goes into sequences whose lengths are powers of two, so no
    sequence needs padding.

    Returns for every piece the document's id, ``start`` (its tokens before
    the piece), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    integers), ``doc_tokens`` (with ``end_id``, which follows each document's
    ids), ``sequence_id``, ``offset`` and, with ``keep_ids``, the ``ids``.
    NULL and empty texts are one token long; rows with a NULL id or repeated
    rows are packed like any other; an empty table gives no rows.
    """
    small = max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16
    kind = "<u2" if small else "<u4"
    vectors = saved_table(token_vectors(docs, tokenizer, end_id, kind, id_column, text_column), "token-vectors")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, rest = TaskContext.get().partitionId() << 40, None
        for batch in batches:
            if not batch.num_rows:
                continue
            data, at = joined(batch.column(1))
            length = np.diff(at) // np.dtype(kind).itemsize
            table = pa.table({"id": batch.column(0), "doc_tokens": length, "start": np.zeros(len(length), np.int64), "length": length})
            ids = np.frombuffer(data.tobytes(), kind)
            line = Line(table, ids) if rest is None else Line(pa.concat_tables([rest.table.select(table.column_names), table]),
                                                              np.concatenate([rest.ids, ids]))
            full = len(line.ids) // capacity
            if full:
                yield line.cut(np.arange(full + 1) * capacity, sequence, keep_ids)
            sequence, rest = sequence + full, line.after(full * capacity)
        if rest is not None and len(rest.ids):
            yield rest.cut(powers_of_two(len(rest.ids)), sequence, keep_ids)

    # The row number parts equal documents, which share a place on the curve.
    place = ["_place", "_row"]
    ordered = vectors.select("id", "ids", curve_key(vectors).alias("_place"), F.monotonically_increasing_id().alias("_row"))
    lines = ordered.repartitionByRange(*place).sortWithinPartitions(*place).select("id", "ids")
    id_type = docs.schema[id_column].dataType.simpleString()
    pieces = lines.mapInArrow(run, f"id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                                   "sequence_id bigint, offset bigint" + ", ids array<int>" * keep_ids)
    return saved_table(pieces, "curve-sequences").withColumnRenamed("id", id_column)
