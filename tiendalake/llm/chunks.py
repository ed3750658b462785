"""A corpus in chunks of a few megabytes, and questions from chunks to the whole corpus.

Some facts about a text depend on all others: how often a word occurs, whether
a passage occurs elsewhere.  A chunk asks for such facts by the hashes it
holds, each once and in order.  Hashes belong to buckets, equal ranges of the
hash space; a bucket sees what all chunks ask and answers in the same order,
so answers need no keys.  Neither side ever holds more than its share.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import saved_table
from .texts import packed, slices, unpacked

CHUNK_BYTES = 8 << 20


def _as_bytes(batch: pa.RecordBatch) -> bytes:
    out = io.BytesIO()
    codec = pa.Codec("zstd", compression_level=3)
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression=codec)) as writer:
        writer.write_batch(batch)
    return out.getvalue()


def chunked(rows: DataFrame, text_column: str) -> DataFrame:
    """``(chunk, rows)``: the rows in groups of a few megabytes of text, each
    group compressed into one value, saved in the shared work folder."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column, CHUNK_BYTES):
            yield pa.RecordBatch.from_pydict({"chunk": [uuid.uuid4().hex], "rows": [_as_bytes(batch)]})

    return saved_table(rows.mapInArrow(run, "chunk string, rows binary"), "chunks")


def opened(rows: bytes) -> pa.RecordBatch:
    """The rows of one chunk."""
    return pa.ipc.open_stream(rows).read_next_batch()


def each_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.column(0)[i].as_py(), opened(batch.column(1)[i].as_py())


def bucket_bounds(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's keys begin among ascending keys (one entry more than buckets)."""
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]]).astype(np.int64)


QUESTIONS = "chunk string, bucket int, keys binary, counts binary"


def questions(chunk: str, keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A chunk's ascending keys and its own counts of them, a row for each bucket."""
    at = bucket_bounds(keys, buckets)
    full = [b for b in range(buckets) if at[b] < at[b + 1]]
    return pa.RecordBatch.from_arrays([
        pa.array([chunk] * len(full), pa.string()), pa.array(full, pa.int32()),
        pa.array([packed(np.diff(keys[at[b] : at[b + 1]], prepend=np.uint64(0)).astype("<u8")) for b in full], pa.binary()),
        pa.array([packed(counts[at[b] : at[b + 1]].astype("<u4")) for b in full], pa.binary()),
    ], ["chunk", "bucket", "keys", "counts"])


def asked(table: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The keys and counts of each question."""
    keys = [np.cumsum(unpacked(k, "<u8"), dtype=np.uint64) for k in table.column("keys").to_pylist()]
    return keys, [unpacked(c, "<u4") for c in table.column("counts").to_pylist()]


def answers_in_order(table: pa.Table, column: str, kind: str) -> np.ndarray:
    """A chunk's answers in the order of its keys."""
    parts = table.sort_by("bucket").column(column).to_pylist()
    return np.concatenate([unpacked(p, kind) for p in parts]) if parts else np.zeros(0, kind)
