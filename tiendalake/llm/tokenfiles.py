"""A compact file format for token ids, written and read in parallel.

A file starts with a magic word and the frequencies of its ids, which all its
blocks share.  Each block holds whole documents: their ids, lengths and tokens,
the tokens coded with asymmetric numeral systems, and a checksum.  The list of
blocks that a write returns says where each begins, so any block can be
decoded alone.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_work_dir, saved_table
from . import rans
from .files import read_range, write_new
from .texts import schema_of, slices
from .tokens import encode_column

MAGIC = b"TOKRANS1"
BLOCK_TOKENS, FILE_TOKENS = 1 << 21, 1 << 22
BLOCKS = ("folder string, file string, first_id bigint, block int, table_size int, at bigint, size int, "
          "documents bigint, tokens bigint")
DOCUMENTS = "id bigint, start bigint, tokens array<int>"
DIGESTS = "id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def _packed(values: np.ndarray) -> bytes:
    raw = zlib.compress(np.diff(values, prepend=0).astype("<i8").tobytes(), 1)
    return struct.pack("<I", len(raw)) + raw


def _unpacked(data: bytes, at: int) -> tuple[np.ndarray, int]:
    size = struct.unpack_from("<I", data, at)[0]
    return np.cumsum(np.frombuffer(zlib.decompress(data[at + 4 : at + 4 + size]), "<i8")), at + 4 + size


def file_bytes(ids: np.ndarray, lengths: np.ndarray, tokens: np.ndarray) -> tuple[bytes, list[dict]]:
    """One file of whole documents, and the place of each of its blocks."""
    counts = np.bincount(tokens, minlength=1)
    bits = rans.table_bits(len(counts))
    freq = rans.scaled(counts, bits)
    head = MAGIC + struct.pack("<I", bits) + _packed(np.cumsum(freq))
    parts, blocks, at = [head], [], len(head)
    ends = np.cumsum(lengths)
    low = 0
    while low < len(ids):
        base = int(ends[low - 1]) if low else 0
        high = max(low + 1, int(np.searchsorted(ends, base + BLOCK_TOKENS, side="right")))
        own = tokens[base : int(ends[high - 1])]
        body = _packed(ids[low:high]) + _packed(np.cumsum(lengths[low:high])) + rans.encode(own, freq, bits)
        body += struct.pack("<I", zlib.crc32(own.astype("<u4")))
        blocks.append({"block": len(blocks), "at": at, "size": len(body), "documents": high - low, "tokens": len(own)})
        parts.append(body)
        at += len(body)
        low = high
    return b"".join(parts), [b | {"table_size": len(head)} for b in blocks]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Encodes every whole text and writes the ids in ascending order of the
    documents' integer ids; returns the list of blocks.

    ``end_id`` follows each document's ids, so NULL and empty texts hold just
    that.  Rows without an id are left out, since no reader could name them;
    repeated rows are written as often as they come.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def written() -> pa.RecordBatch:
            ids, lengths, tokens = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            content, blocks = file_bytes(ids, lengths, tokens)
            name = write_new(folder, ".tok", content)
            rows = [b | {"folder": folder, "file": name, "first_id": int(ids[0])} for b in blocks]
            return pa.RecordBatch.from_pylist(rows, schema)

        for batch in slices(batches, text_column):
            tokens, at = encode_column(batch.column(1), tokenizer, end_id)
            held.append((batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64), np.diff(at), tokens))
            if sum(len(x[2]) for x in held) >= FILE_TOKENS:
                yield written()
        if held:
            yield written()

    schema = schema_of(BLOCKS)
    ordered = docs.where(F.col(id_column).isNotNull()).select(id_column, text_column)
    ordered = ordered.repartitionByRange(id_column).sortWithinPartitions(id_column)
    return saved_table(ordered.mapInArrow(run, BLOCKS), "token-blocks")


# Blocks that one task reads where there are many more than tasks.
BLOCKS_PER_TASK = 64


def token_digests(batch: pa.RecordBatch) -> pa.RecordBatch:
    """``(id, start, n_tokens, ids_crc32)`` of documents ``(id, start, tokens)``."""
    lists = batch.column(2)
    at = lists.offsets.to_numpy().astype(np.int64)
    raw, at = memoryview(lists.flatten().to_numpy().astype("<u4", copy=False)).cast("B"), 4 * (at - at[0])
    crc = [zlib.crc32(raw[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
    return pa.RecordBatch.from_arrays(
        [batch.column(0), batch.column(1), pa.array(np.diff(at) // 4), pa.array(crc, pa.int64())],
        ["id", "start", "n_tokens", "ids_crc32"])


def read_token_files(blocks: DataFrame, digests: bool = False) -> DataFrame:
    """``(id, start, tokens)`` of every document in the listed blocks, or with
    ``digests`` what :func:`token_digests` says of them: the tokens themselves
    then never leave the worker that reads them.

    ``start`` counts the tokens of all documents before it.  Each block is
    read, decoded and checked by itself; a damaged one raises an error.
    """
    files = blocks.groupBy("file").agg(F.min("first_id").alias("first_id"), F.sum("tokens").alias("file_tokens"))
    ahead = F.sum("file_tokens").over(Window.orderBy("first_id", "file")) - F.col("file_tokens")
    within = F.sum("tokens").over(Window.partitionBy("file").orderBy("block")) - F.col("tokens")
    placed = blocks.withColumn("within", within).join(
        files.select("file", ahead.alias("ahead")), "file").withColumn("first", F.col("ahead") + F.col("within"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, decoder = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["file"] != last:
                    head = read_range(row["folder"], row["file"], 0, row["table_size"])
                    if head[: len(MAGIC)] != MAGIC:
                        raise ValueError(f"{row['file']} is not a token file")
                    sums, _ = _unpacked(head, len(MAGIC) + 4)
                    bits = struct.unpack_from("<I", head, len(MAGIC))[0]
                    decoder, last = rans.Decoder(np.diff(sums, prepend=0), bits), row["file"]
                body = read_range(row["folder"], row["file"], row["at"], row["size"])
                ids, at = _unpacked(body, 0)
                ends, at = _unpacked(body, at)
                tokens = decoder.decode(body[at:-4], row["tokens"])
                if zlib.crc32(tokens.astype("<u4")) != struct.unpack("<I", body[-4:])[0]:
                    raise ValueError(f"block {row['block']} of {row['file']} is damaged")
                bounds = np.append(0, ends)
                documents = pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(bounds[:-1] + row["first"]),
                     pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(tokens.astype(np.int32)))],
                    ["id", "start", "tokens"])
                yield token_digests(documents) if digests else documents

    # Blocks are short rows that stand for megabytes: a number given outright
    # keeps Spark from merging them into one task.
    n, least = blocks.count(), int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = placed.repartition(max(1, min(n, max(least, n // BLOCKS_PER_TASK))), "file", "block")
    return dealt.sortWithinPartitions("file", "block").mapInArrow(run, DIGESTS if digests else DOCUMENTS)


def round_trip(docs: DataFrame, tokenizer: str, end_id: int, digests: bool = False) -> DataFrame:
    """Writes all documents to new files in the shared work folder and reads
    them back, as tokens or as digests."""
    folder = fresh_work_dir(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, tokenizer, end_id, folder), digests)
