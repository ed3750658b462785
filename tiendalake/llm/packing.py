"""Packing documents into as few fixed-length token sequences as possible.

Documents are dealt into groups and each group is packed best fit, longest
first.  A lower bound from dual-feasible functions says how many sequences a
group needs at least.  A group that meets its bound is certified and keeps its
sequences but for the emptiest; the sequences with room left in a group above
its bound are opened again.  The documents so released are exchanged between
groups and packed again, until a single group is left or the rounds are over.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import saved_table
from .texts import slices
from .tokens import encode_column


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_ids: bool = False,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's tokens in pieces of at most ``capacity``.

    ``end_id`` follows each document's own ids, so empty and NULL texts are one
    token long.  Only documents beyond ``capacity`` are cut: all pieces but the
    first are full.  Columns: id, ``piece``, ``start`` (ids before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers)
    and, with ``keep_ids``, the ``ids`` themselves.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            ids, at = encode_column(batch.column(1), tokenizer, end_id)
            total = np.diff(at)
            pieces = -(-total // capacity)
            row = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = total - (pieces - 1) * capacity
            start = np.where(piece == 0, 0, head[row] + (piece - 1) * capacity)
            length = np.where(piece == 0, head[row], capacity)
            raw, low = memoryview(ids.astype("<u4").tobytes()), 4 * (at[row] + start)
            crc = [zlib.crc32(raw[a:b]) for a, b in zip(low.tolist(), (low + 4 * length).tolist(), strict=True)]
            out = [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                   pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            if keep_ids:
                bounds = np.append(0, np.cumsum(length)).astype(np.int32)
                out.append(pa.ListArray.from_arrays(bounds, pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(out, names)

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * keep_ids
    names = [x.split()[0] for x in schema.split(", ")]
    return docs.select(id_column, text_column).mapInArrow(run, schema).withColumnRenamed("id", id_column)


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that ``lengths`` need.

    For every threshold a up to half the capacity, lengths above capacity - a
    count as full, those below a as nothing, the rest as they are: no set of
    lengths that fits one bin sums to more than one bin then.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    many, mass = np.append(0, np.cumsum(count)), np.append(0, np.cumsum(count * np.arange(capacity + 1)))
    a = np.arange(capacity // 2 + 1)
    large = many[-1] - many[capacity - a + 1]
    middle = mass[capacity - a + 1] - mass[a]
    return int((large + -(-middle // capacity)).max())


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of every length, and the room left in each bin: longest
    first, each into the fullest bin that still takes it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms: list[int] = []
    open_ = 0  # bit r is set while some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = open_ >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                open_ ^= 1 << room
        else:
            room, b = capacity, len(rooms)
            rooms.append(capacity)
        bins[i], offsets[i] = b, capacity - room
        rooms[b] = left = room - size
        if left:
            with_room[left].append(b)
            open_ |= 1 << left
    return bins, offsets, np.array(rooms, np.int64)


def pack(pieces: DataFrame, capacity: int, group_rows: int = 5000, rounds: int = 5) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    ``pieces.length`` must lie between 1 and ``capacity``; all other columns
    are carried along.  ``group_rows`` is the number of pieces packed together
    in one task; released pieces are dealt into new groups of that size, so no
    task ever holds more than a few times as many.
    """
    fields = [f for f in pieces.schema.fields if f.name not in ("sequence_id", "offset", "_group", "_open")]
    names = [f.name for f in fields]
    schema = T.StructType([*fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
                           T.StructField("_open", T.BooleanType())])

    def packer(turn: int, last: bool):
        def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            # Arrow keeps large ids exact beside NULL ones.
            rows = rows.select(names).take(pa.array(np.lexsort([rows.column(c).to_numpy() for c in reversed(order)])))
            lengths = rows.column("length").to_numpy().astype(np.int64)
            bins, offsets, rooms = best_fit(lengths, capacity)
            if last:
                again = np.zeros(len(rooms), bool)
            elif len(rooms) > least_bins(lengths, capacity):
                again = rooms > 0
            else:
                again = np.arange(len(rooms)) == rooms.argmax()
            sequence = ((turn << 40 | key[0].as_py()) << 20) + bins
            return rows.append_column("sequence_id", pa.array(sequence)).append_column(
                "offset", pa.array(offsets)).append_column("_open", pa.array(again[bins]))
        return run

    order = [n for n in ("length", "ids_crc32", "start") if n in names]
    todo, done, n = pieces.select(names), [], pieces.count()
    spread = F.xxhash64(*[F.col(x.name) for x in fields if isinstance(x.dataType, (T.IntegralType, T.StringType))])
    for turn in range(rounds):
        groups = max(1, round(n / group_rows))
        last = turn == rounds - 1 or groups == 1
        dealt = todo.withColumn("_group", F.pmod(F.xxhash64(spread, F.lit(turn)), F.lit(groups)))
        placed = saved_table(dealt.groupBy("_group").applyInArrow(packer(turn, last), schema), "packed")
        done.append(placed.where("not _open"))
        todo = placed.where("_open").select(names)
        n = 0 if last else todo.count()
        if not n:
            break
    packed = done[0]
    for more in done[1:]:
        packed = packed.unionByName(more)
    return packed.drop("_open")


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                     keep_ids: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where every piece of every document goes: the columns of
    :func:`token_pieces` with ``sequence_id`` and ``offset``.

    Rows with a NULL id or text are packed like any other; repeated rows each
    take their own place; an empty table gives an empty result.  Sorting the
    rows of a sequence by ``offset`` and joining their ``ids`` gives the
    sequence.
    """
    pieces = token_pieces(docs, tokenizer, capacity, end_id, keep_ids, id_column, text_column)
    return pack(saved_table(pieces, "pieces"), capacity)
