"""Removing text that an earlier document holds too, byte by byte.

The suffixes of all texts are put in order, and for each the nearest ones on
either side that belong to an earlier document are found: no other earlier text
has a longer match with it.  Whether the match reaches the shortest length to
remove is all that matters here, so suffixes are compared up to that length.

The order is built in pieces.  The smallest hash of the short grams in a
string says which piece it belongs to, so equal strings meet,
while the strings around one place mostly go together and share their bytes.
Only strings whose smallest hash another document has too are sent anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .chunks import QUESTIONS, answers_in_order, asked, chunked, each_chunk, opened, questions
from .texts import SLICE_BYTES, SpanHashes, joined, merged_spans, mixed, packed, ragged, schema_of, slices, unpacked

GRAM, SHARES = 16, 256
# Chunks whose text one piece of the order may stand for, however many there are.
CHUNKS_PER_BUCKET = 16
SEGMENTS = ("chunk string, bucket int, text binary, size binary, id binary, row binary, start binary, decided binary, "
            "shares binary")


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes that belong to the same piece: ``(text, start, end,
    hash)``; the run's last suffix begins ``length`` bytes before ``end``."""
    gram = min(GRAM, length)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    low = lowest(SpanHashes(data).rolling(gram), length - gram + 1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(low)]
    whole = np.arange(len(low)) + length <= offsets[row + 1]
    begins = whole.copy()
    begins[1:] &= (low[1:] != low[:-1]) | (row[1:] != row[:-1]) | ~whole[:-1]
    ends = whole.copy()
    ends[:-1] &= begins[1:] | ~whole[1:]
    start = np.flatnonzero(begins)
    # Minima crowd at the low end; hashed again, they spread evenly over the pieces.
    return row[start], start, np.flatnonzero(ends) + length, mixed(low[start])


def suffix_order(data: np.ndarray, places: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """``places`` in the order of the ``depth`` bytes from there on, and their
    ranks in that order; equal bytes have equal ranks.

    Ranks by a few bytes, as many in a row as fit one number, order by more.
    """
    n, width = len(data), min(8, depth)
    padded, key = np.append(data, np.zeros(width, np.uint8)), np.zeros(n, np.uint64)
    for i in range(width):
        key = key << np.uint64(8) | padded[i : i + n]
    bits = n.bit_length()
    while width < depth:
        order = np.argsort(key)
        rank = np.zeros(n, np.uint64)
        rank[order] = ranks(key[order])
        key, reach = rank.copy(), width
        for _ in range(64 // bits - 1):
            if reach < depth:
                step = min(reach, depth - width)
                key <<= np.uint64(bits)
                key[: max(n - step, 0)] |= rank[step:]
                reach = step + width
        width = reach
    key = key[places]
    order = np.argsort(key)
    return places[order], ranks(key[order])


def ranks(ascending: np.ndarray) -> np.ndarray:
    """0 for the first of ascending values and one more at every change."""
    changes = np.zeros(len(ascending), np.int64)
    changes[1:] = ascending[1:] != ascending[:-1]
    return np.cumsum(changes)


def previous_smaller(values: np.ndarray, reach: int) -> np.ndarray:
    """The nearest position before each whose value is smaller, or -1; one more
    than ``reach`` places away, any position at least that far may be given."""
    lows = [values]  # the minimum of 1, 2, 4, ... values from each position on
    while 1 << len(lows) <= min(reach, len(values)):
        half = 1 << len(lows) - 1
        lows.append(np.minimum(lows[-1][:-half], lows[-1][half:]))
    end = np.arange(len(values))
    for k in reversed(range(len(lows))):
        on = np.flatnonzero(end >= 1 << k)
        on = on[lows[k][end[on] - (1 << k)] >= values[on]]
        end[on] -= 1 << k
    return end - 1


def recurring(data: np.ndarray, begin: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(segment, start, end)`` of the stretches made of strings of ``length``
    bytes that occur twice, as told by their hashes.

    A string that is alone in a count by a part of its hash has no equal, so most
    are let go before whole hashes are compared.  The rest go into the order.
    """
    room = np.maximum(np.diff(begin) - length + 1, 0)
    start, segment = ragged(begin[:-1], room), np.repeat(np.arange(len(room)), room)
    hashes = SpanHashes(data).of(start, start + length)
    slot = (hashes >> np.uint64(64 - len(start).bit_length() - 2)).astype(np.int64)
    again = np.flatnonzero(np.bincount(slot, minlength=1)[slot] > 1)
    again = again[pd.Series(hashes[again]).duplicated(keep=False).to_numpy()]
    start, segment = start[again], segment[again]
    heads = np.ones(len(start), bool)
    heads[1:] = (start[1:] > start[:-1] + length) | (segment[1:] != segment[:-1])
    first = np.flatnonzero(heads)
    return segment[first], start[first], start[np.append(first[1:], len(start))[: len(first)] - 1] + length


def repeated(data: np.ndarray, begin: np.ndarray, ids: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(segment, start, end)`` of the bytes that a segment of a smaller id holds too."""
    within, low, high = recurring(data, begin, length)
    if not len(within):
        return within, low, high
    row, start, end = earlier(data[ragged(low, high - low)], np.append(0, np.cumsum(high - low)), ids[within], length)
    shift = low[row] - begin[within[row]]
    return within[row], start + shift, end + shift


def earlier(data: np.ndarray, begin: np.ndarray, ids: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """What :func:`repeated` returns, by the order of all suffixes."""
    sizes = np.diff(begin)
    segment = np.repeat(np.arange(len(sizes)), sizes)
    places = np.flatnonzero(np.arange(len(data)) + length <= begin[segment + 1])
    order, rank = suffix_order(data, places, length)
    owner = np.unique(ids, return_inverse=True)[1][segment[order]]
    last, alike = len(order) - 1, int(np.bincount(rank).max())
    matched = np.zeros(len(order), bool)
    for near in (previous_smaller(owner, alike), last - previous_smaller(owner[::-1], alike)[::-1]):
        there = np.flatnonzero((near >= 0) & (near <= last))
        matched[there] |= rank[near[there]] == rank[there]
    hit = order[matched]
    row, low, high = merged_spans(segment[hit], hit, hit + length)
    return row, low - begin[row], high - begin[row]


def without_earlier_text(docs: DataFrame, length: int = 50, buckets: int | None = None, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """What is left of every text without the bytes covered by any string of
    ``length`` bytes that also starts in a document with a smaller (integer) id.

    Strings are judged on the texts as given, not on what is left of them, and
    never reach over two documents.  Columns: id, ``n_bytes`` of the whole
    text, ``n_removed`` bytes in ``n_spans`` maximal runs, and the bytes
    ``kept``, which may begin or end inside a character.  NULL texts are empty
    and short ones stay as they are; rows that share an id never remove each
    other's text; rows without an id stay whole and remove nothing.
    ``buckets`` is the number of pieces of the suffix order, by default that of
    shuffle partitions, and more for texts that would make such pieces large.
    """

    def runs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """For each slice of a chunk: its bytes, and its runs' rows, starts, ends, hashes and starts in their texts."""
        done = 0
        for piece in slices([batch], "text"):
            data, offsets = joined(piece.column("text"))
            row, start, end, low = segments(data, offsets, length)
            named = piece.column("id").is_valid().to_numpy(zero_copy_only=False)[row]
            row, start, end, low = row[named], start[named], end[named], low[named]
            yield data, row + done, start, end, low, start - offsets[row]
            done += piece.num_rows

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, batch in each_chunk(batches):
            parts = [(low, row) for _, row, _, _, low, _ in runs(batch)]
            codes, keys = pd.factorize(np.concatenate([p[0] for p in parts]), sort=True)
            row = np.concatenate([p[1] for p in parts])
            first, last = np.full(len(keys), batch.num_rows), np.zeros(len(keys), np.int64)
            np.minimum.at(first, codes, row)
            np.maximum.at(last, codes, row)
            yield questions(chunk, keys, 1 + (last > first), buckets)

    def shared(table: pa.Table) -> pa.Table:
        """Which hashes occur in two documents or more."""
        keys, texts = asked(table)
        codes, found = pd.factorize(np.concatenate(keys))
        total = np.bincount(codes, np.concatenate(texts), minlength=len(found))[codes] > 1
        parts = np.split(total, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"chunk": table.column("chunk"), "bucket": table.column("bucket"),
                         "shared": pa.array([packed(p.astype("u1")) for p in parts], pa.binary())})

    def send(rows: pa.Table, known: pa.Table) -> pa.Table:
        """The runs whose hash other documents have too, a row for each bucket."""
        batch = opened(rows.column("rows")[0].as_py())
        ids = batch.column("id").fill_null(0).to_numpy()
        found = list(runs(batch))
        keys = np.unique(np.concatenate([x[4] for x in found]))
        elsewhere = answers_in_order(known, "shared", "u1").astype(bool)
        texts, parts = [], []
        for data, row, start, end, low, at in found:
            own = elsewhere[np.searchsorted(keys, low)] if len(keys) else np.zeros(0, bool)
            row, start, end, low, at = row[own], start[own], end[own], low[own], at[own]
            same = SpanHashes(data).of(start, end)
            texts.append(data[ragged(start, end - start)])
            parts.append((row, end - start, low, at, same))
        text = np.concatenate(texts)
        row, size, low, at, same = (np.concatenate(x) for x in zip(*parts, strict=True))
        begin = np.cumsum(size) - size
        # Of equal runs in this chunk, only those of the smallest id need to look further.
        same = pd.factorize(same)[0]
        smallest = np.full(len(same), np.iinfo(np.int64).max)
        np.minimum.at(smallest, same, ids[row])
        decided = ids[row] > smallest[same]
        order = np.argsort(low)
        row, size, low, at, begin, decided = (x[order] for x in (row, size, low, at, begin, decided))
        edges = np.concatenate([[0], np.searchsorted(low, np.array(
            [(i << 64) // (buckets * SHARES) for i in range(1, buckets * SHARES)], np.uint64)), [len(low)]]).astype(np.int64)
        out = []
        for b in range(buckets):
            shares = edges[b * SHARES : (b + 1) * SHARES + 1]
            own = slice(shares[0], shares[-1])
            if shares[0] == shares[-1]:
                continue
            sent = ~decided[own]
            body = text[ragged(begin[own][sent], size[own][sent])]
            out.append({"chunk": rows.column("chunk")[0].as_py(), "bucket": b,
                        "text": zstandard.ZstdCompressor(level=3).compress(body.tobytes()),
                        "size": packed(size[own].astype("<u4")), "id": packed(ids[row[own]].astype("<i8")),
                        "row": packed(row[own].astype("<u4")), "start": packed(at[own].astype("<u4")),
                        "decided": packed(decided[own].astype("u1")), "shares": packed((shares - shares[0]).astype("<u4"))})
        return pa.Table.from_pylist(out, schema_of(SEGMENTS))

    def matched(pieces: pa.Table) -> pa.Table:
        """For each chunk, what a bucket found to be earlier text."""
        held, found = [], []
        for n in range(pieces.num_rows):
            size, ids, row, start, decided, shares = (
                unpacked(pieces.column(name)[n].as_py(), kind) for name, kind in
                (("size", "<u4"), ("id", "<i8"), ("row", "<u4"), ("start", "<u4"), ("decided", "u1"), ("shares", "<u4")))
            text = np.frombuffer(zstandard.ZstdDecompressor().decompress(pieces.column("text")[n].as_py()), np.uint8)
            done = decided == 1
            found.append((np.full(done.sum(), n), row[done], start[done], start[done] + size[done]))
            begin = np.append(0, np.cumsum(size[~done], dtype=np.int64))
            held.append((text, begin, np.append(0, np.cumsum(~done))[shares], np.full((~done).sum(), n), ids[~done],
                         row[~done], start[~done]))
        weight = sum(begin[at[1:]] - begin[at[:-1]] for _, begin, at, *_ in held)
        turn = np.cumsum(weight) // SLICE_BYTES
        for own in np.split(np.arange(SHARES), np.flatnonzero(np.diff(turn)) + 1):
            low, high = own[0], own[-1] + 1
            parts = [(text[begin[at[low]] : begin[at[high]]], np.diff(begin[at[low] : at[high] + 1]),
                      *(x[at[low] : at[high]] for x in rest)) for text, begin, at, *rest in held]
            text, size, piece, ids, row, start = (np.concatenate(x) for x in zip(*parts, strict=True))
            if len(size):
                i, a, b = repeated(text, np.append(0, np.cumsum(size)), ids, length)
                found.append((piece[i], row[i], start[i] + a, start[i] + b))
        piece, row, start, end = (np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True))
        order = np.lexsort((start, row, piece))
        ends = np.searchsorted(piece[order], np.arange(pieces.num_rows + 1))
        spans = [packed(np.stack([x[order[a:b]] for x in (row, start, end)], axis=1).astype("<u4").ravel())
                 for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return pa.table({"chunk": pieces.column("chunk"), "spans": pa.array(spans, pa.binary())})

    def cut(rows: pa.Table, found: pa.Table) -> pa.Table:
        batch = opened(rows.column("rows")[0].as_py())
        spans = [unpacked(s, "<u4").reshape(-1, 3) for s in found.column("spans").to_pylist()]
        row, start, end = merged_spans(*np.concatenate([np.zeros((0, 3)), *spans]).astype(np.int64).T)
        data, offsets = joined(batch.column("text"))
        kept = np.ones(len(data), bool)
        kept[ragged(offsets[row] + start, end - start)] = False
        left = np.append(0, np.cumsum(kept))[offsets]
        return pa.table({
            "id": batch.column("id"), "n_bytes": pa.array(np.diff(offsets)),
            "n_removed": pa.array(np.diff(offsets) - np.diff(left)),
            "n_spans": pa.array(np.bincount(row, minlength=batch.num_rows)),
            "kept": pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), batch.num_rows, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[kept])]
            ).cast(pa.binary())})

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    chunks = chunked(rows, "text")
    if buckets is None:
        buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), chunks.count() // CHUNKS_PER_BUCKET)
    known = chunks.mapInArrow(ask, QUESTIONS).groupBy("bucket").applyInArrow(
        shared, "chunk string, bucket int, shared binary")
    pieces = chunks.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(send, SEGMENTS)
    spans = pieces.groupBy("bucket").applyInArrow(matched, "chunk string, spans binary")
    return chunks.groupBy("chunk").cogroup(spans.groupBy("chunk")).applyInArrow(
        cut, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").withColumnRenamed("id", id_column)
