"""Document fingerprints by one-permutation MinHash.

A text's word shingles are hashed once.  The top bits of a hash choose a bin,
and each bin keeps its smallest hash.  An empty bin takes the value of another
bin, looked for in an order that depends on the bin alone, so texts with the
same shingles fill it alike.  Only the low bits of each bin are stored; equal
low bits by chance are taken out of the likeness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import SLICE_BYTES, SpanHashes, joined, ragged, slices, words

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


class Fingerprinter:
    """Fingerprints of ``bins`` bins (a power of two), ``bits`` (1, 2, 4 or 8) stored of each."""

    def __init__(self, shingle_words: int = 5, bins: int = 256, bits: int = 8):
        self.shingle_words, self.bins, self.bits = shingle_words, bins, bits
        rng = np.random.default_rng(bins)
        self.order = np.argsort(rng.random((bins, bins)), axis=1)

    def of(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row of stored bins per text.  A text of fewer words than a
        shingle is one shingle, also a text without words."""
        n = len(offsets) - 1
        start, end, first = words(data, offsets)
        hashes = SpanHashes(SpanHashes(data).of(start, end))
        many = np.diff(first)
        shingles = np.maximum(1, many - self.shingle_words + 1)
        row = np.repeat(np.arange(n), shingles)
        a = ragged(first[:-1], shingles)
        h = hashes.of(a, a + np.minimum(many, self.shingle_words)[row])
        lowest = np.full(n * self.bins, EMPTY)
        shift = np.uint64(64 - self.bins.bit_length() + 1)
        np.minimum.at(lowest, row * self.bins + (h >> shift).astype(np.int64), h)
        full = lowest != EMPTY
        missing = np.flatnonzero(~full)
        filled = lowest.copy()
        for turn in range(self.bins):
            if not len(missing):
                break
            bin_ = missing % self.bins
            other = missing - bin_ + self.order[bin_, turn]
            hit = full[other]
            filled[missing[hit]] = lowest[other[hit]]
            missing = missing[~hit]
        return (filled & np.uint64((1 << self.bits) - 1)).astype(np.uint8).reshape(n, self.bins)

    def packed(self, stored: np.ndarray) -> list[str]:
        """Each row's bits end to end, in hexadecimal digits."""
        bits = np.unpackbits(stored[:, :, None], axis=2)[:, :, 8 - self.bits :]
        return [r.tobytes().hex() for r in np.packbits(bits.reshape(len(stored), -1), axis=1)]

    def likeness(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The estimated share of shingles that two texts have in common."""
        chance = 0.5**self.bits
        return np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)


def with_next_text(docs: DataFrame, parts: int, id_column: str, text_column: str) -> DataFrame:
    """``(part, id, text, guest)`` dealt and sorted so that every document is
    followed by the next one in ascending order of ids.

    The ids are cut into ``parts`` ranges of about equal count.  Each range ends
    with a guest, the first document of the next range, and the last range with
    the very first document.  Rows without an id have no place and are left out.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    cuts = rows.approxQuantile("id", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    cuts = np.unique(np.array(cuts, np.float64).astype(np.int64))

    def part_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.searchsorted(cuts, batch.column(0).to_numpy(), side="right")
            yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), batch.column(0)], ["part", "id"])

    firsts = rows.select("id").mapInArrow(part_of, "part int, id bigint").groupBy("part").agg(F.min("id").alias("id"))
    heads = sorted((r.part, r.id) for r in firsts.collect())  # at most one row for each part
    hosts = {heads[i][1]: heads[i - 1][0] for i in range(len(heads))}
    guests = np.array(sorted(hosts), np.int64)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            own = np.searchsorted(cuts, ids, side="right").astype(np.int32)
            visit = np.flatnonzero(np.isin(ids, guests))
            row = np.append(np.arange(len(ids)), visit)
            part = np.append(own, [hosts[i] for i in ids[visit].tolist()]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                 pa.array(np.arange(len(row)) >= len(ids))], ["part", "id", "text", "guest"])

    placed = rows.mapInArrow(dealt, "part int, id bigint, text string, guest boolean")
    return placed.repartition(max(1, len(heads)), "part").sortWithinPartitions("part", "guest", "id", F.xxhash64("text"))


def edit_fingerprints(docs: DataFrame, parts: int, shingle_words: int = 5, bins: int = 256, bits: int = 8,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every whole text and of an edited version of it.

    The edited text keeps the first half of the code points; the rest is
    replaced by the first as many of the next document in ascending order of
    integer ids, the first document following the last.  Columns: id,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``, the likeness to the edited text and to
    the next document.  NULL texts are empty; rows without an id are left out;
    rows that share an id follow each other.  ``parts`` sets how many tasks
    share the work.
    """
    maker = Fingerprinter(shingle_words, bins, bits)
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in slices(batches, "text", SLICE_BYTES // 2):
            if last is not None:
                batch = pa.concat_batches([last, batch])
            last = batch.slice(batch.num_rows - 1)
            own = np.flatnonzero(~batch.column(3).to_numpy(zero_copy_only=False)[:-1])
            if not len(own):
                continue
            texts = [t or "" for t in batch.column(2).to_pylist()]
            edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in own]
            whole, changed = maker.of(*joined(batch.column(2))), maker.of(*joined(pa.array(edited, pa.string())))
            yield pa.RecordBatch.from_arrays([
                batch.column(1).take(pa.array(own)), pa.array([len(texts[i]) for i in own], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                pa.array(maker.packed(whole[own])), pa.array(maker.packed(changed)),
                pa.array(maker.likeness(whole[own], changed)), pa.array(maker.likeness(whole[own], whole[own + 1]))], names)

    placed = with_next_text(docs, parts, id_column, text_column)
    return placed.mapInArrow(
        run, "id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double").withColumnRenamed("id", id_column)
