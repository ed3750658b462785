"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two 64-bit fingerprints that differ in at most b bits differ in at most b of
their eight bytes, so they share at least 8 - b bytes position by position.
An inverted index over byte positions lists fingerprints by the bytes they
hold; pairs that share fewer positional bytes than guaranteed are never
formed, and the rest are verified by their bit distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graphs import connected_components
from ..session import saved_table

SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterable[bytes] = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    ones, n = np.zeros(64, np.int64), 0
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    for low in range(0, len(hashes), 1 << 16):  # a very long text is counted in parts
        part = hashes[low : low + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        n += len(part)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``(id, bits)``: the SimHash of every whole text.

    A-Z count as lower case; words are runs without ASCII white space; repeated
    shingles count each time.  A text of fewer words is one shingle; a text
    without words, empty or NULL, has fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            bits = [fingerprint(t.as_py() or b"", shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["id", "bits"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"id {kind}, bits bigint")


def close_pairs(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``(bits_a, bits_b)``: pairs of different fingerprints in ``distinct.bits``
    at most ``max_bits`` bits apart."""
    shared = 8 - max_bits
    if not 0 < shared < 8:
        raise ValueError("the bit distance must lie between 1 and 7")
    masks = []
    for kept in combinations(range(8), shared):
        mask = sum(0xFF << (8 * i) for i in kept)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    postings = F.array(*[
        F.struct(F.lit(i).alias("positions"), F.col("bits").bitwiseAND(F.lit(m).cast("long")).alias("held"))
        for i, m in enumerate(masks)
    ])
    index = distinct.select("bits", F.inline(postings))
    pairs = index.withColumnRenamed("bits", "bits_a").join(
        index.withColumnRenamed("bits", "bits_b").hint("merge"), ["positions", "held"]
    ).where("bits_a < bits_b")
    apart = F.col("bits_a").bitwiseXOR(F.col("bits_b"))
    tally = sum(
        (F.shiftrightunsigned(apart, 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int") for i in range(8)
    )
    near = pairs.where((tally >= shared) & (F.bit_count(apart) <= max_bits))
    return near.select("bits_a", "bits_b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` of every document.

    ``fingerprint`` is the SimHash as 16 hexadecimal digits.  Documents are
    linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links.  All texts
    without words share fingerprint zero and so one component.  Rows with
    equal fingerprints, however many, enter the search once.  Rows without an
    id keep a NULL id and take the component of their fingerprint, which is
    NULL only if no linked row has an id.  An empty table gives an empty one.
    Fingerprints grow with the documents, so no join sends them to the driver.
    """
    prints = saved_table(fingerprints(docs, shingle_words, id_column, text_column), "simhash")
    groups = prints.groupBy("bits").agg(F.min("id").alias("first"))
    near = saved_table(close_pairs(groups, max_bits), "simhash-pairs")
    linked = connected_components(near, "bits_a", "bits_b").withColumnRenamed("node", "bits")
    roots = groups.join(linked.hint("merge"), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = roots.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = roots.join(smallest.hint("merge"), "component").select("bits", "component_id")
    return prints.join(groups.hint("merge"), "bits").select(
        F.col("id").alias(id_column),
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        "component_id",
    )
