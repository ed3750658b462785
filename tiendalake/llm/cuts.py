"""Removing byte spans, found anywhere in the cluster, from the texts they belong to."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .texts import merged_spans

TO_END = 2**31 - 1


def text_mark(text_column: str | F.Column) -> F.Column:
    """Half of a text's hash, to tell apart rows that share an id or have none."""
    return F.shiftrightunsigned(F.xxhash64(text_column), 33).cast("int")


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column(2)
        row = np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()))
        start, end = (spans.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
        row, start, end = merged_spans(row, start, end)
        runs = np.bincount(row, minlength=len(spans))
        bytes_ = np.bincount(row, end - start, minlength=len(spans)).astype(np.int64)
        # A row with n removed runs keeps n + 1 parts, the last up to its end.
        first = np.append(0, np.cumsum(runs + 1))
        begin, stop = np.zeros(first[-1], np.int64), np.full(first[-1], TO_END, np.int64)
        at = np.arange(len(row)) + row
        stop[at], begin[at + 1] = start, end
        part = pa.StructArray.from_arrays(
            [pa.array(begin.astype(np.int32)), pa.array((stop - begin).astype(np.int32))], ["start", "length"])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.ListArray.from_arrays(first.astype(np.int32), part),
             pa.array(bytes_), pa.array(runs)], ["_id", "_mark", "_kept", "n_removed", "n_spans"])


def without_spans(docs: DataFrame, spans: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``docs`` with the text left after removing ``spans``, and two more columns:
    ``n_removed`` bytes in ``n_spans`` maximal runs.

    ``spans`` holds ``(id, mark, start, end)`` in bytes, where ``mark``
    is the text's :func:`text_mark`, so that rows which share an id but not a
    text keep apart.  Spans may overlap and repeat.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    lists = spans.groupBy(F.col("id").alias("_id"), F.col("mark").alias("_mark")).agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    kept = lists.mapInArrow(
        _kept, f"_id {kind}, _mark int, _kept array<struct<start:int,length:int>>, "
               "n_removed bigint, n_spans bigint")
    rows = docs.drop("n_removed", "n_spans")
    text = rows[text_column]
    found = rows.join(kept, rows[id_column].eqNullSafe(kept["_id"]) & (text_mark(text) == kept["_mark"]), "left")
    parts = F.transform(kept["_kept"], lambda k: F.substring(text.cast("binary"), k["start"] + 1, k["length"]).cast("string"))
    left = F.when(kept["_kept"].isNull(), text).otherwise(F.array_join(parts, "")).alias(text_column)
    counts = [F.coalesce(kept[c], F.lit(0).cast(T.LongType())).alias(c) for c in ("n_removed", "n_spans")]
    return found.select(*[left if c == text_column else rows[c] for c in rows.columns], *counts)
