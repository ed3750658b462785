"""Removing passages that repeat across documents, found as runs of sentences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved_table
from .cuts import text_mark, without_spans
from .texts import SpanHashes, joined, lowered, slices, words

FEW = 3
# Words with a letter or digit that any run must hold.  Closing braces, table
# bars and short answers repeat by chance and are no passages.
SOLID_WORDS = 12
LETTERS_AND_DIGITS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def sentence_starts(data: np.ndarray, start: np.ndarray, end: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Indexes of the words that open a sentence, with the number of words last.

    A sentence ends after a word closed by ``.``, ``!`` or ``?``, at a line
    break and at the end of its text.
    """
    opens = np.zeros(len(start) + 1, bool)
    opens[first] = True
    if len(start):
        stop = np.isin(data[end - 1], np.frombuffer(b".!?", np.uint8))
        breaks = np.append(0, np.cumsum(data == 10))
        stop[:-1] |= breaks[start[1:]] > breaks[end[:-1]]
        opens[1:] |= stop
    return np.flatnonzero(opens)


def sentence_runs(docs: DataFrame, min_words: int, id_column: str, text_column: str) -> DataFrame:
    """The runs of whole sentences to compare: ``(id, mark, run, start, end, again)``.

    From every sentence on, and back from every sentence, these are the fewest
    sentences that hold ``min_words`` words, so that every sentence of a longer
    repeated passage lies in a repeated run.  ``FEW`` sentences in a row are a
    run too where they hold fewer words.  Runs with fewer than ``SOLID_WORDS``
    words that hold a letter or digit are left out.

    ``run`` hashes the words without regard to case (A-Z) and white space;
    ``start`` and ``end`` are bytes; ``again`` marks a run that the same text
    holds before.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            data, offsets = joined(batch.column(2))
            start, end, first = words(data, offsets)
            opens = sentence_starts(data, start, end, first)
            hashes = SpanHashes(SpanHashes(lowered(data)).of(start, end))
            each = np.arange(len(opens))
            onward = np.minimum(np.searchsorted(opens, opens + min_words), len(opens) - 1)
            back = np.maximum(np.searchsorted(opens, opens - min_words, side="right") - 1, 0)
            few = np.minimum(each + FEW, len(opens) - 1)
            long = [np.stack(pair)[:, opens[pair[1]] - opens[pair[0]] >= min_words] for pair in ((each, onward), (back, each))]
            short = np.stack([each, few])[:, (few - each == FEW) & (opens[few] - opens < min_words)]
            # A run found both ways counts once.
            pairs = np.concatenate([*long, short], axis=1)
            a, b = (opens[i] for i in np.divmod(np.unique(pairs[0] * len(opens) + pairs[1]), len(opens)))
            row = np.searchsorted(first, a, side="right") - 1
            written = np.append(0, np.cumsum(LETTERS_AND_DIGITS[data]))
            solid = np.append(0, np.cumsum(written[end] > written[start]))
            whole = (b <= first[np.minimum(row + 1, len(first) - 1)]) & (solid[b] - solid[a] >= SOLID_WORDS)
            a, b, row = a[whole], b[whole], row[whole]
            found = hashes.of(a, b)
            again = pd.DataFrame({"row": row, "run": found}).duplicated().to_numpy()
            base = offsets[row]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                 pa.array(found.view(np.int64)), pa.array((start[a] - base).astype(np.int32)),
                 pa.array((end[b - 1] - base).astype(np.int32)), pa.array(again)],
                ["id", "mark", "run", "start", "end", "again"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column), text_mark(text_column).alias("_mark"), text_column).mapInArrow(
        run, f"id {kind}, mark int, run bigint, start int, end int, again boolean")


def without_repeated_sentences(docs: DataFrame, min_words: int = 20, id_column: str = "doc_id",
                               text_column: str = "text") -> DataFrame:
    """``docs`` without the sentences of any run that an earlier place holds too.

    A run is made of consecutive whole sentences that together reach
    ``min_words`` words, or number three; one sentence that long is a run by
    itself.  Runs of symbols and short lines, with under ``SOLID_WORDS`` written
    words, stay wherever they are.  The first place of a run is the one with the smallest id, and within a document the
    first; it stays whole, all others go.  Adds ``n_removed`` bytes and
    ``n_spans``.  Rows that share an id do not take text from each other; rows
    without an id lose only what they repeat themselves; NULL and short texts
    stay as they are; repeated rows stay.  Columns of the same names as the two
    new ones are replaced.
    """
    runs = saved_table(sentence_runs(docs, min_words, id_column, text_column), "sentence-runs")
    shared = runs.groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    later = runs.where("not again").join(shared.select("run", "first"), "run").where("id > first")
    spans = later.select("id", "mark", "start", "end").unionByName(
        runs.where("again").select("id", "mark", "start", "end"))
    return without_spans(docs, spans, id_column, text_column)
