"""Scoring text with a smoothed n-gram language model of the corpus itself.

A word's probability after the words before it mixes what training text holds
there with its probability after one word less, down to the word alone.  The
model is a weighted automaton: its states are the histories that training text
holds, an arc reads a word that training text holds there, and where none does,
a failure arc leads to the history less its oldest word.  A text is scored in
one pass from left to right that carries the state along.

Nothing here grows beyond a task.  Texts are grouped into chunks of a few
megabytes.  A chunk sends the counts of its distinct n-grams to the buckets
their hashes belong to; a bucket adds up the counts of all chunks and answers
each chunk in the order it asked.  A chunk's answers are all the
counts that its own texts need, so each chunk builds the part of the automaton
that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved_table
from .chunks import QUESTIONS, answers_in_order, asked, chunked, each_chunk, opened, questions
from .texts import SpanHashes, joined, lowered, packed, ragged, slices, words

START, END = np.uint64(0x5D1C), np.uint64(0xE4D)
STRETCH = 256


class Chunk:
    """The n-grams of a few megabytes of texts.

    ``keys`` holds their hashes in ascending order, each once, odd for single
    tokens; ``at[n]`` says which key the n-gram that ends at each token is.
    """

    def __init__(self, batch: pa.RecordBatch, order: int):
        parts, counts = [], []
        for piece in slices([batch], "text"):
            data, offsets = joined(piece.column("text"))
            start, end, first = words(data, offsets)
            parts.append(SpanHashes(lowered(data)).of(start, end))
            counts.append(np.diff(first))
        count = np.concatenate(counts)
        self.begin = np.cumsum(count + 2) - count - 2  # every text is START, its words, END
        self.tokens = count + 1
        text = np.insert(np.concatenate(parts), np.repeat(np.cumsum(count) - count, 1), START)
        text = np.insert(text, self.begin + count + 1 - np.arange(len(count)), END)
        self.row = np.repeat(np.arange(len(count)), count + 2)
        self.is_start = np.zeros(len(text), bool)
        self.is_start[self.begin] = True
        place = np.arange(len(text))
        depth = place - self.begin[self.row]
        spans, grams = SpanHashes(text), []
        for n in range(1, order + 1):
            # Near a text's start the n-gram is cut short; it is then not asked for.
            ends = np.flatnonzero(depth >= n - 1)
            key = spans.of(ends - n + 1, ends + 1) & ~np.uint64(1)
            grams.append((ends, key | (~self.is_start[ends]).astype(np.uint64) if n == 1 else key))
        codes, self.keys = pd.factorize(np.concatenate([k for _, k in grams]), sort=True)
        self.at, low = {}, 0
        for n, (ends, key) in enumerate(grams, 1):
            self.at[n] = np.full(len(text), -1)
            self.at[n][ends] = codes[low : low + len(key)]
            low += len(key)

    def counts(self, weight: np.ndarray) -> np.ndarray:
        """How often each key occurs in texts of weight one."""
        total = np.zeros(len(self.keys))
        for at in self.at.values():
            seen = at >= 0
            total += np.bincount(at[seen], weight[self.row[seen]], minlength=len(self.keys))
        return total.astype(np.uint32)


class Automaton:
    """The states and arcs that the texts of a chunk can reach.

    State 0 has no history and an arc for every token; state ``k + 1`` is the
    history with the chunk's key ``k``.  ``arcs`` holds ``state * width +
    token`` in ascending order.
    """

    def __init__(self, chunk: Chunk, count: np.ndarray, alone: np.ndarray, unseen: float):
        """``count`` is how often training text holds each key, ``alone`` the
        probability of each key that is a single token."""
        self.width, order = len(count), len(chunk.at)
        self.fail = np.zeros(len(count) + 1, np.int64)
        self.fail_weight = np.append(0.0, np.log10(unseen / (count + unseen)))
        p, arcs, weights, targets = alone.copy(), [], [], []
        for n in range(1, order + 1):
            ends = np.flatnonzero(chunk.at[n] >= 0)
            key, first = np.unique(chunk.at[n][ends], return_index=True)
            ends = ends[first]
            history = shorter = np.zeros(len(key), np.int64)
            if n > 1:
                history, shorter = chunk.at[n - 1][ends - 1] + 1, chunk.at[n - 1][ends] + 1
                p[key] = (count[key] + unseen * p[shorter - 1]) / (count[history - 1] + unseen)
            self.fail[key + 1] = shorter
            held = count[key] > 0
            arc = held | (n == 1)
            arcs.append((history * self.width + chunk.at[1][ends])[arc])
            weights.append(np.log10(p[key[arc]]))
            targets.append(np.where(held & (n < order), key + 1, shorter)[arc])
        arcs = np.concatenate(arcs)
        by_key = np.argsort(arcs)
        self.arcs = arcs[by_key]
        self.weight, self.target = np.concatenate(weights)[by_key], np.concatenate(targets)[by_key]

    def read(self, tokens: np.ndarray, begin: np.ndarray, warm: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Log10 probability of stretches of ``tokens``, read side by side.

        A stretch begins without history; its first ``warm`` tokens only lead
        to the state in which the others are read.
        """
        longest = np.argsort(-size, kind="stable")
        begin, warm, sizes = begin[longest], warm[longest], size[longest]
        state, total = np.zeros(len(size), np.int64), np.zeros(len(size))
        for step in range(int(sizes[0]) if len(size) else 0):
            n = int(np.searchsorted(-sizes, -step))  # stretches that are longer than this
            token, at, weight = tokens[begin[:n] + step], state[:n], np.zeros(n)
            arc, lost = np.zeros(n, np.int64), np.arange(n)
            while len(lost):
                wanted = at[lost] * self.width + token[lost]
                arc[lost] = found = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
                lost = lost[self.arcs[found] != wanted]
                weight[lost] += self.fail_weight[at[lost]]
                at[lost] = self.fail[at[lost]]
            total[:n] += np.where(step >= warm[:n], weight + self.weight[arc], 0)
            state[:n] = self.target[arc]
        out = np.zeros(len(size))
        out[longest] = total
        return out

    def scores(self, chunk: Chunk) -> np.ndarray:
        """Log10 probability of every text of the chunk.

        A state depends on few tokens before it, so long texts are read in
        several stretches, each led to its state by the tokens before it.
        """
        stretches = -(-chunk.tokens // STRETCH)
        text = np.repeat(np.arange(len(stretches)), stretches)
        low = 1 + STRETCH * ragged(np.zeros(len(stretches), np.int64), stretches)
        high = np.minimum(low + STRETCH, chunk.tokens[text] + 1)
        warm = np.minimum(low, len(chunk.at) - 1)
        parts = self.read(chunk.at[1], chunk.begin[text] + low - warm, warm, high - low + warm)
        return np.bincount(text, parts, minlength=len(stretches))


def total_counts(requests: pa.Table) -> tuple[list[np.ndarray], int, int]:
    """For each request its keys' counts over all requests; the number of
    tokens and of different tokens among them."""
    keys_asked, counts = asked(requests)
    codes, keys = pd.factorize(np.concatenate(keys_asked))
    total = np.bincount(codes, np.concatenate(counts), minlength=len(keys)).astype(np.int64)
    single = (keys & np.uint64(1)) == 1
    ends = np.cumsum([len(k) for k in keys_asked])
    return np.split(total[codes], ends[:-1]), int(total[single].sum()), int((total[single] > 0).sum())


def score_texts(docs: DataFrame, training: F.Column, order: int = 2, unseen: float = 300.0, buckets: int | None = None,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every whole text.

    The model learns from the rows for which ``training`` holds.  Tokens are
    words (runs without ASCII white space, A-Z in lower case) and one end per
    text.  After a history seen h times a token seen there c times has the
    probability ``(c + unseen * p) / (h + unseen)``, where p is its probability
    after the history less its oldest word; a token alone has ``(c + 1) / (N +
    V + 1)`` with N training tokens, V different ones.  Columns: id,
    ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``
    (N), ``base_score`` (each token alone) and ``score``.

    NULL and empty texts are their end alone; repeated rows count and score
    each time; without training rows every token is unknown.  ``buckets``
    defaults to the number of shuffle partitions.
    """
    spark = docs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, batch in each_chunk(batches):
            own = Chunk(batch, order)
            weight = batch.column("training").to_numpy(zero_copy_only=False).astype(float)
            yield questions(chunk, own.keys, own.counts(weight), buckets)

    def answer(requests: pa.Table) -> pa.Table:
        totals, tokens, types = total_counts(requests)
        n = len(totals)
        return pa.table({"chunk": requests.column("chunk"), "bucket": requests.column("bucket"),
                         "counts": pa.array([packed(t.astype("<i8")) for t in totals], pa.binary()),
                         "tokens": pa.array([tokens] + [0] * (n - 1), pa.int64()),
                         "types": pa.array([types] + [0] * (n - 1), pa.int64())})

    chunks = chunked(rows, "text")
    requests = chunks.mapInArrow(ask, QUESTIONS)
    answers = saved_table(requests.groupBy("bucket").applyInArrow(
        answer, "chunk string, bucket int, counts binary, tokens bigint, types bigint"), "lm-counts")
    n_tokens, n_types = (x or 0 for x in answers.agg(F.sum("tokens"), F.sum("types")).first())

    def traverse(texts: pa.Table, arcs: pa.Table) -> pa.Table:
        batch = opened(texts.column("rows")[0].as_py())
        own = Chunk(batch, order)
        count = answers_in_order(arcs, "counts", "<i8").astype(np.float64)
        alone = (count + 1) / (n_tokens + n_types + 1)
        read, many = ~own.is_start, batch.num_rows
        row, token = own.row[read], own.at[1][read]
        return pa.table({
            "id": batch.column("id"), "n_tokens": pa.array(own.tokens, pa.int64()),
            "n_known": pa.array(np.bincount(row, count[token] > 0, minlength=many).astype(np.int64)),
            "train_tokens": pa.array(np.full(many, n_tokens, np.int64)),
            "base_score": pa.array(np.bincount(row, np.log10(alone)[token], minlength=many)),
            "score": pa.array(Automaton(own, count, alone, unseen).scores(own))})

    scored = chunks.groupBy("chunk").cogroup(answers.select("chunk", "bucket", "counts").groupBy("chunk")).applyInArrow(
        traverse, f"id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    return scored.withColumnRenamed("id", id_column)
