"""Scoring document quality from pairwise preferences.

A labelled good document is preferred to a labelled poor one.  The
Bradley-Terry model gives every document a worth, linear in its features, and
says that one document beats another with the logistic function of the
difference of their worths; fitting it is logistic regression on feature
differences.  The worth that parts the labelled documents best then parts good
from poor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved_table
from .texts import SpanHashes, joined, slices, whitespace, words

#: Kinds of bytes: other, lower case, upper case, digit, space, line break, letters beyond ASCII, common punctuation.
KINDS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), (32, 9), (10, 13), range(128, 256),
                                b".,;:'\"-()?"), 1):
    KINDS[list(_bytes)] = _kind
N_KINDS = 8
N_FEATURES = N_KINDS * N_KINDS + 5
# Worths, less their mean, at which features are added up; places a unit where labels are counted.
GRID, FINE = np.linspace(-16, 16, 257), 1024
ROWS_AT_ONCE = 4096


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: root frequencies of pairs of neighbouring byte kinds,
    shares of words equal to the last word and to an earlier one, mean word
    length, length, and a constant."""
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(n), sizes)
    kinds = KINDS[data]
    inside = row[1:] == row[:-1] if len(row) else np.zeros(0, bool)
    pair = (row[1:] * N_KINDS + kinds[:-1])[inside] * N_KINDS + kinds[1:][inside]
    out = np.zeros((n, N_FEATURES))
    count = np.bincount(pair, minlength=n * N_KINDS * N_KINDS).reshape(n, -1)
    out[:, : N_KINDS * N_KINDS] = np.sqrt(count / np.maximum(sizes - 1, 1)[:, None])
    start, end, first = words(data, offsets)
    many = np.diff(first)
    if len(start):
        hashes = SpanHashes(data).of(start, end)
        text = np.repeat(np.arange(n), many)
        again = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
        known = pd.DataFrame({"t": text, "h": hashes}).duplicated().to_numpy()
        out[:, -5] = np.bincount(text[1:][again], minlength=n) / np.maximum(many, 1)
        out[:, -4] = np.bincount(text[known], minlength=n) / np.maximum(many, 1)
    out[:, -3] = (sizes - np.add.reduceat(np.append(whitespace(data), 0), np.minimum(offsets[:-1], len(data)))
                  * (sizes > 0)) / np.maximum(many, 1) / 10
    out[:, -2] = np.log1p(sizes) / 10
    out[:, -1] = 1
    return out


def totals(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over ``(good, x)`` rows of ``measure(good, x)``, an array of ``size`` numbers.

    Tasks add up their own rows and Spark adds up the tasks, so what reaches
    the driver does not grow with the rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(low, ROWS_AT_ONCE)
                x = np.frombuffer(b"".join(part.column(1).to_pylist()), np.float32).reshape(-1, N_FEATURES)
                total += measure(part.column(0).to_numpy(zero_copy_only=False), x.astype(np.float64))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "total"])

    out = np.zeros(size)
    for at, total in rows.mapInArrow(run, "at bigint, total double").groupBy("at").agg(F.sum("total")).collect():
        out[at] = total
    return out


def on_grid(worth: np.ndarray) -> np.ndarray:
    """A row for each worth: its shares in the two places of ``GRID`` beside it."""
    place = np.clip((worth - GRID[0]) / (GRID[1] - GRID[0]), 0, len(GRID) - 1)
    return np.maximum(0, 1 - np.abs(place[:, None] - np.arange(len(GRID))))


def fit_preferences(rows: DataFrame, middle: np.ndarray, penalty: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights of the Bradley-Terry model in which every good row of ``(good, x)``
    beat every poor one: logistic loss on the differences, Newton's method.

    The chance that one row beats another depends on their worths alone.  So
    features are added up by worth, on a fine grid, and each step takes in all
    pairs while it only passes over the rows.  ``middle`` is the mean of x.
    """
    w, n = np.zeros(N_FEATURES), len(GRID)
    p = 1 / (1 + np.exp(GRID[:, None] - GRID))  # chance given to the loser, by worth of winner and loser
    q = p * (1 - p)

    def sums_by_worth(good: np.ndarray, x: np.ndarray) -> np.ndarray:
        x = x - middle
        share, x = on_grid(x @ w), np.column_stack([np.ones(len(x)), x])
        return np.concatenate([(share[side].T @ x[side]).ravel() for side in (good, ~good)])

    def spread(good: np.ndarray, x: np.ndarray) -> np.ndarray:
        x = x - middle
        share = on_grid(x @ w)
        weight = np.where(good, share @ (q @ losers), share @ (winners @ q))
        return ((x * weight[:, None]).T @ x).ravel()

    for _ in range(steps):
        better, worse = totals(rows, sums_by_worth, 2 * n * (1 + N_FEATURES)).reshape(2, n, -1)
        winners, losers, better, worse = better[:, 0], worse[:, 0], better[:, 1:], worse[:, 1:]
        pairs = winners.sum() * losers.sum()
        slope = ((p @ losers) @ better - (winners @ p) @ worse) / pairs - penalty * w
        across = better.T @ q @ worse
        curve = (totals(rows, spread, N_FEATURES**2).reshape(N_FEATURES, -1) - across - across.T) / pairs
        step = np.linalg.solve(curve + penalty * np.eye(len(w)), slope)
        w = w + step
        if np.abs(step).max() < 1e-3:
            break
    return w


class QualityModel:
    """Weights of the features, and the worth that parts good from poor."""

    def __init__(self, weights: np.ndarray, threshold: float, at_threshold: float):
        self.weights, self.threshold = weights, threshold
        self.shift = np.log(at_threshold / (1 - at_threshold))

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        worth = features(data, offsets) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(worth + self.shift, -30, 30)))


def learn_quality(docs: DataFrame, labels: DataFrame, label_column: str, id_column: str = "doc_id",
                  text_column: str = "text", at_threshold: float = 0.3) -> QualityModel:
    """A model learnt from all documents that ``labels`` calls 1 (good) or 0 (poor).

    Every good document is compared with every poor one.  The threshold is the
    worth, to a thousandth, that parts all labels with the fewest mistakes, and
    scores map it to ``at_threshold``.  Rows without a label or id are ignored.
    Without both labels nothing can be compared, and every text scores one half.
    Features are saved once in the shared work folder; only sums leave the executors.
    """
    known = labels.select(F.col(id_column).alias("_id"), (F.col(label_column).cast("int") == 1).alias("good")).dropna()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = features(*joined(batch.column(1))).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary())], ["_id", "x"])

    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text")).where("_id is not null")
    found = texts.mapInArrow(run, f"_id {texts.schema['_id'].dataType.simpleString()}, x binary")
    rows = saved_table(found.join(known.hint("merge"), "_id").select("good", "x"), "quality-features")

    first = totals(rows, lambda good, x: np.concatenate([[good.sum(), (~good).sum()], x.sum(0)]), 2 + N_FEATURES)
    if not first[:2].all():
        return QualityModel(np.zeros(N_FEATURES), 0.0, 0.5)
    middle = first[2:] / first[:2].sum()
    weights = fit_preferences(rows, middle)
    places = int((GRID[-1] - GRID[0]) * FINE)

    def labels_by_worth(good: np.ndarray, x: np.ndarray) -> np.ndarray:
        place = np.clip(((x - middle) @ weights - GRID[0]) * FINE, 0, places - 1).astype(np.int64)
        return np.bincount(place + places * good, minlength=2 * places)

    poor, good = totals(rows, labels_by_worth, 2 * places).reshape(2, -1)
    # Mistakes when all below a place count as poor; of equal cuts, the one in the middle.
    mistakes = np.append(0, np.cumsum(good)) + poor.sum() - np.append(0, np.cumsum(poor))
    best = np.flatnonzero(mistakes == mistakes.min())
    return QualityModel(weights, float(middle @ weights + GRID[0] + best[len(best) // 2] / FINE), at_threshold)


def quality_scores(docs: DataFrame, model: QualityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``(id, score)``: between 0 and 1, higher for better, of every whole text.
    NULL texts score as empty ones; repeated rows score alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.scores(*joined(batch.column(1))))], [id_column, "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, score double")


def good_documents(docs: DataFrame, model: QualityModel, least: float = 0.3, text_column: str = "text") -> DataFrame:
    """``docs`` less the rows that score under ``least``."""
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            yield batch.filter(pa.array(model.scores(*joined(batch.column(place))) >= least))

    return docs.mapInArrow(run, docs.schema)
