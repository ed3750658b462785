"""Finding benchmark passages, exact or edited, in documents.

Edit distance is hard to index, Hamming distance is not.  A random walk reads a
text and at each step stays on its character or moves on, as a random table
says for that step and character; what it reads is a string of fixed length.
Two texts a few edits apart soon walk in step again, so most of what they read
agrees.  Sampling some steps of the walk gives a key that such texts share with
good chance; several walks raise the chance.

How long walks are and how many there are follows from a target: walks are
added until ``RECALL`` of randomly edited copies of the items, as far away as
is still accepted, share a key with their item.

Keys are taken from every word of a benchmark item and of every document, for
short items and scripts without spaces from every byte.  An equal key puts an
item-sized window over the document, and the exact edit distance decides.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import joined, lowered, mixed, ragged, slices, whitespace

RECALL, TRIALS, WALKS = 0.99, 1000, 8
BLOCK_BYTES = 8 << 20
_PRIME = np.uint64(0x100000001B3)
_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])


def plain(data: np.ndarray) -> np.ndarray:
    """Lower-case bytes with every white space as a space."""
    return np.where(whitespace(data), 32, lowered(data)).astype(np.uint8)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where letters or digits begin, also after a quote or bracket."""
    inside = _WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    return np.flatnonzero(begins)


def walk_keys(data: np.ndarray, start: np.ndarray, walk: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """The key of the text from every start, by one random walk of so many
    steps (an even number), and where the walk ends.

    Of two steps in turn a character moves the walk on at exactly one, so no
    walk gets stuck.  Three of four steps are sampled.
    """
    rng = np.random.default_rng(walk)
    odd = rng.integers(0, 2, (steps // 2, 256), dtype=np.int64)
    moves = np.stack([odd, 1 - odd], axis=1).reshape(steps, 256)
    sampled = np.zeros(steps, bool)
    sampled[rng.choice(steps, steps * 3 // 4, replace=False)] = True
    data = np.append(data, np.zeros(steps + 1, np.uint8))
    at, keys = start.copy(), np.full(len(start), walk + 1, np.uint64)
    for step in range(steps):
        read = data[at]
        if sampled[step]:
            keys = keys * _PRIME + read
        at += moves[step][read]
    return mixed(keys), at


def edited(text: bytes, edits: int, rng: random.Random) -> bytes:
    """``text`` after so many random replacements, insertions and deletions."""
    out = bytearray(text)
    for _ in range(edits):
        kind, at = rng.randrange(3) if out else 0, rng.randrange(len(out) or 1)
        new = rng.choice([c for c in b"aeinorst" if c not in out[at : at + 1]])
        out[at : at + (kind > 0)] = [new] if kind < 2 else []
    return bytes(out)


def edits_within(item: bytes, text: bytes) -> int:
    """The fewest edits that turn ``item`` into some part of ``text``."""
    size = len(item)
    if not size:
        return 0
    places: dict[int, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    every, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score = every, 0, size
    best = size
    for c in text:
        same = places.get(c, 0)
        vertical = same | down
        level = (((same & up) + up) ^ up) | same
        rise, fall = down | ~(level | up) & every, up & level
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & every, fall << 1 & every
        up, down = fall | ~(vertical | rise) & every, rise & vertical
        best = min(best, score)
    return best


def fewest_edits(items: list[bytes], data: np.ndarray, low: np.ndarray, length: int) -> np.ndarray:
    """:func:`edits_within` of many items of at most 64 bytes, each in the
    ``length`` bytes of ``data`` from its own place on."""
    size = np.fromiter(map(len, items), np.int64, len(items))
    each, one = np.arange(len(items)), np.uint64(1)
    places = np.zeros((len(items), 256), np.uint64)
    letters = np.frombuffer(b"".join(t.ljust(64, b"\0") for t in items), np.uint8).reshape(-1, 64)
    for i in range(int(size.max(initial=0))):
        mine = each[i < size]
        places[mine, letters[mine, i]] |= np.uint64(1 << i)
    places, each, top = places.ravel(), each * 256, (size - 1).astype(np.uint64)
    up, down = np.full(len(items), ~np.uint64(0)), np.zeros(len(items), np.uint64)
    score = size.astype(np.uint64)
    best = score.copy()
    for step in range(length):
        same = places.take(each + data.take(low + step, mode="clip"))
        vertical = same | down
        level = same & up
        level += up
        level ^= up
        level |= same
        fall = up & level
        level |= up
        rise = np.invert(level, out=level)
        rise |= down
        score += (rise >> top) & one
        score -= (fall >> top) & one
        rise <<= one
        fall <<= one
        down = rise & vertical
        vertical |= rise
        up = np.invert(vertical, out=vertical)
        up |= fall
        np.minimum(best, score, out=best)
    return best.astype(np.int64)


class ItemIndex:
    """Keys of the benchmark items of one block."""

    def __init__(self, ids: list, texts: list[str], similarity: float):
        self.ids = ids
        data, offsets = joined(pa.array(texts, pa.string()))
        data = plain(data)
        self.texts = [data[a:b].tobytes().strip() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        self.allowed = np.array([math.floor((1 - similarity) * len(t) + 1e-9) for t in self.texts], np.int64)
        self.size = np.array([len(t) for t in self.texts], np.int64)
        data, offsets = joined(pa.array(self.texts, pa.binary()))
        spaced = np.diff(np.searchsorted(word_starts(data, offsets), offsets)) * 16 >= self.size
        # A walk has to end inside its item, so short items get short walks.
        longest = np.select([spaced & (self.size >= 512), spaced & (self.size >= 64), self.size >= 32, self.size > 8,
                             self.size > 4], [28, 16, 12, 8, 4], 0)
        self.tiny = np.flatnonzero(longest == 0)
        self.walks = []
        for most in (28, 16, 12, 8, 4):
            mine = np.flatnonzero(longest == most)
            if len(mine):
                self._add_walks(mine, most, every_byte=most < 16)

    def _keys(self, items: np.ndarray, texts: list[bytes], walk: int, steps: int, every_byte: bool) -> tuple:
        """Keys, items and places in their text of all walks that end inside their text."""
        data, offsets = joined(pa.array(texts, pa.binary()))
        start = np.arange(len(data)) if every_byte else word_starts(data, offsets)
        text = np.searchsorted(offsets, start, side="right") - 1
        keys, at = walk_keys(data, start, walk, steps)
        whole = at <= offsets[text + 1]
        return keys[whole], items[text[whole]], (start - offsets[text])[whole]

    def _add_walks(self, mine: np.ndarray, most: int, every_byte: bool) -> None:
        """Walks for some items, as many and as short as the target needs."""
        rng = random.Random(len(mine))
        tried = np.array([mine[i % len(mine)] for i in rng.sample(range(max(TRIALS, len(mine))), TRIALS)])
        copies = [edited(self.texts[i], int(self.allowed[i]), rng) for i in tried]
        for steps in range(most, 3, -4):
            found, walks = np.zeros(TRIALS, bool), []
            while len(walks) < WALKS and found.mean() < RECALL:
                walk = len(walks)
                keys, item, shift = self._keys(mine, [self.texts[i] for i in mine], walk, steps, every_byte)
                own, copy, _ = self._keys(np.arange(TRIALS), copies, walk, steps, every_byte)
                salt = np.uint64(_PRIME)
                found[copy[np.isin(own + tried[copy].astype(np.uint64) * salt, keys + item.astype(np.uint64) * salt)]] = True
                order = np.argsort(keys)
                seen = np.zeros(1 << 20, bool)
                seen[keys >> np.uint64(44)] = True
                walks.append((steps, walk, every_byte, seen, keys[order], item[order], shift[order]))
            if found.mean() >= RECALL:
                break
        self.walks += walks

    def _near(self, data: np.ndarray, offsets: np.ndarray, row: np.ndarray, item: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Which places can hold their item.

        The edits of an item are at least those of its 64-byte parts together,
        so a place is out once the parts looked at need more than allowed.
        """
        left, order = self.allowed[item].copy(), np.argsort(self.allowed[item], kind="stable")
        for part in range(0, 1024, 64):
            todo = order[(left[order] >= 0) & ((self.size[item[order]] >= part + 64) | (part == 0))]
            for i in range(0, len(todo), 2048):
                some = todo[i : i + 2048]
                which, spare = item[some], self.allowed[item[some]]
                low = np.maximum(offsets[row[some]], at[some] + part - spare)
                left[some] -= fewest_edits([self.texts[i][part : part + 64] for i in which.tolist()], data, low,
                                           64 + 2 * int(spare[-1]))
        return left >= 0

    def leaks(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
        """``(text, item, edits)`` for every item that a text holds."""
        data = plain(data)
        found = [np.zeros((0, 3), np.int64)]
        starts = {False: word_starts(data, offsets)}
        if any(every_byte for _, _, every_byte, *_ in self.walks):
            starts[True] = np.arange(len(data))
        for steps, walk, every_byte, seen, keys, item, shift in self.walks:
            start = starts[every_byte]
            own, _ = walk_keys(data, start, walk, steps)
            maybe = np.flatnonzero(seen[own >> np.uint64(44)])
            low, high = (np.searchsorted(keys, own[maybe], side) for side in ("left", "right"))
            hits = ragged(low, high - low)
            at = start[np.repeat(maybe, high - low)]
            row = np.searchsorted(offsets, at, side="right") - 1
            found.append(np.stack([row, item[hits], at - shift[hits]], axis=1))
        row, item, at = np.unique(np.concatenate(found), axis=0).T
        near = self._near(data, offsets, row, item, at)
        out, done = [], set()
        for row, item, at in zip(row[near].tolist(), item[near].tolist(), at[near].tolist(), strict=True):
            if (row, item) in done:
                continue
            allowed = int(self.allowed[item])
            low = max(int(offsets[row]), at - allowed)
            window = data[low : min(int(offsets[row + 1]), at + len(self.texts[item]) + allowed)].tobytes()
            self._judge(row, item, window, done, out)
        for row in range(len(offsets) - 1) if len(self.tiny) else ():
            text = data[offsets[row] : offsets[row + 1]].tobytes()
            for item in self.tiny.tolist() if text else ():
                self._judge(row, item, text, done, out)
        return out

    def _judge(self, row: int, item: int, window: bytes, done: set, out: list) -> None:
        """Note the item if the window holds it."""
        text, allowed = self.texts[item], int(self.allowed[item])
        edits = 0 if text in window else edits_within(text, window) if allowed else 1
        if edits <= allowed:
            done.add((row, item))
            out.append((row, item, edits))


def _blocks(benchmark: DataFrame, similarity: float, id_column: str, text_column: str) -> Iterator[ItemIndex]:
    """The items in blocks of a bounded size, whatever the benchmark's size."""
    items = benchmark.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(
        F.length(F.trim("text")) > 0)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        if rows:
            yield ItemIndex([r.id for r in rows], [r.text for r in rows], similarity)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_column: str = "doc_id",
                    text_column: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(id, item_id, edits, similarity)``: which documents hold which items.

    A document holds an item if some part of it is at most ``1 - similarity``
    edits per byte of the item away, without regard to case (A-Z) and kind of
    white space.  Exact passages are found, and ``RECALL`` of the passages
    with as many random edits as accepted, more of those with fewer.  Empty items match nothing; empty and NULL texts hold nothing;
    repeated rows are each reported.
    """
    kind, item_kind = docs.schema[id_column].dataType, benchmark.schema[item_id].dataType
    schema = f"id {kind.simpleString()}, item_id {item_kind.simpleString()}, edits int, similarity double"
    rows, result = docs.select(id_column, text_column), None
    for index in _blocks(benchmark, similarity, item_id, item_text):

        def run(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text_column):
                leaks = index.leaks(*joined(batch.column(1)))
                row, item, edits = zip(*leaks, strict=True) if leaks else ((), (), ())
                close = [1 - e / len(index.texts[i]) for i, e in zip(item, edits, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column(0).take(pa.array(row, pa.int64())), "item_id": [index.ids[i] for i in item],
                    "edits": edits, "similarity": close}, out)

        from pyspark.sql.pandas.types import to_arrow_schema

        empty = docs.sparkSession.createDataFrame([], schema)
        out = to_arrow_schema(empty.schema)
        found = rows.mapInArrow(run, schema)
        result = found if result is None else result.unionByName(found)
    if result is None:
        result = docs.sparkSession.createDataFrame([], schema)
    return result.withColumnRenamed("id", id_column)


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, text_column: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` less the rows that hold a benchmark item, as :func:`benchmark_leaks` finds them."""
    place = docs.columns.index(text_column)
    for index in _blocks(benchmark, similarity, item_id, item_text):

        def run(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text_column):
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, _, _ in index.leaks(*joined(batch.column(place)))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
