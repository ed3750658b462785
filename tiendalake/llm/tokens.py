"""Token ids of whole texts, with every distinct word encoded once per worker.

Subword tokenizers never join the two sides of a plain space between visible
characters, so a text's ids are those of its space-led words in turn.  Where a tokenizer
also parts words from the marks that follow them, so does this module.  Texts
that hold one of the tokenizer's added tokens, such as an end-of-text marker,
are encoded whole, as a cut inside it would lose it.  Each Python worker remembers the ids of the words it has met.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from .texts import SpanHashes, joined, ragged

REMEMBERED_WORDS = 3_000_000
MARKS = np.isin(np.arange(256), np.frombuffer(b",.;:!?|", np.uint8))
LETTERS = np.isin(np.arange(256) | 32, np.arange(97, 123))


def _cuts(data: np.ndarray) -> np.ndarray:
    """Spaces with a visible character on both sides.

    Only ASCII and the letters U+00C0 to U+00FF count as visible here; next to
    anything else the text simply stays in one piece.
    """
    if len(data) < 4:
        return np.zeros(0, np.int64)
    ascii_ = (data > 32) & (data < 127)
    after = ascii_ | (data == 0xC3)
    before = ascii_.copy()
    before[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80)
    at = np.flatnonzero(data[1:-1] == 32) + 1
    return at[before[at - 1] & after[at + 1]]


class WordEncoder:
    """Encodes byte arrays of texts with one tokenizer file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts_marks = self._parts_marks()
        self.forget()

    def _parts_marks(self) -> bool:
        """Whether the tokenizer always parts a letter from the mark after it."""
        def ids(text: str) -> list[int]:
            return self.tokenizer.encode(text, add_special_tokens=False).ids

        marks = [chr(m) for m in np.flatnonzero(MARKS)]
        return all(ids(f" {w}{m}{m}") == ids(f" {w}") + ids(m + m) and ids(f" {w}{m}s") == ids(f" {w}") + ids(f"{m}s")
                   for w in ("a", "the", "Etc", "www", "Mr") for m in marks)

    def _with_added(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The texts that hold an added token."""
        raw, found = data.tobytes(), set()
        for token in self.added:
            at = raw.find(token)
            while at >= 0:
                text = int(np.searchsorted(offsets, at, side="right")) - 1
                found.add(text)
                at = raw.find(token, int(offsets[text + 1]))
        return np.array(sorted(found), np.int64)

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.start = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        count = np.fromiter(map(len, found), np.int64, len(found))
        start = np.cumsum(count) - count + len(self.ids)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(count.sum()))])
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.start = np.insert(self.start, at, start)
        self.count = np.insert(self.count, at, count)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and where each text's ids begin (one more than texts)."""
        begins = np.zeros(len(data) + 1, bool)
        begins[_cuts(data)] = True
        begins[offsets[:-1]] = True
        if self.parts_marks:
            begins[1:-1] |= MARKS[data[1:]] & LETTERS[data[:-1]]
        for text in self._with_added(data, offsets):
            begins[offsets[text] + 1 : offsets[text + 1]] = False
        start = np.flatnonzero(begins[:-1])
        end = np.append(start[1:], len(data))[: len(start)]
        which, hashes = pd.factorize(SpanHashes(data).of(start, end))
        if len(self.known) + len(hashes) > REMEMBERED_WORDS:
            self.forget()
        at = np.searchsorted(self.known, hashes)
        known = at < len(self.known)
        known[known] = self.known[at[known]] == hashes[known]
        new = np.flatnonzero(~known)
        if len(new):
            new = new[np.argsort(hashes[new])]
            first = np.zeros(len(hashes), np.int64)
            first[which[::-1]] = np.arange(len(which))[::-1]
            raw = data.tobytes()
            spans = zip(start[first[new]].tolist(), end[first[new]].tolist(), strict=True)
            self.learn(hashes[new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
            at = np.searchsorted(self.known, hashes)
        at = at[which]
        count = self.count[at]
        ids = self.ids[ragged(self.start[at], count)]
        before = np.append(0, np.cumsum(count))
        return ids, before[np.searchsorted(start, offsets)]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's own encoder for a tokenizer file."""
    return WordEncoder(path)


def encode_column(column: pa.Array, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a column of texts, ``end_id`` after each, and where each text's begin."""
    data, offsets = joined(column)
    ids, at = encoder(path).encode(data, offsets)
    closed = np.insert(ids, at[1:], np.uint32(end_id))
    return closed, at + np.arange(len(at))
