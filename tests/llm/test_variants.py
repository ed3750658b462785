"""Spelling variants against a search that tries every edit."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tiendalake.llm.variants import letter_runs, spelling_variants


def expected(words: Counter) -> dict:
    letters = sorted(set("".join(words)))
    forms, near_counts = {}, {}
    for word in words:
        cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in ["", *letters]}
        near = sorted((w for w in edits - {word} if w in words), key=lambda w: (-words[w], w))
        near_counts[word] = len(near)
        forms[word] = near[0] if near and words[near[0]] >= 2 * words[word] else None
    def root(word):
        return root(forms[word]) if forms[word] else word
    return {w: (forms[w], root(w), n, near_counts[w], words.get(forms[w])) for w, n in words.items()}


def test_variants_match_a_search_of_all_edits(spark):
    # Made-up words: runs of one letter, ties, chains of forms, letters of two bytes.
    rng = random.Random(5)
    words = ["".join(rng.choices("abé", k=rng.randrange(3, 8))) for _ in range(3000)]
    words += ["bottle"] * 40 + ["botle"] * 12 + ["botl"] * 9 + ["botles"] * 5 + ["aaaaa"] * 50 + ["aaaaaa"] * 7
    df = spark.createDataFrame([(w, 1) for w in words] + [(None, 1), ("", 1)], "word string, n int").repartition(3)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(df).collect()}
    assert got == expected(Counter({w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}))
    assert got["botles"][1] == "bottle"
    assert spelling_variants(df.limit(0)).count() == 0


def test_letter_runs_are_maximal_and_lower_only_ascii(spark):
    texts = ["Straße ÉCLAIR x-rayed_HOUSE9mouse", "", None, "abcd", "WORD" * 3000]
    docs = spark.createDataFrame(enumerate(texts), "id int, text string").withColumn("n", F.lit(1))
    upper = dict(zip("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", strict=True))
    want = [(i, "".join(upper.get(c, c) for c in run)) for i, t in enumerate(texts) for run in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(run) >= 5]
    assert sorted((r.id, r.run) for r in letter_runs(docs).collect()) == sorted(want)
