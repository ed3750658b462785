"""Packing along the curve: every token once, no padding, similar documents together."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tiendalake.llm.curve import hilbert_keys, packed_along_curve


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 5), (3, 3), (4, 2)])
def test_curve_visits_every_cell_in_single_steps(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions)).reshape(dimensions, -1)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(1 << bits * dimensions))
    assert (np.abs(np.diff(cells[:, np.argsort(keys)], axis=1)).sum(0) == 1).all()


def made_up_texts() -> list[tuple]:
    """Two kinds of invented prose, copies, empty, missing and very long texts, NULL and repeated ids."""
    rng = random.Random(3)
    kinds = ["river stone cloud green maple winter".split(), "copper engine valve piston torque gasket".split()]
    rows = [(i, " ".join(rng.choices(kinds[i % 2], k=rng.randrange(5, 60)))) for i in range(120)]
    return rows + [(200 + i, rows[0][1]) for i in range(40)] + [(500, ""), (501, None), (None, "né?"), (None, None), (7, "twice"), (7, "twice"),
                                                                (1 << 60, "long " * 9000)]


def test_every_token_lies_in_one_unpadded_sequence(spark, tokenizer):
    from tokenizers import Tokenizer

    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4).withColumns({c: F.lit(1) for c in ("id", "start", "ids", "_row")})
    pieces = packed_along_curve(docs, tokenizer, 64, end_id=1, keep_ids=True).collect()
    encoder = Tokenizer.from_file(tokenizer)
    want = sorted([*encoder.encode(text or "", add_special_tokens=False).ids, 1] for _, text in rows)
    sequences, parts = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        parts[p.doc_id].append((p.start, p.ids))
        assert p.length == len(p.ids)
    for spans in sequences.values():
        spans.sort()
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        total = sum(n for _, n in spans)
        assert total <= 64 and total & (total - 1) == 0
    whole = [sum((ids for _, ids in sorted(parts[d])), []) for d in parts if d not in (7, None)]
    assert sorted(whole) == sorted([*encoder.encode(t or "", add_special_tokens=False).ids, 1] for d, t in rows if d not in (7, None))
    assert sum(map(len, want)) == sum(p.length for p in pieces)


def test_similar_documents_share_sequences(spark, tokenizer):
    rows = made_up_texts()[:120]
    pieces = packed_along_curve(spark.createDataFrame(rows, "doc_id bigint, text string"), tokenizer, 256).where("start = 0")
    order = [r.doc_id % 2 for r in pieces.orderBy("sequence_id", "offset").collect()]
    assert np.mean(np.diff(order) == 0) > 0.8  # about a half when dealt at random


def test_empty_table_gives_no_rows(spark, tokenizer):
    assert packed_along_curve(spark.createDataFrame([], "doc_id bigint, text string"), tokenizer).count() == 0
