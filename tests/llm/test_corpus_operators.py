"""Corpus operators against brute force, round trips and held-out rows, on made-up texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tiendalake.llm import leaks, lm, minhash, packing, quality, sentences, simhash, suffixes, tokenfiles, tokens, warc
from tiendalake.llm.files import read_range
from tiendalake.llm.texts import joined

WORDS = "river stone cloud green seven maple winter copper silent harbor lantern meadow".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, short, empty and missing texts, odd white space and letters."""
    a, b = prose(1, 120), prose(2, 90)
    texts = [a, b, a, a + " Tail.", prose(3, 40) + " " + b[:300], "", None, "   ", "one", "né \tà\n b", "x " * 3000, prose(4, 200),
             b.upper(), a[:200] + "\n" + b[50:250]]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Further columns, some named as the operators name their own.
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    return df.withColumns({c: F.lit("kept") for c in ("id", "n_removed", "bits", "start", "length")}).repartition(3)


def plain(docs):
    return docs.select("doc_id", "text")


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none, tokenizer = plain(docs).limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    bench = spark.createDataFrame([(1, prose(1, 30))], "item_id bigint, text string")
    for result in (suffixes.without_earlier_text(none, 9), packing.packed_sequences(none, tokenizer), simhash.near_duplicates(none),
                   minhash.edit_fingerprints(none, 4), leaks.benchmark_leaks(none, bench), leaks.benchmark_leaks(docs, bench.limit(0)),
                   sentences.without_repeated_sentences(none), lm.score_texts(none, F.lit(True)), tokenfiles.round_trip(none, tokenizer, 1),
                   warc.round_trip(none.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html")))):
        assert result.count() == 0


def test_earlier_text_matches_brute_force(docs, rows):
    n, first = 20, {}
    texts = {i: (t or "").encode() for i, t in rows}
    for i, t in texts.items():
        for p in range(len(t) - n + 1):
            first.setdefault(t[p : p + n], i)
    got = {r.doc_id: r for r in suffixes.without_earlier_text(docs, n, buckets=3).collect()}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for p in range(len(t) - n + 1):
            if first[t[p : p + n]] < i:
                gone[p : p + n] = b"\1" * n
        kept = bytes(c for c, g in zip(t, gone, strict=True) if not g)
        assert (bytes(got[i].kept), got[i].n_removed) == (kept, sum(gone))
        assert got[i].n_spans == len([x for x in bytes(gone).split(b"\0") if x])


@pytest.mark.parametrize("depth", [3, 8, 20, 50])
def test_suffixes_are_ordered_by_their_first_bytes(depth):
    data = np.random.default_rng(depth).integers(0, 2, 3000).astype(np.uint8)
    data[1000:1400] = data[:400]
    order, rank = suffixes.suffix_order(data, np.arange(len(data) - depth + 1), depth)
    begins = [data[i : i + depth].tobytes() for i in order]
    assert begins == sorted(begins) and sorted(order) == list(range(len(begins)))
    assert all((a == b) == (i == j) for a, b, i, j in zip(begins, begins[1:], rank, rank[1:], strict=False))


def test_nearest_smaller_values():
    values = np.random.default_rng(1).integers(0, 9, 300)
    expected = [max((j for j in range(i) if values[j] < v), default=-1) for i, v in enumerate(values)]
    assert suffixes.previous_smaller(values, 300).tolist() == expected
    for i, (near, right) in enumerate(zip(suffixes.previous_smaller(values, 5), expected, strict=True)):
        assert near == right or max(near, right) < i - 5


def test_packing_is_gapless_exact_and_near_its_bound(docs, rows):
    path, capacity = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 64
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path)
    placed = packing.packed_sequences(docs, path, capacity, end_id=2, keep_ids=True).collect()
    pieces, bins = {}, {}
    for r in placed:
        pieces.setdefault(r.doc_id, []).append((r.piece, r.ids))
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in rows:
        own = sorted(pieces[i])
        assert [x for _, ids in own for x in ids] == [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(len(ids) == capacity for _, ids in own[1:])
    for own in bins.values():
        assert [o for o, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= capacity
    assert len(bins) <= packing.least_bins(np.array([r.length for r in placed]), capacity) + 1


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_added_tokens_in_texts_keep_their_ids(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ["one <|endoftext|> two", "plain words, here", "end<|endoftext|>", "", "<|endoftext|><|endoftext|>Start | bar", "a <|endof", "text|> b"]
    encoder = tokens.WordEncoder(path)
    ids, at = encoder.encode(*joined(pa.array(texts)))
    for i, text in enumerate(texts):
        assert ids[at[i] : at[i + 1]].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_exchange_repacks_several_groups_close_to_the_bound(spark):
    sizes = [random.Random(5).randrange(1, 101) for _ in range(3000)]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(sizes)], "doc_id bigint, length bigint")
    placed = packing.pack(df, 100, group_rows=300).collect()
    bins = Counter()
    for r in placed:
        bins[r.sequence_id] += r.length
    assert len(placed) == len(sizes) and max(bins.values()) <= 100
    assert len(bins) <= 1.01 * packing.least_bins(np.array(sizes), 100) + 1


def test_large_ids_stay_exact_beside_missing_ones(spark):
    ids = [(1 << 60) + 1, None, (1 << 60) + 3, None]
    pieces = spark.createDataFrame([(i, 5) for i in ids], "doc_id bigint, length bigint")
    placed = packing.pack(pieces, 10).collect()
    assert sorted(r.doc_id or 0 for r in placed) == [0, 0, (1 << 60) + 1, (1 << 60) + 3]
    assert len({r.sequence_id for r in placed}) == 2


def test_archives_round_trip_and_refuse_damage(spark, rows):
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a/{i} x", t) for i, t in rows], "page_id bigint, url string, html string")
    first = {}
    for i, t in rows:
        first.setdefault(t or "", i)
    got = {r.page_id: r for r in warc.round_trip(pages).collect()}
    for i, t in rows:
        r, earlier = got[i], first[t or ""]
        assert (r.payload_bytes, r.payload_digest) == (len((t or "").encode()), warc.digest((t or "").encode()))
        assert (r.record_type, r.refers_to) == (("response", None) if earlier == i else ("revisit", earlier))
    at, after = np.array([0, 5, 7, 10]), np.array([10, 7, 9, 20])  # the chain 5, 7, 9 lies within a record
    assert warc.reached(at, after, 20).tolist() == [True, False, False, True]
    with pytest.raises(ValueError):
        warc.reached(at, after, 21)


def test_only_stretches_that_recur_are_put_in_order():
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 256, 4000, np.uint8) for _ in range(50)]
    texts[40][100:170] = texts[7][900:970]
    found = suffixes.recurring(np.concatenate(texts), np.arange(51) * 4000, 50)
    assert [x.tolist() for x in found] == [[7, 40], [7 * 4000 + 900, 40 * 4000 + 100], [7 * 4000 + 970, 40 * 4000 + 170]]
    got = suffixes.repeated(np.concatenate(texts), np.arange(51) * 4000, np.arange(50), 50)
    assert [x.tolist() for x in got] == [[40], [100], [170]]


def test_simhash_groups_match_brute_force(docs, rows):
    def one(text):
        w = (text or "").encode().lower().split()
        if not w:
            return 0
        h = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    bits, root = {i: one(t) for i, t in rows}, {i: i for i, _ in rows}
    for _ in rows:
        for i in bits:
            for j in bits:
                if (bits[i] ^ bits[j]).bit_count() <= 2:
                    root[i] = min(root[i], root[j])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs, 3, 2).collect()}
    assert got == {i: (f"{b:016x}", root[i]) for i, b in bits.items()}


def test_close_pairs_finds_all_fingerprints_two_bits_apart(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(20)]
    all_ = {b ^ m for b in base for m in (0, 1 << 63, 1 << rng.randrange(64), 3 << rng.randrange(62), 7 << rng.randrange(61))}
    signed = {x - (1 << 64) if x >> 63 else x for x in all_}
    got = {(r.bits_a, r.bits_b) for r in simhash.close_pairs(spark.createDataFrame([(x,) for x in signed], "bits bigint"), 2).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}


def test_fingerprints_estimate_shared_shingles(docs, rows):
    def shingles(text):
        w = text.split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}

    texts = {i: t or "" for i, t in rows}
    got = {r.doc_id: r for r in minhash.edit_fingerprints(docs, parts=4).collect()}
    for i, t in texts.items():
        after, half = texts[(i + 1) % len(texts)], len(t) // 2
        edited = t[: len(t) - half] + after[:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(t)
        for near, other in ((got[i].near_edited, edited), (got[i].near_next, after)):
            a, b = shingles(t), shingles(other)
            assert abs(near - len(a & b) / len(a | b)) < 0.15
    assert got[0].fingerprint == got[2].fingerprint != got[1].fingerprint


def test_simhash_joins_pass_nothing_through_the_driver(docs):
    assert "BroadcastExchange" not in str(simhash.near_duplicates(docs)._jdf.queryExecution().executedPlan())


def test_quality_model_ranks_held_out_texts(spark):
    texts = [(i, prose(i, 60) if i % 3 else re.sub(r"\b ", "!! ", prose(i, 60).upper()), int(i % 3 > 0)) for i in range(90)]
    df = spark.createDataFrame([*texts, (90, None, 1), (91, "", None)], "doc_id bigint, text string, quality int")
    # Documents may have columns named as those of the labels.
    named = df.select("doc_id", "text", F.lit("x").alias("label"), F.lit(0).alias("quality"))
    model = quality.learn_quality(named, df.where("doc_id < 60").select("doc_id", "quality"), "quality")
    score = {r.doc_id: r.score for r in quality.quality_scores(df, model).collect()}
    assert all((score[i] >= 0.3) == (good == 1) for i, _, good in texts[60:]) and all(0 <= s <= 1 for s in score.values())
    assert quality.good_documents(df, model).where("doc_id < 90").count() == 60


def test_quality_model_learns_from_every_label(spark):
    # Worth is learnt by comparing all good rows with all poor ones, here side by side in memory.
    rng = np.random.default_rng(2)
    x = rng.normal(0, 0.5, (300, quality.N_FEATURES)).astype(np.float32)
    good = x[:, 0] + rng.normal(0, 0.5, 300) > 0.4
    rows = spark.createDataFrame([(bool(g), r.tobytes()) for g, r in zip(good, x, strict=True)], "good boolean, x binary").repartition(3)
    w = quality.fit_preferences(rows, x.mean(0), penalty=0.05)
    apart = (x[good][:, None] - x[~good]).reshape(-1, quality.N_FEATURES).astype(float)
    slope = apart.T @ (1 / (1 + np.exp(apart @ w))) / len(apart) - 0.05 * w
    assert np.abs(slope).max() < 2e-3 < np.abs(apart.mean(0) / 2).max()


def test_benchmark_items_are_found_exact_and_edited(spark):
    item, other = prose(50, 40), prose(51, 40)
    edited = item.replace("river", "rivr").replace("stone", "stonne")
    texts = [f"{prose(1, 30)} {item} {prose(2, 9)}", f"Word {edited}", item.upper().replace(" ", "\n"), prose(3, 500), item[:60], "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, item), (2, other), (3, ""), (4, None)], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in leaks.benchmark_leaks(df, bench).collect()}
    assert got == {(0, 1), (1, 1), (2, 1)}
    assert {r.doc_id for r in leaks.without_leaks(df, bench).collect()} == {3, 4, 5, 6}


def test_heavily_edited_benchmark_items_are_found(spark):
    # The items, and the damage done to their copies, are made up for the test.
    rng, items = random.Random(3), [prose(100 + i, 25) for i in range(60)]
    copies = [leaks.edited(t.encode(), len(t) // 5, rng).decode() for t in items]
    df = spark.createDataFrame([(i, f"{prose(200 + i, 30)} {t} {prose(300 + i, 30)}") for i, t in enumerate(copies)], "doc_id bigint, text string")
    bench = spark.createDataFrame([*enumerate(items)], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in leaks.benchmark_leaks(df, bench).collect()}
    assert sum((i, i) in got for i in range(len(items))) >= 57


def test_short_benchmark_items_are_found_after_quotes_and_edited(spark):
    # The questions are made up for the test.
    items = [f"What is {w} plus {i}?" for i, w in enumerate(WORDS)] + ["Why?"]
    copies = [f'("{t}")' if i % 2 or len(t) < 5 else "Q" + t[1:] for i, t in enumerate(items)]
    df = spark.createDataFrame([(i, f"{prose(200 + i, 30)} {t} {prose(300 + i, 30)}") for i, t in enumerate(copies)], "doc_id bigint, text string")
    bench = spark.createDataFrame([*enumerate(items)], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in leaks.benchmark_leaks(df, bench).collect()}
    assert all((i, i) in got for i in range(len(items)))


def test_token_files_round_trip_and_refuse_damage(spark, docs, rows, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path)
    blocks = tokenfiles.write_token_files(docs, path, 1, str(tmp_path))
    got, start = {r.id: r for r in tokenfiles.read_token_files(blocks).collect()}, 0
    for i, t in rows:
        assert (got[i].start, got[i].tokens) == (start, [*whole.encode(t or "", add_special_tokens=False).ids, 1])
        start += len(got[i].tokens)
    digests = tokenfiles.read_token_files(blocks, digests=True)
    assert str(digests._jdf.queryExecution().executedPlan()).count("MapInArrow") == 1
    assert {r.id: (r.start, r.n_tokens, r.ids_crc32) for r in digests.collect()} == {
        i: (r.start, len(r.tokens), zlib.crc32(struct.pack(f"<{len(r.tokens)}I", *r.tokens))) for i, r in got.items()}
    name = blocks.first().file
    data = bytearray(read_range(str(tmp_path), name))
    data[-1] ^= 1
    (tmp_path / name).write_bytes(data)
    with pytest.raises(Exception, match="damaged"):
        tokenfiles.read_token_files(blocks).collect()


def test_repeated_sentences_go_and_their_first_place_stays(spark):
    shared = "The copper lantern hung over the silent harbor. Seven maple trees stood in the green winter meadow."
    texts = [f"First words here. {shared} Own end.", f"{prose(8, 12)}. {shared} Another end.", shared.replace(" ", "\n", 3), "Short.", None,
             f"{shared} {shared}"]
    df = spark.createDataFrame([*enumerate(texts), (9, "Short."), (None, shared)], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in sentences.without_repeated_sentences(df, min_words=12).collect()}
    assert got[0] == texts[0] and got[3] == got[9] == "Short." and got[4] is None and got[None] == shared
    assert "copper lantern hung" not in got[1] and got[1].endswith("Another end.") and "copper" not in got[2] and "copper" not in got[5]


def test_rows_without_an_id_lose_their_own_repeats_only(spark):
    # Made-up rows without ids: each repeats a passage of its own; columns named as the operator names its own.
    texts = [" ".join(f"Row {i} tells of {w} number {i} and {w}." for w in WORDS[:6]) for i in range(2000)]
    docs = spark.createDataFrame([(None, f"{t}\n{t}") for t in texts], "doc_id bigint, text string").withColumns(
        {c: F.lit("kept") for c in ("_id", "_mark", "_kept", "spans")})
    left = sentences.without_repeated_sentences(docs).collect()
    assert sorted(r.text.strip() for r in left) == sorted(texts) and {r._id for r in left} == {"kept"}


def test_short_common_lines_stay(spark):
    # Made-up code, answers and a table; only the long passage is repeated text.
    passage = " ".join(f"The {w} lies beside the old {v}." for w, v in zip(WORDS, reversed(WORDS), strict=True))
    pairs = [("if a:\n}\n}\n}\ncall(a)", "for x:\n}\n}\n}\nstop(x)"), ("We met. OK. Yes. No. Then rain.", "He said. OK. Yes. No. Bye."),
             ("| - |\n" * 30 + "left", "right\n" + "| - |\n" * 30)]
    texts = [t for pair in pairs for t in pair] + [f"First. {passage}", f"Second one. {passage}"]
    left = sentences.without_repeated_sentences(spark.createDataFrame(enumerate(texts), "doc_id int, text string"))
    got = {r.doc_id: r.text for r in left.collect()}
    assert [got[i] for i in range(7)] == texts[:7]
    assert got[7].strip() == "Second one."


def test_last_sentences_of_a_repeated_passage_go_too(spark):
    long, short = f"{' '.join(WORDS * 2)} end.", f"{' '.join(reversed(WORDS))} close."
    df = spark.createDataFrame([(0, f"{long} {short} One way on."), (1, f"Before it. {long} {short} {prose(5, 30)}.")], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in sentences.without_repeated_sentences(df, min_words=20).collect()}
    assert got[0].startswith(long) and long not in got[1] and short not in got[1] and got[1].startswith("Before it.")


def test_three_short_sentences_that_repeat_go(spark):
    shared = "The river ran silent. A copper lantern hung there. Nobody came by."
    df = spark.createDataFrame([(0, f"He said so. {shared} Then rain."), (1, f"She wrote this. {shared} Later snow.")], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in sentences.without_repeated_sentences(df, min_words=20).collect()}
    assert shared in got[0] and got[1].split() == "She wrote this. Later snow.".split()


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_model_matches_its_formula(docs, rows, order):
    def tokens(text):
        return ["<start>", *[w.decode() for w in (text or "").encode().lower().split()], "</end>"]

    grams = Counter()
    for i, t in rows:
        own = tokens(t) if i % 4 else []
        grams.update(tuple(own[k : k + n]) for n in range(1, order + 1) for k in range(len(own) - n + 1))
    total = sum(c for g, c in grams.items() if len(g) == 1) - grams[("<start>",)]
    types = sum(len(g) == 1 for g in grams) - 1
    got = {r.doc_id: r for r in lm.score_texts(docs, F.col("doc_id") % 4 != 0, order, unseen=3.0, buckets=5).collect()}
    for i, t in rows:
        own, base, score = tokens(t), 0.0, 0.0
        for k in range(1, len(own)):
            p = (grams[(own[k],)] + 1) / (total + types + 1)
            base += math.log10(p)
            for n in range(2, min(order, k + 1) + 1):
                p = (grams[tuple(own[k - n + 1 : k + 1])] + 3 * p) / (grams[tuple(own[k - n + 1 : k])] + 3)
            score += math.log10(p)
        assert (got[i].n_tokens, got[i].train_tokens) == (len(own) - 1, total)
        assert got[i].base_score == pytest.approx(base) and got[i].score == pytest.approx(score)
