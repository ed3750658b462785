"""Corpus jobs as functions of ``(spark, folder)``.

The folder holds the tables ``documents`` (doc_id, text), ``pages`` (page_id,
url, html), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality) as
Parquet.  Tokenizer files come from the folder that the environment variable
``TOKENIZER_DIR`` names.  Jobs return one small row per document or page; the
operators they call return texts, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tokenfiles, warc
from .curve import packed_along_curve
from .leaks import benchmark_leaks
from .lm import score_texts
from .minhash import edit_fingerprints
from .packing import packed_sequences
from .quality import QualityModel, learn_quality, quality_scores
from .sentences import without_repeated_sentences
from .simhash import near_duplicates
from .suffixes import without_earlier_text


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remainder(id_column: str, divisor: int) -> F.Column:
    """The remainder of the id's CRC32, which deals documents into folds."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % divisor


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return packed_sequences(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), 1024, end_id=2)


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """The quality model of a corpus; every fifth document, by hash, is held out."""
    labels = table(spark, folder, "labels").where(remainder("doc_id", 5) != 0)
    return learn_quality(table(spark, folder, "documents"), labels, "quality")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out."""
    scores = quality_scores(table(spark, folder, "documents"), quality_model(spark, folder))
    return scores.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that an earlier document holds."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_sentences(docs, min_words=20)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, exact or lightly edited."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"), similarity=0.8)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives say about every page, after writing and reading them."""
    return warc.round_trip(table(spark, folder, "pages"))


def tokens_on_disk(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's tokens, read back from token files."""
    docs, tokenizer = table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json")
    return tokenfiles.round_trip(docs, tokenizer, end_id=1, digests=True).withColumnRenamed("id", "doc_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """MinHash fingerprints of every document and of an edited version of it."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return edit_fingerprints(table(spark, folder, "documents"), parts)


def text_seen_before(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    left = without_earlier_text(table(spark, folder, "documents"), length=50)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; every seventh, by hash, is not learnt from."""
    scores = score_texts(table(spark, folder, "documents"), remainder("doc_id", 7) != 2)
    return scores.withColumn("held_out", remainder("doc_id", 7) == 2)


def neighbouring_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in sequences of 2048 tokens, similar ones together."""
    return packed_along_curve(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), 2048, end_id=1)
