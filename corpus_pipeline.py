"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)``,
works on all that the step before it kept, and returns the rows it keeps with
the columns of ``documents``; the last returns the place of every piece in the
training sequences.  ``run`` applies them to the folder's documents and writes
every intermediate result to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiendalake.llm import queries as q
from tiendalake.llm.leaks import without_leaks
from tiendalake.llm.packing import packed_sequences
from tiendalake.llm.quality import good_documents
from tiendalake.llm.sentences import without_repeated_sentences
from tiendalake.llm.simhash import near_duplicates
from tiendalake.session import saved_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model doesn't reject."""
    return good_documents(docs, q.quality_model(spark, folder), least=0.3)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicate documents, the one with the smallest id;
    documents without an id can't be told apart and stay."""
    groups = near_duplicates(docs, shingle_words=3, max_bits=2)
    first = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns).unionByName(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one holds."""
    cut = without_repeated_sentences(docs, min_words=20)
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("bigint"))
                          .otherwise(F.col("n_chars"))).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, q.table(spark, folder, "benchmark"), similarity=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return packed_sequences(docs, q.tokenizer_file("byte_bpe_50k.json"), 1024, end_id=2)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = q.table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved_table(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
