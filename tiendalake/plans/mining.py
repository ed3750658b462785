"""Graph and basket mining over orders and lines.

Customer ids linked by a shared document number are resolved to one customer
by tying every id to the smallest id of each of its documents and following
those ties: a document shared by many ids gives one tie per id, never a pair
for every two of them.  Frequent product sets come from Spark ML's parallel FP-growth.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators.graphs import connected_components


def linked_nodes(pairs: DataFrame, node: str, link: str) -> DataFrame:
    """The smallest ``node`` reachable through shared ``link`` values, per node.

    ``pairs`` holds (node, link) rows; rows with a NULL in either are ignored.
    Nodes that share a link are tied to the smallest of them, one link per row,
    however many nodes share it.
    """
    pairs = pairs.select(node, link).dropna().distinct()
    first = pairs.groupBy(link).agg(F.min(node).alias("_first"))
    ties = pairs.join(first, link).select(node, "_first")
    found = connected_components(ties, node, "_first").withColumnRenamed("node", node)
    return pairs.select(node).distinct().join(found, node, "left").select(
        node, F.coalesce("component", node).alias("component")
    )


def customer_identity_graph(identity: DataFrame) -> DataFrame:
    """Resolved customer per customer id: the smallest id linked to it through
    chains of shared document numbers, and the number of ids it joins."""
    pairs = identity.select("cliente_id", "num_documento")
    labels = linked_nodes(pairs, "cliente_id", "num_documento")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("int").alias("size"))
    return labels.join(sizes, "component").select(
        F.col("cliente_id").cast("int"), F.col("component").cast("int"), "size"
    )


def baskets(lines: DataFrame) -> DataFrame:
    """One row per invoice (trimmed, upper-cased) with its set of products
    (``producto_id`` trimmed); NULL invoices and products are left out.

    An invoice holds at most its own lines, so each set is bounded by an
    order's size.
    """
    rows = lines.select(
        C.normalize_code("factura").alias("factura"), C.trim_text("producto_id").alias("item")
    ).where(F.col("factura").isNotNull() & F.col("item").isNotNull())
    return rows.groupBy("factura").agg(F.collect_set("item").alias("items"))


def frequent_itemsets(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every product set bought together on at least ``min_support`` of the
    baskets, of any size, with its basket count and support."""
    b = baskets(lines).checkpoint()
    total = b.agg(F.count(F.lit(1))).scalar()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(b)
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("baskets"),
        (F.col("freq") / total).alias("support"),
    )
