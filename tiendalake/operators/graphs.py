"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved_table


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)``: the smallest node reachable from each linked node.

    ``links`` holds undirected links between comparable ids; links with a NULL
    end or from a node to itself are ignored, so nodes without a partner are
    absent from the result.  Every round first hangs a node's larger neighbours
    on its smallest one, then its smaller neighbours too.  Chains halve in
    length each round, so a path of n links needs about log2(n) rounds, and no
    round emits more rows than there are links.  Rounds end when the links no
    longer change.  Each round is written to the shared work folder, which
    keeps the lineage one round long.  No side of a join is small for sure, and
    few bytes on disk may stand for many links, so none passes through the driver.
    """
    ends = links.select(F.col(a).alias("u"), F.col(b).alias("v"))
    down = ends.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).distinct()
    down = saved_table(down, "links")
    before = None
    while True:
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        # Larger neighbours move to the smallest node around u.
        large = both.where("v > u").join(smallest.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = saved_table(large.distinct(), "links")
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        # u and its smaller neighbours move to the smallest of them.
        small = large.join(lowest.hint("merge"), "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = saved_table(
            small.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct(), "links"
        )
        now = down.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    roots = down.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return down.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
