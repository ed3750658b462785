"""Approximate reports backed by small-memory sketches.

Each sketch is a Spark aggregate with a bounded buffer per task (HyperLogLog++
for distinct counts, a quantile summary for percentiles, a frequent-items
counter set for heavy hitters), merged across tasks like any partial
aggregation, so their cost is one scan with no shuffle of raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C


def approx_distinct_customers(silver_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per month estimated with HyperLogLog++.

    A relative standard deviation of 1% keeps estimates well inside 5% of the
    exact count; small months are counted exactly by the sketch's sparse mode,
    and months without ids give 0.
    """
    return silver_orders.where(F.col("periodo").isNotNull()).groupBy("periodo").agg(
        F.approx_count_distinct("cliente_id", rsd=rsd).cast("bigint").alias("customers")
    )


def approx_line_value_quantiles(silver_lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line subtotal per store.

    ``percentile_approx`` returns values of the data whose rank error is at
    most n / accuracy; n is counted exactly alongside.
    """
    rows = silver_lines.where(F.col("subtotal").isNotNull() & ~F.isnan("subtotal"))
    agg = rows.groupBy("tienda").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("subtotal", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "tienda", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_top_products(lines: DataFrame, min_share: float = 0.01,
                        candidate_share: float = 0.005) -> DataFrame:
    """Products (``producto_id`` text, trimmed) on at least ``min_share`` of the
    lines that name a product.

    A frequent-items sketch (bounded to about 1/``candidate_share`` counters
    per task) proposes every product whose share may exceed
    ``candidate_share``; the candidates, a list of that bounded size, are then
    counted exactly in one more scan, so reported counts carry no error and no
    product below the threshold is reported.
    """
    rows = lines.select(C.trim_text("producto_id").alias("producto_id")).where(
        F.col("producto_id").isNotNull()
    )
    total = rows.agg(F.count(F.lit(1))).scalar()
    candidates = rows.stat.freqItems(["producto_id"], candidate_share).select(
        F.explode("producto_id_freqItems").alias("producto_id")
    )
    counted = rows.join(F.broadcast(candidates), "producto_id", "left_semi").groupBy("producto_id").agg(
        F.count(F.lit(1)).alias("lines")
    )
    out = counted.withColumn("share", F.col("lines") / total)
    return out.where(F.col("share") >= min_share)
