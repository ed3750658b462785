"""Products to recommend, learnt from what customers bought.

A customer's next product is expected in the categories they bought from, as
often as they did, and otherwise where everybody buys; within a category it is
the likelier the more buyers a product has.  Under that model the best products
a customer lacks lead either the list of all products or the list of a category
they know, once what they have is struck out.  So only the first open places of
those few lists are looked up, never every product for every customer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators.identity import numbered
from ..session import saved_table

# The chain's overall mix of categories counts as so many purchases of the customer's own.
PRIOR = 100.0
EVERYTHING = ""


def purchases(silver_orders: DataFrame, lines: DataFrame, before: _dt.date | None = None) -> DataFrame:
    """Each ``(cliente_id, producto_id)`` once, with the date of the first such
    order; ``before`` leaves out orders from that date on and undated ones."""
    orders = silver_orders.select("cliente_id", "factura", "fecha_orden").where("cliente_id is not null and factura is not null")
    if before is not None:
        orders = orders.where(F.col("fecha_orden") < F.lit(before))
    items = lines.select(C.normalize_code("factura").alias("factura"), C.trim_text("producto_id").alias("producto_id"))
    return orders.join(items.dropna().distinct(), "factura").groupBy("cliente_id", "producto_id").agg(
        F.min("fecha_orden").alias("desde"))


def product_categories(lines: DataFrame) -> DataFrame:
    """The category that most lines of a product name, case and outer spaces ignored."""
    return lines.select(C.trim_text("producto_id").alias("producto_id"), C.normalize_code("categoria").alias("categoria")).where(
        "producto_id is not null").groupBy("producto_id").agg(F.mode("categoria", True).alias("categoria"))


def product_recommendations(bought: DataFrame, categories: DataFrame, products: int = 10, prior: float = PRIOR) -> DataFrame:
    """The ``products`` likeliest products that each customer lacks, with rank
    and probability; fewer only if the customer has nearly all of them.

    ``bought`` holds distinct (cliente_id, producto_id) rows.  A customer's
    struck-out places are an array of numbers no longer than the catalogue.
    """
    bought = saved_table(bought.select("cliente_id", "producto_id"), "purchases")
    lists = F.array(F.lit(EVERYTHING), F.concat(F.lit("="), F.coalesce("categoria", F.lit(""))))
    sold = bought.groupBy("producto_id").agg(F.count("*").alias("buyers"))
    listed = sold.join(categories, "producto_id", "left").select(
        "producto_id", "buyers", F.explode(lists).alias("lista"), (-F.col("buyers")).alias("_order"))
    placed = numbered(listed, "_number", ["lista", "_order", "producto_id"])
    sizes = placed.groupBy("lista").agg(F.min("_number").alias("_first"), F.sum("buyers").alias("list_buyers"))
    places = saved_table(placed.join(sizes, "lista").select(
        "lista", (F.col("_number") - F.col("_first") + 1).cast("int").alias("place"), "producto_id", "buyers", "list_buyers"),
        "product-places")
    total = places.where(F.col("lista") == EVERYTHING).agg(F.max("list_buyers")).scalar()

    # No open place lies further down than the longest list of purchases reaches: that part of the lists is small.
    most = bought.groupBy("cliente_id").count().agg(F.max("count")).scalar()
    heads = saved_table(places.where(F.col("place") <= most + products), "first-places")
    # One row per purchase is dealt by customer; all later steps group within a customer and stay in place.
    found_in = places.groupBy("producto_id").agg(F.collect_list(F.struct("lista", "place")).alias("_in"))
    had = bought.join(found_in, "producto_id").repartition("cliente_id").select("cliente_id", F.inline("_in")).groupBy(
        "cliente_id", "lista").agg(F.collect_list("place").alias("had"))
    lacking = F.slice(F.array_except(F.sequence(F.lit(1), F.size("had") + products), "had"), 1, products)
    found = had.select("cliente_id", "lista", F.size("had").alias("n"), F.explode(lacking).alias("place")).join(
        heads, ["lista", "place"])
    # A product found in both lists belongs to a category the customer knows: the greater weight is the right one.
    known = F.when(F.col("lista") == EVERYTHING, 0.0).otherwise(F.col("n") / F.col("list_buyers"))
    weighed = found.groupBy("cliente_id", "producto_id").agg(
        F.max(F.col("buyers") * (prior / total + known)).alias("weight"), F.max("n").alias("n"))
    best = Window.partitionBy("cliente_id").orderBy(F.desc("weight"), "producto_id")
    purchased = F.max("n").over(Window.partitionBy("cliente_id"))
    return weighed.select(
        "cliente_id", F.row_number().over(best).alias("rank"), "producto_id", (F.col("weight") / (purchased + prior)).alias("score"),
    ).where(F.col("rank") <= products)
