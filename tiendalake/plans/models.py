"""Predictive jobs on Spark ML: cancellation risk, ship time, product
category, customer segments and demand forecasts.

Features are built with DataFrame expressions, categorical attributes are
indexed and one-hot encoded inside a Spark ML pipeline, and models train and
score distributed.  Only attributes known when an order is placed are used.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    OneHotEncoder,
    RegexTokenizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import columns as C
from ..session import saved_table

TRAIN_BEFORE = _dt.date(2025, 1, 1)
ORDER_FEATURES = ["tipo_compra", "metodo_pago", "departamento", "vendedor", "tipo_cliente",
                  "tipo_documento", "mes"]


def _category(c: str):
    """A text attribute as a category: case and surrounding whitespace (tabs
    included) ignored, NULL its own category."""
    return F.coalesce(F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", "")), F.lit("∅"))


def _order_attributes(silver_orders: DataFrame) -> DataFrame:
    """Order-time attributes as categories."""
    df = silver_orders.withColumn("mes", F.date_format("fecha_orden", "MM"))
    return df.withColumns({c: _category(c) for c in ORDER_FEATURES})


def _categorical_stages(cols: list[str]) -> list:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cols]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in cols], outputCols=[f"{c}_v" for c in cols],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in cols], outputCol="features")
    return [*idx, enc, vec]


# Attributes with cancellation signal.  The seller and the customer and
# document types are known at ordering too, but their many sparse categories
# only add variance to the fit.
CANCEL_FEATURES = ["tipo_compra", "metodo_pago", "departamento", "mes"]


def cancellation_model(silver_orders: DataFrame, train_before: _dt.date = TRAIN_BEFORE,
                       features: list[str] = CANCEL_FEATURES) -> DataFrame:
    """Probability that each order placed from ``train_before`` on ends cancelled.

    A logistic regression over one-hot order-time attributes learns from
    labelled orders (cancelled 1, delivered 0) placed before ``train_before``.
    """
    orders = _order_attributes(
        silver_orders.where(F.col("fecha_orden").isNotNull() & F.col("factura").isNotNull())
    )
    label = F.when(F.col("estado") == "Cancelado", 1.0).when(F.col("estado") == "Entregado", 0.0)
    train = orders.where(F.col("fecha_orden") < F.lit(train_before)).withColumn("label", label).where(
        F.col("label").isNotNull()
    )
    pipe = Pipeline(stages=[*_categorical_stages(features), LogisticRegression(maxIter=100, regParam=0.01)])
    model = pipe.fit(train)
    scored = model.transform(orders.where(F.col("fecha_orden") >= F.lit(train_before)))
    return scored.select("factura", "venta_id", vector_to_array("probability")[1].alias("p_cancel"))


SHIP_FEATURES = ["tipo_compra", "departamento", "metodo_pago", "mes"]


def ship_time_model(silver_orders: DataFrame, train_before: _dt.date = TRAIN_BEFORE) -> DataFrame:
    """Predicted days from order to shipment for delivered orders placed from
    ``train_before`` on, learned by gradient-boosted trees on order-time
    attributes of earlier delivered orders.

    Sellers are many and grow with the chain, so a seller enters as the mean
    ship days of their earlier orders, drawn towards the overall mean while
    those are few.
    """
    rows = silver_orders.where(
        (F.col("estado") == "Entregado") & F.col("fecha_orden").isNotNull() & F.col("fecha_envio").isNotNull()
        & (F.col("fecha_envio") >= F.col("fecha_orden"))
    ).withColumn("label", F.datediff("fecha_envio", "fecha_orden").cast("double"))
    # Learning passes over the orders many times: they are parsed once, and the sellers joined once.
    rows = saved_table(_order_attributes(rows).select(
        "factura", "venta_id", "vendedor", *SHIP_FEATURES, "label",
        (F.col("fecha_orden") < F.lit(train_before)).alias("earlier")), "ship-orders")
    overall = rows.where("earlier").agg(F.avg("label")).first()[0] or 0.0
    sellers = rows.where("earlier").groupBy("vendedor").agg(
        ((F.sum("label") + 20 * F.lit(overall)) / (F.count(F.lit(1)) + 20)).alias("seller_days"))
    rows = saved_table(rows.join(sellers, "vendedor", "left").fillna(overall, ["seller_days"]), "ship-features")

    idx = StringIndexer(inputCols=SHIP_FEATURES, outputCols=[f"{c}_i" for c in SHIP_FEATURES], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[*[f"{c}_i" for c in SHIP_FEATURES], "seller_days"], outputCol="features")
    gbt = GBTRegressor(maxIter=40, maxDepth=4, maxBins=128, lossType="absolute", seed=7)
    model = Pipeline(stages=[idx, vec, gbt]).fit(rows.where("earlier"))
    scored = model.transform(rows.where("not earlier"))
    return scored.select("factura", "venta_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("days_pred"))


def product_category_classifier(lines: DataFrame) -> DataFrame:
    """Category predicted from the product name, for every name of a scoring
    line (odd line id or missing category).

    Training pairs are the distinct (name, category) pairs of even line ids.
    A multinomial naive Bayes model over the name's words predicts one of the
    training categories.
    """
    df = lines.select(
        F.trim("detalle_id").try_cast("bigint").alias("_id"),
        F.lower(C.trim_text("producto")).alias("producto"),
        F.lower(C.trim_text("categoria")).alias("label_text"),
    )
    train = df.where(
        F.col("producto").isNotNull() & F.col("label_text").isNotNull() & (F.col("_id") % 2 == 0)
    ).select("producto", "label_text").distinct()
    score = df.where(((F.col("_id") % 2) == 1) | F.col("label_text").isNull()).where(
        F.col("producto").isNotNull()
    ).select("producto").distinct()
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="label"),
        RegexTokenizer(inputCol="producto", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 20),
        NaiveBayes(modelType="multinomial", smoothing=0.1),
    ])
    model = pipe.fit(train)
    labels = model.stages[0].labels
    label_of = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    return model.transform(score).select("producto", label_of.alias("categoria"))


def customer_segments(gold: DataFrame, as_of: _dt.date = schemas.DEFAULT_AS_OF, k: int = 4,
                      seed: int = 11) -> DataFrame:
    """Customers clustered by recency, frequency and spend (k-means on
    standardized log features), with segment 0..k-1 ordered by mean spend."""
    rfm = gold.where(F.col("cliente_id").isNotNull()).groupBy("cliente_id").agg(
        F.datediff(F.lit(as_of), F.max("fecha_orden")).alias("recency_days"),
        F.countDistinct("factura").alias("frequency"),
        F.coalesce(F.sum("subtotal"), F.lit(0.0)).alias("monetary"),
    ).where(F.col("recency_days").isNotNull())
    feats = rfm.withColumns({
        "_r": F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")),
        "_f": F.log1p(F.col("frequency").cast("double")),
        "_m": F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))),
    })
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="_cluster"),
    ])
    clustered = pipe.fit(feats).transform(feats)
    order = clustered.groupBy("_cluster").agg(F.avg("monetary").alias("_spend"))
    ranked = order.select(
        "_cluster",
        (F.dense_rank().over(Window.orderBy("_spend")) - 1).alias("segment"),
    )
    return clustered.join(F.broadcast(ranked), "_cluster").select(
        "cliente_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int")
    )


def demand_forecast(gold: DataFrame, as_of: _dt.date = schemas.DEFAULT_AS_OF, horizon: int = 4,
                    history: int = 8) -> DataFrame:
    """Weekly units per store and category for the ``horizon`` weeks after the
    as-of week: the mean of the last ``history`` complete weeks (weeks without
    sales count as zero), a level forecast per series."""
    week = F.date_trunc("week", F.col("fecha_orden")).cast("date")
    last_week = F.date_trunc("week", F.lit(as_of)).cast("date")
    weekly = gold.where(F.col("fecha_orden").isNotNull() & (F.col("fecha_orden") <= F.lit(as_of))).groupBy(
        "tienda", "categoria", week.alias("semana")
    ).agg(F.coalesce(F.sum("unidades"), F.lit(0)).alias("units"))
    window_start = F.date_sub(last_week, 7 * history)
    recent = (F.col("semana") >= window_start) & (F.col("semana") < last_week)
    base = weekly.groupBy("tienda", "categoria").agg(
        (F.coalesce(F.sum(F.when(recent, F.col("units"))), F.lit(0)) / history).alias("forecast_units"))
    steps = F.sequence(F.lit(0), F.lit(horizon - 1))
    return base.select(
        "tienda", "categoria", F.explode(steps).alias("_h"), "forecast_units"
    ).select(
        "tienda", "categoria",
        F.date_add(last_week, F.col("_h") * 7 + 7).alias("semana"),
        (F.col("_h") + 1).cast("int").alias("horizon"),
        "forecast_units",
    )
