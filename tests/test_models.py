"""Held-out quality of the predictive jobs on the sf0.01 sample."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Window
from pyspark.sql import functions as F

from tiendalake.plans import queries as q


def test_cancellation_model_ranks_cancellations(spark, landing):
    so = q.silver_orders(spark, landing)
    scored = q.cancellation_model(spark, landing)
    assert scored.where("p_cancel < 0 or p_cancel > 1").count() == 0
    assert scored.count() == so.where("fecha_orden >= '2025-01-01' and factura is not null").count()
    labels = so.where("fecha_orden >= '2025-01-01' and estado in ('Cancelado', 'Entregado')").select(
        "factura", "venta_id", (F.col("estado") == "Cancelado").cast("double").alias("label")).distinct()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_cancel", labelCol="label").evaluate(
        scored.join(labels, ["factura", "venta_id"]))
    assert auc >= 0.60


def test_ship_time_model_beats_the_mean(spark, landing):
    so = q.silver_orders(spark, landing)
    rows = so.where("estado = 'Entregado' and fecha_orden is not null and fecha_envio >= fecha_orden").withColumn(
        "y", F.datediff("fecha_envio", "fecha_orden"))
    mean = rows.where("fecha_orden < '2025-01-01'").agg(F.avg("y")).first()[0]
    test = rows.where("fecha_orden >= '2025-01-01'").select("factura", "venta_id", "y").distinct()
    pred = q.ship_time_model(spark, landing)
    assert pred.where("days_pred < 0").count() == 0
    mae = pred.join(test, ["factura", "venta_id"]).agg(F.avg(F.abs(F.col("days_pred") - F.col("y")))).first()[0]
    base = test.agg(F.avg(F.abs(F.col("y") - mean))).first()[0]
    assert mae <= 0.95 * base


def test_ship_time_model_parses_the_orders_once(spark, landing_small):
    read = q.ship_time_model(spark, landing_small).inputFiles()
    assert read and not any("orders.parquet" in f for f in read)


def test_category_classifier_matches_majority_label(spark, landing):
    pred = q.product_category_classifier(spark, landing)
    assert pred.select("producto").distinct().count() == pred.count()
    lines = spark.read.parquet(f"{landing}/order_lines.parquet").select(
        F.lower(F.trim("Producto")).alias("producto"), F.lower(F.trim("Categoria")).alias("c")
    ).where("producto is not null and c is not null")
    top = lines.groupBy("producto", "c").count().withColumn(
        "r", F.row_number().over(Window.partitionBy("producto").orderBy(F.desc("count"), "c"))).where("r = 1")
    acc = pred.join(top, "producto").agg(F.avg((F.col("categoria") == F.col("c")).cast("double"))).first()[0]
    assert acc >= 0.90


@pytest.mark.parametrize("name", ["customer_segments", "demand_forecast"])
def test_open_ended_models_cover_their_keys(spark, landing, name):
    df = getattr(q, name)(spark, landing)
    if name == "customer_segments":
        gold_customers = q.gold_fact(spark, landing).where("cliente_id is not null and fecha_orden is not null")
        assert df.count() == gold_customers.select("cliente_id").distinct().count()
        assert df.where("segment < 0 or segment > 3").count() == 0
    else:
        assert df.where("forecast_units < 0").count() == 0
        assert df.groupBy("tienda", "categoria").count().where("count != 4").count() == 0
