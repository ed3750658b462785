"""Streaming jobs end with the same rows as their batch counterparts."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tiendalake.operators.tables import latest_per_key
from tiendalake.plans import layers, queries as q
from tiendalake.sources.landing import Landing
from tiendalake.streaming import jobs


def _rows(df, drop=()):
    return sorted(map(tuple, df.drop(*drop).collect()), key=repr)


def test_stream_bronze_matches_batch(spark, landing_small, tmp_path):
    streamed = jobs.stream_bronze_orders(spark, landing_small, str(tmp_path / "o"))
    assert _rows(streamed, ["fecha_carga"]) == _rows(q.bronze_orders(spark, landing_small), ["fecha_carga"])
    quarantined = spark.read.parquet(str(tmp_path / "o" / "online_quarantine"))
    assert quarantined.count() == q.online_records_quarantine(spark, landing_small).count()
    lines = jobs.stream_bronze_lines(spark, landing_small, str(tmp_path / "l"))
    assert _rows(lines, ["fecha_carga"]) == _rows(q.bronze_lines(spark, landing_small), ["fecha_carga"])


def test_stream_restart_adds_nothing(spark, landing_small, tmp_path):
    root = str(tmp_path / "r")
    first = jobs.stream_bronze_lines(spark, landing_small, root).count()
    again = jobs.stream_bronze_lines(spark, landing_small, root).count()
    assert first == again


def test_stream_lines_upsert_keeps_latest_version(spark, landing_small, tmp_path):
    streamed = jobs.stream_lines_upsert(spark, landing_small, str(tmp_path / "u"))
    typed = layers.silver_lines_with_landed_at(layers.landed_lines(Landing(spark, landing_small)))
    expected = latest_per_key(typed.where(F.col("detalle_id").isNotNull()), ["detalle_id"], "landed_at")
    cols = ["detalle_id", "landed_at"]
    assert streamed.select("detalle_id").distinct().count() == streamed.count()
    assert _rows(streamed.select(*cols)) == _rows(expected.select(*cols))


def test_stream_order_status_matches_snapshot(spark, landing_small, tmp_path):
    streamed = jobs.stream_order_status_latest(spark, landing_small, str(tmp_path / "s"))
    snap = q.current_orders_snapshot(spark, landing_small).select(
        "factura_norm", "tipo_compra", "landed_at", "versions")
    assert _rows(streamed.select("factura_norm", "tipo_compra", "landed_at", "versions")) == _rows(snap)


def test_stream_monthly_revenue_matches_batch(spark, landing_small, tmp_path):
    streamed = jobs.stream_monthly_revenue(spark, landing_small, str(tmp_path / "m"))
    batch = q.monthly_sales_by_store(spark, landing_small).select("periodo", "tienda", "lines", "revenue")
    a = {(r.periodo, r.tienda): (r.lines, r.revenue) for r in streamed.collect()}
    b = {(r.periodo, r.tienda): (r.lines, r.revenue) for r in batch.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0]
        assert (a[k][1] is None and b[k][1] is None) or abs(a[k][1] - b[k][1]) < 1e-6


def test_stream_landing_counts_match_batch(spark, landing_small, tmp_path):
    from tiendalake.functions.columns import utc_date

    streamed = {(r.source, r.dia): (r.rows, r.invoices)
                for r in jobs.stream_landing_counts(spark, landing_small, str(tmp_path / "c")).collect()}
    lines = spark.read.parquet(f"{landing_small}/order_lines.parquet")
    exp = lines.groupBy(utc_date("landed_at").alias("dia")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("Factura").alias("inv")).collect()
    for r in exp:
        assert streamed[("order_lines", r.dia)] == (r.rows, r.inv)


def test_stream_quality_counts_match_batch(spark, landing_small, tmp_path):
    from tiendalake.functions.columns import utc_date

    streamed = jobs.stream_quality_counts(spark, landing_small, str(tmp_path / "q"))
    got = {(r.dia, r.columna, r.regla, r.tabla): r.n for r in streamed.collect()}
    orders = layers.landed_orders(Landing(spark, landing_small)).withColumn("dia", utc_date("landed_at"))
    exp = orders.groupBy("dia").agg(F.count_if(F.col("factura").isNull()).alias("n")).collect()
    for r in exp:
        assert got[(r.dia, "factura", "no_null", "bronze_compras")] == r.n


def _deliver(spark, src: str, dst: str, part: int, parts: int = 3) -> None:
    """Copies one landed_at slice of each landing table into ``dst`` as a new
    file, as if that delivery had just arrived."""
    import os

    for name in ("store_orders", "online_orders", "order_lines"):
        df = spark.read.parquet(f"{src}/{name}.parquet")
        bucket = F.ntile(parts).over(Window.orderBy("landed_at"))
        piece = df.withColumn("_p", bucket).where(F.col("_p") == part + 1).drop("_p")
        piece.coalesce(1).write.parquet(os.path.join(dst, f"{name}_{part}.parquet"))


def test_streams_resume_across_deliveries(spark, landing_small, tmp_path):
    arriving = str(tmp_path / "arriving")
    root = str(tmp_path / "state")
    for part in range(3):
        _deliver(spark, landing_small, arriving, part)
        upsert = jobs.stream_lines_upsert(spark, arriving, root)
        status = jobs.stream_order_status_latest(spark, arriving, root)
        counts = jobs.stream_landing_counts(spark, arriving, root)
    typed = layers.silver_lines_with_landed_at(layers.landed_lines(Landing(spark, landing_small)))
    expected = latest_per_key(typed.where(F.col("detalle_id").isNotNull()), ["detalle_id"], "landed_at")
    assert _rows(upsert.select("detalle_id", "landed_at")) == _rows(expected.select("detalle_id", "landed_at"))
    snap = q.current_orders_snapshot(spark, landing_small).select("factura_norm", "tipo_compra", "landed_at", "versions")
    assert _rows(status.select("factura_norm", "tipo_compra", "landed_at", "versions")) == _rows(snap)
    batch_counts = jobs.stream_landing_counts(spark, landing_small, str(tmp_path / "once"))
    assert _rows(counts) == _rows(batch_counts)


def test_order_status_log_folds_without_changing_results(spark, landing_small, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 1)
    arriving = str(tmp_path / "arriving")
    root = str(tmp_path / "state")
    for part in range(3):
        _deliver(spark, landing_small, arriving, part)
        status = jobs.stream_order_status_latest(spark, arriving, root)
    snap = q.current_orders_snapshot(spark, landing_small).select("factura_norm", "tipo_compra", "landed_at", "versions")
    assert _rows(status.select("factura_norm", "tipo_compra", "landed_at", "versions")) == _rows(snap)


def test_live_fact_matches_latest_versions_after_a_restart(spark, landing_small, tmp_path):
    land = Landing(spark, landing_small)

    def latest(df, keys, columns):
        order = Window.partitionBy(*keys).orderBy(F.desc("landed_at"), *[F.desc_nulls_last(c) for c in columns])
        return df.withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")

    orders = layers.landed_orders(land).withColumn("_invoice", F.upper(F.trim("factura"))).where("_invoice is not null")
    lines = layers.silver_lines_with_landed_at(layers.landed_lines(land)).where("detalle_id is not null")
    expected = layers.gold_fact(
        layers.silver_orders(latest(orders, ["_invoice", "tipo_compra"], layers.BRONZE_ORDER_COLUMNS)),
        latest(lines, ["detalle_id"], [c for c in lines.columns if c not in ("landed_at", "fecha_carga")])).drop("fecha_carga")
    for _ in range(2):
        streamed = jobs.stream_gold_fact(spark, landing_small, str(tmp_path / "g"))
        assert _rows(streamed) == _rows(expected)
