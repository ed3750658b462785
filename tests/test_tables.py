"""Warehouse writes: compaction ranges, merges and partition refresh."""

from __future__ import annotations

from pyspark.sql import functions as F

from tiendalake.operators.tables import Warehouse, merge_upsert, period_before
from tiendalake.plans import queries as q


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_compaction_keeps_rows_and_clusters_ids(spark, landing, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    lines = q.silver_lines(spark, landing)
    for _ in range(3):
        wh.overwrite("silver_detalles", lines)
    before = _rows(wh.read("silver_detalles"))
    wh.compact("silver_detalles", "detalle_id", rows_per_file=5000)
    after = wh.read("silver_detalles")
    assert _rows(after) == before
    ranges = after.groupBy(F.col("_metadata.file_path").alias("f")).agg(
        F.min("detalle_id").alias("lo"), F.max("detalle_id").alias("hi"),
        F.count_if(F.col("detalle_id").isNull()).alias("nulls"), F.count(F.lit(1)).alias("n"),
    ).collect()
    assert len(ranges) == -(-len(before) // 5000)
    with_nulls = [r for r in ranges if r.nulls > 0]
    assert len(with_nulls) <= 1
    spans = sorted((r.lo, r.hi) for r in ranges if r.lo is not None)
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_merge_updates_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (None, "z", 0.0)], "k int, v string, x double")
    source = spark.createDataFrame(
        [(2, "older", 9.0, 1), (2, None, 5.0, 2), (3, "c", 3.0, 1), (3, "c", 3.0, 1)], "k int, v string, x double, t int")
    merged = merge_upsert(target, source, ["k"], "t")
    assert _rows(merged) == _rows(spark.createDataFrame(
        [(1, "a", 1.0), (2, None, 5.0), (3, "c", 3.0), (None, "z", 0.0)], "k int, v string, x double"))


def test_merge_of_keys_that_come_once_deals_no_rows(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "z")], "k int, v string")
    source = spark.createDataFrame([(1, None, 1), (2, "c", 1), (3, "d", 1)], "k int, v string, t int")
    merged = merge_upsert(target, source, ["k"], "t")
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
    assert _rows(merged) == _rows(spark.createDataFrame([(1, None), (2, "c"), (3, "d"), (None, "z")], "k int, v string"))


def test_merge_keeps_one_row_of_a_key_that_is_not_in_the_source(spark):
    target = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (2, "d")], "k int, v string")
    source = spark.createDataFrame([(2, "e", 1)], "k int, v string, t int")
    assert _rows(merge_upsert(target, source, ["k"], "t")) == [(1, "b"), (2, "e")]


def test_partitions_of_many_publications_are_read_in_one_scan(spark, tmp_path):
    schema = "k int, part string"
    wh = Warehouse(spark, str(tmp_path / "wh"), {"t": (spark.createDataFrame([], schema).schema, "part")})
    wh.overwrite("t", spark.createDataFrame([(1, "a"), (2, "b c/d"), (3, None)], schema))
    wh.replace_partitions("t", spark.createDataFrame([(4, "a"), (5, "e")], schema), keep=lambda p: p != "a")
    wh.replace_partitions("t", spark.createDataFrame([(6, None)], schema), keep=lambda p: p is not None)
    again = Warehouse(spark, wh.root, wh.tables).read("t")
    assert _rows(again) == _rows(spark.createDataFrame([(4, "a"), (2, "b c/d"), (5, "e"), (6, None)], schema))
    assert again._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_partition_refresh_keeps_old_months_by_reference(spark, landing_small, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    orders = q.silver_orders(spark, landing_small)
    wh.overwrite("silver_compras", orders)
    first_folders = {f for f, p in wh.current("silver_compras")[1] if p is not None and p < "202504"}
    batch = orders.where("periodo >= '202505'")
    wh.replace_partitions("silver_compras", batch, keep=period_before("202504"))
    entries = wh.current("silver_compras")[1]
    assert {f for f, p in entries if p is not None and p < "202504"} == first_folders
    got = wh.read("silver_compras")
    assert got.where("periodo = '202504'").count() == 0
    assert got.where("periodo is null").count() == 0
    assert _rows(got.where("periodo < '202504'")) == _rows(orders.where("periodo < '202504'"))
    assert _rows(got.where("periodo >= '202505'")) == _rows(batch)


def test_reset_and_views(spark, landing_small, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.overwrite("silver_detalles", q.silver_lines(spark, landing_small))
    wh.register_views()
    assert spark.sql("SELECT count(*) FROM silver_detalles").first()[0] > 0
    wh.reset("silver_detalles")
    assert wh.read("silver_detalles").count() == 0
    assert wh.read("silver_detalles").columns == q.silver_lines(spark, landing_small).columns


def test_digest_from_payload_equals_digest(spark, landing_small):
    from tiendalake.plans import logs

    log = spark.read.parquet(f"{landing_small}/quality_log.parquet")
    direct = {(r.layer, r.fecha_validacion): r.digest for r in logs.failure_digest(log).collect()}
    via = {(r.layer, r.fecha_validacion): r.digest
           for r in logs.failure_digest_from_payload(logs.failure_payloads(log)).collect()}
    assert direct == via and direct
