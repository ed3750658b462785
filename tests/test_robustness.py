"""Results that must not depend on caps, partitioning or reused shuffles."""

from __future__ import annotations

from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from tiendalake import session
from tiendalake.operators.windows import daily_sequence
from tiendalake.plans import models, queries as q, reports
from tiendalake.sources import files, landing


def test_online_records_are_read_strictly_and_as_written(spark):
    # Made-up records; all but the first two are not exactly one JSON object.
    records = ['{"VentaID": 5.10, "Factura": "F1", "Estado": -0.50, "Notas": "say \\"VentaID\\": 7, ok"}',
               '{\n"VentaID": 1e3 ,\n"Estado":2}', '{"VentaID": 1} x', '{"VentaID": 1}{"VentaID": 2}',
               '{"VentaID": 1},{"VentaID": 2}', "{'VentaID': 1}", '{"VentaID": NaN}', '[1]', '5', '', '{"VentaID": 1',
               '{"VentaID": "1"}] trailing', '{"VentaID": 1}]', '{"VentaID": 1}],[', '{"VentaID": 1},']
    df = spark.createDataFrame(list(enumerate(records)), "i int, record string")
    rows = landing.parse_online_records(df).orderBy("i").collect()
    assert [r.valid for r in rows] == [True, True] + [False] * 13
    assert (rows[0].j.VentaID, rows[0].j.Estado, rows[1].j.VentaID, rows[1].j.Estado) == ("5.10", "-0.50", "1e3", "2")


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_sequence_keeps_every_row_with_and_without_reused_shuffles(spark, reuse):
    rows = [(k, d, f"f{i}") for k in (1, 2) for d in range(5) for i in range(k * d)]
    df = spark.createDataFrame(rows, "k int, day int, f string").repartition(7)
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = {(r.k, r.day, r.f): (r.seq, r.prev_day) for r in daily_sequence(df, "k", "day", "f").collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    expected = {}
    for k in (1, 2):
        own = sorted(r for r in rows if r[0] == k)
        expected |= {r: (i + 1, own[i - 1][1] if i else None) for i, r in enumerate(own)}
    assert got == expected


def test_sample_depends_on_the_seed_only(spark, landing_small):
    gold = q.gold_fact(spark, landing_small)

    def sample(df, seed=17):
        rows = reports.sampled_store_revenue(df, 0.2, seed).collect()
        return {(r.tienda, r.periodo): r.sampled_rows for r in rows}

    first = sample(gold)
    assert first == sample(gold.repartition(13))
    assert first != sample(gold, 18)
    assert abs(sum(first.values()) - 0.2 * gold.count()) < 0.03 * gold.count()


def test_wide_line_files_keep_their_last_columns(spark, tmp_path):
    # A made-up delivery with more columns than the table knows.
    names = [f"extra{i}" for i in range(14)] + ["Factura", "Precio_Unitario"]
    (tmp_path / "A.csv").write_text("|".join(names) + "\n" + "|".join(["x"] * 14 + ["F1", "9.5"]) + "\n")
    (tmp_path / "B.csv").write_text("Precio_Unitario|Factura\n1.5|F2\n")
    rows = files.scan_csv_folder(spark, str(tmp_path), columns=["Factura", "Precio_Unitario"]).collect()
    assert {(r.Factura, r.Precio_Unitario) for r in rows} == {("F1", "9.5"), ("F2", "1.5")}


def test_forecast_counts_lines_without_a_category(spark):
    gold = spark.createDataFrame(
        [("A", None, "2025-06-10", 8), ("A", "x", "2025-06-03", 16), ("A", "y", "2024-01-01", 5)],
        "tienda string, categoria string, d string, unidades int").withColumn("fecha_orden", F.to_date("d"))
    got = {r.categoria: r.forecast_units for r in models.demand_forecast(gold).collect()}
    assert got == {None: 1.0, "x": 2.0, "y": 0.0}


def test_work_files_fall_back_to_the_warehouse_folder():
    spark = MagicMock()
    spark.conf.get = {"spark.sql.warehouse.dir": "hdfs://shop/warehouse/"}.get
    assert session.checkpoint_root(spark) == "hdfs://shop/warehouse/_work"
    spark.conf.get = {"spark.checkpoint.dir": "hdfs://shop/work/"}.get
    assert session.checkpoint_root(spark) == "hdfs://shop/work"


def test_failed_load_publishes_rules_and_message(spark, landing_small):
    (row,) = q.load_failure_notice(spark, landing_small).collect()
    assert row.layer == "bronze" and row.n_failed == row.payload.count('"tabla"') == row.digest.count("📌")
