"""Physical plans: no Python on the row path, pruned scans, pruned partitions."""

from __future__ import annotations

import datetime as dt

from tiendalake.operators import quality
from tiendalake.operators.tables import Warehouse, merge_upsert, period_at_or_after
from tiendalake.plans import layers, loads, queries as q
from tiendalake.session import session_settings
from tiendalake.sources.landing import Landing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_layers_run_without_python_udfs(spark, landing_small):
    for name in ("bronze_orders", "silver_orders", "silver_lines", "gold_fact",
                 "monthly_sales_by_store", "repeat_purchase_gaps", "price_outliers"):
        plan = _plan(getattr(q, name)(spark, landing_small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_gold_reads_only_needed_columns(spark, landing_small):
    plan = _plan(q.gold_fact(spark, landing_small))
    assert "Num_Tracking" not in plan and "Subtotal:" not in plan and "Producto_ID" not in plan


def test_landing_as_of_filter_reaches_the_scan(spark, landing_small):
    df = layers.bronze_lines(Landing(spark, landing_small, dt.date(2025, 1, 31)))
    assert "PushedFilters: [IsNotNull(landed_at), LessThan(landed_at" in _plan(df)


def test_window_read_lists_only_window_partitions(spark, landing_small, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.overwrite("silver_compras", q.silver_orders(spark, landing_small))
    df = wh.read("silver_compras", partitions=period_at_or_after("202504"))
    plan = _plan(df)
    assert "PartitionFilters" in plan
    assert df.where("periodo < '202504'").count() == 0
    assert df.count() == q.silver_orders(spark, landing_small).where("periodo >= '202504' or periodo is null").count()


def test_gate_scans_each_table_once(spark, landing_small):
    # The gate job runs the rules at once and returns their rows, so the plan is taken from the rules.
    land = Landing(spark, landing_small)
    tables = {"bronze_compras": layers.bronze_orders(land), "bronze_detalles": layers.bronze_lines(land)}
    plan = _plan(quality.gate(tables, quality.BRONZE_RULES, land.quality_log()))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for table in ("store_orders.parquet", "online_orders.parquet", "order_lines.parquet"):
        assert plan.count(table) == 1, table


def test_online_records_are_parsed_once(spark, landing_small):
    plan = _plan(q.bronze_orders(spark, landing_small))
    assert plan.count("from_json(") == 1


def test_line_merge_scans_the_landed_lines_once(spark, landing_small):
    landed, _ = loads.typed_lines(Landing(spark, landing_small), dt.datetime(2025, 6, 16))
    table = landed.drop("landed_at").limit(0)
    merged = merge_upsert(spark.createDataFrame([], table.schema), landed, ["detalle_id"], "landed_at")
    assert _plan(merged).count("order_lines.parquet") == 1


def test_fact_refresh_drops_lines_of_older_orders_before_dealing_them(spark, landing_small, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.overwrite("silver_compras", q.silver_orders(spark, landing_small))
    wh.overwrite("silver_detalles", q.silver_lines(spark, landing_small))
    written = []
    monkeypatch.setattr(wh, "replace_partitions", lambda name, batch, rebalance=True, **_: written.append((_plan(batch), rebalance)))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        loads.refresh_gold(wh, dt.date(2025, 6, 16), dt.datetime(2025, 6, 17))
    [(plan, dealt_again)] = written
    assert "might_contain" in plan and not dealt_again
