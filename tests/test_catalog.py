"""Warehouse tables read by name from the session catalog."""

from __future__ import annotations

import pytest

from tiendalake import schemas
from tiendalake.operators.catalog import NamedTables
from tiendalake.operators.tables import Warehouse
from tiendalake.plans.loads import load_historical

from . import golden


def _stock(tables: NamedTables) -> dict:
    return {r.tabla: (r.n_columns, r.n_rows, r.n_periodos) for r in tables.stock().collect()}


def test_named_tables_follow_every_load(spark, tmp_path):
    landing = golden.write_landing(spark, str(tmp_path / "landing"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    tables = NamedTables(wh, "ventas_prueba")
    tables.create()
    assert _stock(tables)["gold_fact_compras"] == (23, 0, 0) and _stock(tables)[schemas.LOG_TABLE] == (7, 0, None)
    load_historical(wh, landing)
    tables.refresh()
    first = _stock(tables)
    assert first["bronze_compras"] == (16, 9, None) and first["bronze_detalles"] == (11, 8, None)
    assert first["silver_compras"][:2] == (19, 9) and first[schemas.LOG_TABLE][1] == 9
    tables.create()
    assert _stock(tables) == first
    load_historical(wh, landing)
    tables.refresh()
    assert _stock(tables) == first | {schemas.LOG_TABLE: (7, 18, None)}
    by_name = tables.read("gold_fact_compras").select(*wh.read("gold_fact_compras").columns)
    assert by_name.schema == schemas.GOLD_FACT
    assert sorted(map(str, by_name.collect())) == sorted(map(str, wh.read("gold_fact_compras").collect()))


def test_replaced_and_missing_months_follow(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    tables = NamedTables(wh, "ventas_meses", ["silver_compras"])

    def orders(rows):
        cols = {f.name: None for f in schemas.SILVER_ORDERS}
        return spark.createDataFrame([tuple((cols | {"periodo": p, "factura": f}).values()) for p, f in rows], schemas.SILVER_ORDERS)

    wh.overwrite("silver_compras", orders([("202501", "a"), ("202502", "b"), (None, "c")]))
    tables.create()
    wh.replace_partitions("silver_compras", orders([("202503", "d"), ("202502", "e")]), keep=lambda p: p == "202501")
    tables.refresh()
    assert {(r.periodo, r.factura) for r in tables.read("silver_compras").collect()} == {("202501", "a"), ("202502", "e"), ("202503", "d")}


def test_writes_refuse_other_columns_and_types(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    lines = spark.createDataFrame([], schemas.SILVER_LINES)
    for bad in (lines.drop("tienda"), lines.withColumn("extra", lines.tienda), lines.withColumn("detalle_id", lines.tienda)):
        with pytest.raises(ValueError, match="silver_detalles"):
            wh.overwrite("silver_detalles", bad)
    assert wh.current("silver_detalles") is None
