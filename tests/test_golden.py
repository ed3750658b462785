"""End-to-end loads over the hand-made golden landing."""

from __future__ import annotations

import copy
import datetime as dt

import pytest

from tiendalake.operators.tables import Warehouse
from tiendalake.plans import layers, loads
from tiendalake.sources.landing import Landing

from . import golden

AS_OF = dt.date(2025, 6, 16)
NOW = dt.datetime(2025, 6, 17, tzinfo=dt.timezone.utc)


@pytest.fixture()
def landing(spark, tmp_path):
    return golden.write_landing(spark, str(tmp_path / "landing"))


def test_silver_orders_derived_columns(spark, landing):
    so = layers.silver_orders(layers.bronze_orders(Landing(spark, landing), NOW), AS_OF)
    got = {r.venta_id: r for r in so.collect()}
    expected = {
        1: ("202506", "Creado", 11, "00012345", "DNI", "Ana María De La Torre", 3, "0-3 dias"),
        2: ("202506", "Programado", 12, "10123456789", "RUC10", "Luis-miguel Rojas", 4, "4-7 dias"),
        3: ("202506", "En Curso", 13, "20123456789", "RUC20", "Eva Paz", None, None),
        4: ("202503", "Entregado", 14, "87654321", "DNI", None, None, None),
        5: ("202506", "Creado", 15, "123456789", "NULL", "Sol Vega", 7, "4-7 dias"),
        6: ("202506", "Programado", 16, "30123456789", "NULL", None, 8, "más de 8 dias"),
        7: ("202504", "Cancelado", 17, "00000000", "DNI", None, None, None),
        8: ("202505", "No Definido", 18, "00000042", "DNI", None, None, None),
        9: ("202507", "Creado", None, None, "NULL", None, -15, "0-3 dias"),
    }
    assert set(got) == set(expected)
    for k, exp in expected.items():
        r = got[k]
        assert (r.periodo, r.estado, r.cliente_id, r.num_documento, r.tipo_documento, r.nombre_cliente,
                r.dias_abierto, r.grupo_dias_abierto) == exp, k
    assert got[1].factura == "F000001" and got[1].vendedor == "V1" and got[1].tipo_cliente == "PERSONA"


def test_historical_then_incremental(spark, landing, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = loads.load_historical(wh, landing, AS_OF, NOW).collect()
    assert len(rows) == 9 and all(r.cumple for r in rows)
    assert [r.id for r in rows] == list(range(1, 10))
    assert {r.veredicto for r in rows} == {"Validacion Exitosa"}
    lines = {r.detalle_id: r for r in wh.read("silver_detalles").collect()}
    assert len(lines) == 8
    gold = {r.detalle_id: r for r in wh.read("gold_fact_compras").collect()}
    assert sorted(gold) == [1, 2, 3, 4, 5, 6, 7]
    assert (gold[1].factura, gold[1].periodo, gold[1].tienda, gold[1].subtotal) == ("F000001", "202506", "Centro", 21.0)
    assert gold[5].tienda == "Plaza Sur" and gold[6].subtotal is None and gold[7].subtotal == 10.0

    # The next day's landing: sale 2 cancelled, sale 8 removed, sale 4 cancelled
    # (before the cutoff), line 1 and 4 re-counted, line 2 removed, line 9 added.
    store = copy.deepcopy(golden.STORE_ROWS)
    store[1][5] = "4"
    store[3][5] = "4"
    online = [r for r in golden.ONLINE_RECORDS if r["VentaID"] != 8]
    lines_in = [(f, list(r)) for f, r in golden.LINE_ROWS if r[0] != "2"]
    for _, r in lines_in:
        if r[0] == "1":
            r[7] = "3"
        if r[0] == "4":
            r[7] = "6"
    lines_in.append(("Centro.csv", ["9", "F000005", "T9", "Hogar", "Cocina", "P9", "Vaso", "1", "5.00", None]))
    landing2 = golden.write_landing(spark, str(tmp_path / "landing2"), store, online, lines_in)
    rows2 = loads.load_incremental(wh, landing2, AS_OF, NOW).collect()
    assert [r.id for r in rows2] == list(range(10, 19)) and all(r.cumple for r in rows2)

    orders = {r.venta_id: r for r in wh.read("silver_compras").collect()}
    assert sorted(orders) == [1, 2, 3, 4, 5, 6, 7, 9]
    assert orders[2].estado == "Cancelado" and orders[2].dias_abierto is None
    assert orders[4].estado == "Entregado"
    lines = {r.detalle_id: r for r in wh.read("silver_detalles").collect()}
    assert sorted(lines) == list(range(1, 10))
    assert lines[1].subtotal == 31.5 and lines[4].subtotal == 48.0 and lines[2].subtotal == 4.0
    gold = {r.detalle_id: r for r in wh.read("gold_fact_compras").collect()}
    assert sorted(gold) == [1, 2, 3, 4, 5, 6, 9]
    assert gold[1].subtotal == 31.5 and gold[4].subtotal == 40.0 and gold[3].estado == "Cancelado"
    assert wh.read_log().count() == 18

    before = {n: sorted(map(tuple, wh.read(n).drop("fecha_carga").collect()), key=repr)
              for n in ("silver_compras", "silver_detalles", "gold_fact_compras")}
    loads.load_incremental(wh, landing2, AS_OF, NOW)
    after = {n: sorted(map(tuple, wh.read(n).drop("fecha_carga").collect()), key=repr) for n in before}
    assert before == after
    assert wh.read_log().count() == 27


FAULTS = {
    1: lambda s, o, l: s[0].__setitem__(1, None),
    2: lambda s, o, l: s[0].__setitem__(1, "F00001"),
    3: lambda s, o, l: s.extend([list(s[0]), list(s[0])]),
    4: lambda s, o, l: s[0].__setitem__(2, None),
    5: lambda s, o, l: l[0][1].__setitem__(1, None),
    6: lambda s, o, l: l[0][1].__setitem__(6, None),
    7: lambda s, o, l: s[3].__setitem__(4, None),
    8: lambda s, o, l: s[3].__setitem__(4, "30-03-25"),
    9: lambda s, o, l: l[0][1].__setitem__(7, "0"),
}


@pytest.mark.parametrize("rule", sorted(FAULTS))
def test_each_fault_breaks_only_its_rule(spark, tmp_path, rule):
    store = copy.deepcopy(golden.STORE_ROWS)
    online = copy.deepcopy(golden.ONLINE_RECORDS)
    lines_in = [(f, list(r)) for f, r in golden.LINE_ROWS]
    FAULTS[rule](store, online, lines_in)
    landing = golden.write_landing(spark, str(tmp_path / "landing"), store, online, lines_in)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = loads.load_historical(wh, landing, AS_OF, NOW).collect()
    failed = [i for i, r in enumerate(rows, start=1) if not r.cumple]
    assert failed == [rule]
    assert rows[rule - 1].detalle.endswith(": 1")
    gate_rows = rows[:6] if rule <= 6 else rows[6:]
    assert {r.veredicto for r in gate_rows} == {"Falla Critica"}
    if rule <= 6:
        assert len(rows) == 6
        assert wh.read("silver_compras").count() == 0
    else:
        assert len(rows) == 9
        assert wh.read("silver_compras").count() > 0
    assert wh.read("gold_fact_compras").count() == 0


@pytest.mark.parametrize("stop_after", ["bronze_compras", "silver_compras", "silver_detalles", "gold_fact_compras"])
def test_stopped_historical_load_reruns_to_the_same_tables(spark, landing, tmp_path, stop_after):
    clean = Warehouse(spark, str(tmp_path / "clean"))
    loads.load_historical(clean, landing, AS_OF, NOW)
    wh = Warehouse(spark, str(tmp_path / "stopped"))
    with pytest.raises(loads.LoadInterrupted):
        loads.load_historical(wh, landing, AS_OF, NOW, stop_after=stop_after)
    loads.load_historical(wh, landing, AS_OF, NOW)
    for name in ("bronze_compras", "bronze_detalles", "silver_compras", "silver_detalles", "gold_fact_compras"):
        a = sorted(map(tuple, clean.read(name).collect()), key=repr)
        b = sorted(map(tuple, wh.read(name).collect()), key=repr)
        assert a == b, name


def test_invalid_request_writes_nothing(spark, landing, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(ValueError):
        loads.run_load(wh, landing, "Full", AS_OF, NOW)
    with pytest.raises(ValueError):
        loads.run_load(wh, landing, "Historico", "2024-02-30", NOW)
    assert wh.current("bronze_compras") is None


def test_incremental_equals_historical_for_same_as_of(spark, landing, tmp_path):
    full = Warehouse(spark, str(tmp_path / "full"))
    loads.load_historical(full, landing, AS_OF, NOW)
    inc = Warehouse(spark, str(tmp_path / "inc"))
    loads.load_historical(inc, landing, AS_OF, NOW)
    loads.load_incremental(inc, landing, AS_OF, NOW)
    a = sorted(map(tuple, full.read("gold_fact_compras").drop("fecha_carga").collect()), key=repr)
    b = sorted(map(tuple, inc.read("gold_fact_compras").drop("fecha_carga").collect()), key=repr)
    assert a == b


def test_current_orders_upsert_equals_one_snapshot(spark, tmp_path):
    from tiendalake.plans import reports

    early = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    store = copy.deepcopy(golden.STORE_ROWS)
    later = copy.deepcopy(golden.STORE_ROWS[:2])
    later[0][5] = "5"
    first = golden.write_landing(spark, str(tmp_path / "l1"), store, golden.ONLINE_RECORDS[:2], [], early)
    second = golden.write_landing(spark, str(tmp_path / "l2"), later, golden.ONLINE_RECORDS[1:3], [])
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for folder in (first, second):
        reports.upsert_current_orders(wh, layers.landed_orders(Landing(spark, folder)))
    both = layers.landed_orders(Landing(spark, first)).unionByName(layers.landed_orders(Landing(spark, second)))
    expected = reports.current_orders_snapshot(both)
    got = wh.read(reports.CURRENT_ORDERS_TABLE)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    row = got.where("factura_norm = 'F000001'").first()
    assert row.estado == "5" and row.versions == 2


def test_publish_log_epochs(spark, tmp_path, monkeypatch):
    from tiendalake.operators import tables

    monkeypatch.setattr(tables, "EPOCH_VERSIONS", 2)
    wh = Warehouse(spark, str(tmp_path / "wh"), {"t": (spark.range(1).selectExpr("id").schema, None)})
    for i in range(5):
        wh.overwrite("t", spark.range(i + 1), tag=f"batch-{i}")
    assert wh.version("t") == 5
    assert wh.read("t").count() == 5
    assert wh.has_tag("t", "batch-4") and not wh.has_tag("t", "batch-9")
    epochs = sorted(p.name for p in (tmp_path / "wh" / "t" / "_published").iterdir() if p.name.startswith("epoch="))
    assert epochs == ["epoch=000000", "epoch=000001", "epoch=000002"]
