"""Audits, repairs, the quarantine load and the star schema on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tiendalake import schemas
from tiendalake.operators import quality
from tiendalake.operators.identity import numbered
from tiendalake.operators.tables import Warehouse
from tiendalake.plans import audits, layers, loads, star
from tiendalake.sources.landing import Landing

from . import golden

NOW = dt.datetime(2025, 6, 17, tzinfo=dt.timezone.utc)


def fact(spark, rows):
    """Fact rows from ``(periodo, detalle_id, subtotal)``; all else is NULL."""
    empty = dict.fromkeys(schemas.column_names(schemas.GOLD_FACT))
    full = [tuple((empty | {"periodo": p, "detalle_id": d, "subtotal": s, "fecha_carga": NOW}).values()) for p, d, s in rows]
    return spark.createDataFrame(full, schemas.GOLD_FACT)


OLD = [("202501", 1, 5.0), ("202501", 1, 5.0), ("202502", 2, None), (None, 3, 1.0), ("202503", 4, 2.0), ("202504", 5, 1.5)]
NEW = [("202501", 1, 5.0), ("202502", 2, None), (None, 3, 1.0), (None, 3, 1.0), ("202505", 6, 7.0), ("202504", 5, 1.5)]


def test_months_are_compared_as_multisets(spark):
    got = {r[0]: tuple(r)[1:] for r in audits.compare_by_month(fact(spark, OLD), fact(spark, NEW)).collect()}
    for month in {r[0] for r in OLD + NEW}:
        old, new = (Counter(r for r in side if r[0] == month) for side in (OLD, NEW))
        revenue = [sum((r[2] or 0) * n for r, n in side.items()) for side in (old, new)]
        assert got[month] == (old.total(), new.total(), (old - new).total(), (new - old).total(), *revenue)


def test_repair_rewrites_stale_months_only(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.overwrite("gold_fact_compras", fact(spark, OLD))
    later = NOW + dt.timedelta(days=1)
    assert audits.repair_stale_months(wh, fact(spark, NEW), later) == [*["202501", "202503", "202505"], None]
    rows = wh.read("gold_fact_compras").select("periodo", "detalle_id", "subtotal", (F.col("fecha_carga") == F.lit(later)).alias("new")).collect()
    assert Counter(tuple(r)[:3] for r in rows) == Counter(NEW)
    assert {r.periodo for r in rows if not r.new} == {"202502", "202504"}
    version = wh.version("gold_fact_compras")
    assert audits.repair_stale_months(wh, fact(spark, NEW), later) == [] and wh.version("gold_fact_compras") == version


def test_history_keeps_versions_that_last(spark):
    # Made-up orders: a missing value, two rows at one moment, a value that returns, repeated rows.
    rows = [(1, 1, "10", "Ana", None), (1, 1, "10", "Ana", None), (1, 2, None, "Ana", "Sur"), (1, 3, "10", "Bea", "Sur"), (1, 3, "10", "Ana", None),
            (1, 4, "10", "Ana", "Sur"), (2, 5, None, None, None), (2, 6, None, None, None), (None, 1, "9", "x", "x")]
    df = spark.createDataFrame([(c, dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc), n, name, None, place) for c, day, n, name, place in rows],
                               "cliente_id int, landed_at timestamp, num_documento string, nombre_cliente string, tipo_cliente string, departamento string")
    got = audits.customer_history(df).orderBy("cliente_id", "version").collect()
    day = lambda t: t and t.day
    assert [(r.cliente_id, r.version, r.num_documento, r.nombre_cliente, r.departamento, day(r.valid_from), day(r.valid_to)) for r in got] == [
        (1, 1, "10", "Ana", None, 1, 2), (1, 2, "10", "Ana", "Sur", 2, 3), (1, 3, "10", "Bea", "Sur", 3, 4), (1, 4, "10", "Ana", "Sur", 4, None),
        (2, 1, None, None, None, 5, None)]


def test_totals_use_the_latest_versions(spark):
    # Made-up orders and lines: ties, other case, orders without lines, unreadable totals.
    at = [dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]
    orders = [(" f1 ", "10", at[0]), ("F1", "12.5", at[1]), ("F1", "11", at[1]), ("F2", "3,5", at[0]), ("F3", "4", at[0]), ("F4", "6", at[2]), (None, "1", at[0])]
    lines = [(1, "F1", 7.0, at[0]), (1, "F1", 5.0, at[1]), (2, "F1", 7.5, at[0]), (3, "F4", 6.004, at[0]), (4, "F3", 4.0, at[0]), (4, "F9", 4.0, at[0])]
    got = audits.order_total_reconciliation(spark.createDataFrame(orders, "Factura string, Subtotal string, landed_at timestamp"),
                                            spark.createDataFrame(lines, "detalle_id int, factura string, subtotal double, landed_at timestamp"))
    assert [tuple(r) for r in got.collect()] == [("F3", 4.0, 0.0, 0)]


@pytest.mark.parametrize("rows", [0, 1, 5000])
def test_numbers_are_dense_and_in_order(spark, rows):
    df = spark.range(rows).select((F.col("id") * 7919 % 5003).alias("v"), F.lit(1).alias("_n")).unionByName(
        spark.createDataFrame([(None, 1)], "v bigint, _n int")).repartition(5)
    got = numbered(df, "key", ["v"], base=10).orderBy("key").collect()
    assert [r.key for r in got] == list(range(11, rows + 12))
    assert got[0].v is None and [r.v for r in got[1:]] == sorted(r.v for r in got[1:])


def test_star_keeps_its_keys_and_restores_the_fact(spark, tmp_path):
    landing = Landing(spark, golden.write_landing(spark, str(tmp_path / "landing")))
    gold = layers.gold_fact(*layers.silver_from_landing(landing, schemas.DEFAULT_AS_OF, NOW), NOW)
    wh = Warehouse(spark, str(tmp_path / "star"), star.star_tables())
    star.load_star(wh, gold.where("tienda = 'Centro'"), NOW)
    first = {name: {tuple(r) for r in wh.read(name).collect()} for name in star.DIMENSIONS}
    for _ in range(2):
        star.load_star(wh, gold, NOW)
    restored = wh.read(star.FACT_TABLE)
    for name, (key, _) in star.DIMENSIONS.items():
        rows = [tuple(r) for r in wh.read(name).collect()]
        assert first[name] <= set(rows) and sorted(r[0] for r in rows) == list(range(1, len(rows) + 1))
        assert len({r[1:] for r in rows}) == len(rows)
        restored = restored.join(wh.read(name), key)
    columns = [c for c in gold.columns if c != "fecha_carga"]
    assert Counter(map(tuple, restored.select(columns).collect())) == Counter(map(tuple, gold.select(columns).collect()))


def counting(spark, df):
    """``df``, and an accumulator that counts how many of its rows were computed."""
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(counted, df.schema), seen


def test_star_computes_the_fact_once(spark, tmp_path):
    columns = [f for f in schemas.GOLD_FACT.fields if f.name != "fecha_carga"]
    gold = spark.range(5).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in columns])
    gold, seen = counting(spark, gold)
    star.load_star(Warehouse(spark, str(tmp_path / "star"), star.star_tables()), gold, NOW)
    assert seen.value == 5


def test_rows_are_computed_once_to_set_repeats_aside(spark):
    rows = [("a", 1, "x"), ("a", 2, None), ("a", 2, "y"), ("a", 2, "y"), ("b", 1, None), (None, 1, "x"), (None, 1, "x")]
    df, seen = counting(spark, spark.createDataFrame(rows, "k string, t int, v string"))
    rules = [quality.rule_not_null("T", "k", ""), quality.rule_unique("T", "k", "")]
    kept, removed = quality.set_aside(df, rules, "t")
    assert sorted(map(tuple, kept.collect())) == [("a", 2, "y"), ("b", 1, None)]
    assert Counter((r.regla, *json.loads(r.fila).values()) for r in removed.collect()) == Counter([
        ("duplicados", "a", 1, "x"), ("duplicados", "a", 2, None), ("duplicados", "a", 2, "y"), *[("no_null", None, 1, "x")] * 2])
    assert seen.value == len(rows)


def test_faulty_rows_are_set_aside_once(spark, tmp_path):
    # Made-up faults: each of the nine rules is broken, one row breaks two.
    def order(factura, fecha="2025-06-01", envio=None, estado="1", venta="1"):
        return [venta, factura, fecha, None, envio, estado, "1-2", "persona", "a", "b", "V", "N", "E", "1"]

    orders = [order("F000001"), order("F000001"), order("F000001", venta="2"), order(None, None), order("F1"), order("F000002", None),
              order("F000003", estado="5"), order("F000004", envio="01-05-25", estado="5"), order("F000005", envio="02-06-25", estado="5")]
    line = lambda i, f, p="Taza", u="1": ("Centro.csv", [str(i), f, None, None, None, None, p, u, "2.0", None])
    lines = [line(1, "F000001"), line(1, "F000001"), line(2, None), line(3, "F000005", None), line(4, "F000005", u="0"), line(5, "F000005", u="x")]
    root = golden.write_landing(spark, str(tmp_path / "landing"), orders, ['{"VentaID": 1'], lines)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    gates = loads.load_with_quarantine(wh, Landing(spark, root), now=NOW).collect()
    assert len(gates) == 9 and all(r.cumple for r in gates)
    assert sorted((r.factura, r.venta_id, r.detalle_id, r.subtotal) for r in wh.read("gold_fact_compras").fillna(-1.0).collect()) == [
        ("F000001", 2, 1, 2.0), ("F000001", 2, 1, 2.0), ("F000005", 1, 5, -1.0)]
    aside = [(r.tabla, r.regla, json.loads(r.fila)["factura"]) for r in wh.read(loads.SET_ASIDE_TABLE).collect()]
    assert Counter(aside) == Counter([
        ("bronze_compras", "duplicados", "F000001")] * 2 + [
        ("bronze_compras", "no_null", None), ("bronze_compras", "longitud_minima", "F1"), ("bronze_compras", "no_null", "F000002"),
        ("silver_compras", "no_null_si_entregado", "F000003"), ("silver_compras", "fecha_envio>=fecha_orden", "F000004"),
        ("bronze_detalles", "no_null", None), ("bronze_detalles", "no_null", "F000005"), ("silver_detalles", "subtotal>_0", "F000005")])
    assert wh.read("silver_compras").count() + wh.read("silver_detalles").count() + len(aside) == len(orders) + len(lines)
    assert wh.read(loads.ONLINE_QUARANTINE).count() == 1
