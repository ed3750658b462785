"""Delivered CSV and JSON files give the same bronze and gold as the landing
tables holding the same rows."""

from __future__ import annotations

import json
import os

from tiendalake.plans import layers
from tiendalake.sources import files
from tiendalake.sources.landing import Landing

from . import golden


def _csv_line(values, sep):
    return sep.join("" if v is None else v for v in values)


def write_files(root: str, reorder_plaza: bool = True) -> tuple[str, str, str]:
    os.makedirs(os.path.join(root, "compras"), exist_ok=True)
    os.makedirs(os.path.join(root, "detalles"), exist_ok=True)
    csv_path = os.path.join(root, "compras", "Presencial.csv")
    with open(csv_path, "w", encoding="utf-8") as f:
        f.write(";".join(golden.STORE_COLUMNS) + "\n")
        for r in golden.STORE_ROWS:
            f.write(_csv_line(r, ";") + "\n")
    json_path = os.path.join(root, "compras", "Online.json")
    with open(json_path, "w", encoding="utf-8") as f:
        f.write("[\n" + ",\n".join(json.dumps(r, ensure_ascii=False) for r in golden.ONLINE_RECORDS) + "\n]\n")
    by_file: dict[str, list] = {}
    for name, row in golden.LINE_ROWS:
        by_file.setdefault(name, []).append(row)
    for name, rows in by_file.items():
        cols = list(golden.LINE_COLUMNS)
        order = list(range(len(cols)))
        if reorder_plaza and name.startswith("Plaza"):
            order = order[::-1]
        with open(os.path.join(root, "detalles", name), "w", encoding="utf-8") as f:
            f.write("|".join(cols[i] for i in order) + "\n")
            for r in rows:
                f.write(_csv_line([r[i] for i in order], "|") + "\n")
    return csv_path, json_path, os.path.join(root, "detalles")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_files_match_landing_tables(spark, tmp_path):
    csv_path, json_path, folder = write_files(str(tmp_path / "files"))
    landing = golden.write_landing(spark, str(tmp_path / "landing"))
    land = Landing(spark, landing)
    delivered = files.DeliveredFiles(spark, csv_path, json_path, folder)
    assert layers.online_records_quarantine(delivered.online_orders).count() == 0
    orders = layers.bronze_orders(delivered)
    assert _rows(orders) == _rows(layers.bronze_orders(land))
    lines = layers.bronze_lines(delivered)
    assert _rows(lines) == _rows(layers.bronze_lines(land))
    assert {r.nombre_archivo for r in lines.collect()} == {"Centro.csv", "Plaza Sur.v2.csv"}
    gold_files = layers.gold_fact(layers.silver_orders(orders), layers.silver_lines(lines))
    gold_tables = layers.gold_fact(layers.silver_orders(layers.bronze_orders(land)),
                                   layers.silver_lines(layers.bronze_lines(land)))
    assert _rows(gold_files) == _rows(gold_tables)


def test_damaged_json_costs_only_the_damaged_records(spark, tmp_path):
    # Made-up documents: a record cut off, one with broken syntax, text between
    # records, nested objects that begin lines, and a document cut off at its end.
    good = [f'{{"VentaID": {i}.10, "Factura": "F{i:06d}"}}' for i in range(1000)]
    broken = [*good[:500], '{"VentaID": 6, "Fact', *good[500:]]
    (tmp_path / "a b.json").write_text("[\n" + ",\n".join(broken) + "\n]\n", encoding="utf-8")
    (tmp_path / "n.json").write_text(
        '[\n{"Factura": "N1", "Notas": [\n {"Factura": "inner"},\n {"Factura": "inner"}\n]},\n{"Factura": N2},\n???\n'
        '  {\n "VentaID": 12345678901234567890.50,\n "Factura": "N3 } {"\n}, {"Factura": "not first"}, \n{"Factura": "N4"', encoding="utf-8")
    rows = files.scan_json(spark, str(tmp_path)).collect()
    by_file = lambda name, valid: [r for r in rows if r.file_path == name and r.valid == valid]
    assert [r.VentaID for r in by_file("a b.json", True)] == [f"{i}.10" for i in range(1000)]
    assert [r.document for r in by_file("a b.json", False)] == ['{"VentaID": 6, "Fact']
    assert [(r.Factura, r.VentaID) for r in by_file("n.json", True)] == [("N1", None), ("N3 } {", "12345678901234567890.50")]
    assert [r.document for r in by_file("n.json", False)] == ['{"Factura": N2},\n???', '{"Factura": "not first"}, \n{"Factura": "N4"']


def test_delimited_values_arrive_as_written(spark, tmp_path):
    # Made-up values with everything that a delimited file may hold.
    values = ["a;b", 'say ""hi""'.replace('""', '"'), "two\nlines", "cr\r\nlf", "\ttab ", " spaces ", "ñandú", "", None, '"', "x"]
    for name, head in (("one.csv", ["Factura", "Nombres"]), ("two.csv", ["Extra", "Nombres", "Other", "Factura"])):
        lines = [";".join(head)]
        for i, v in enumerate(values):
            cell = {"Factura": f"{name}{i}", "Nombres": "" if v is None else '"' + v.replace('"', '""') + '"'}
            lines.append(";".join(cell.get(c, "x") for c in head))
        (tmp_path / name).write_bytes(("\n".join(lines) + "\n").encode())
    rows = {r.Factura: r for r in files.scan_csv(spark, str(tmp_path), columns=["Nombres", "Factura", "Vendedor"]).collect()}
    assert {k: r.Nombres for k, r in rows.items()} == {f"{n}{i}": v for n in ("one.csv", "two.csv") for i, v in enumerate(values)}
    assert {r.Vendedor for r in rows.values()} == {None} and {r.file_path for r in rows.values()} == {"one.csv", "two.csv"}


def test_line_file_missing_a_column_gives_nulls(spark, tmp_path):
    folder = tmp_path / "detalles"
    folder.mkdir()
    # Made-up store files: the second one has no Oferta_ID column and puts
    # its columns in another order.
    (folder / "Centro.csv").write_text(
        "Detalle_ID|Factura|Num_Tracking|Categoria|Subcategoria|Producto_ID|Producto|Unidades|Precio_Unitario|Oferta_ID\n"
        "1|F1|T1|Hogar|Cocina|P1|Taza|2|10.50|7\n", encoding="utf-8")
    (folder / "Outlet Río+.csv").write_text(
        "Producto|Factura|Detalle_ID|Num_Tracking|Categoria|Subcategoria|Producto_ID|Unidades|Precio_Unitario\n"
        "Plato|F2|2|T2|Hogar|Cocina|P2|1|4.00\n", encoding="utf-8")
    rows = {r.detalle_id: r for r in layers.bronze_lines(files.DeliveredFiles(spark, '', '', str(folder))).collect()}
    assert rows["1"].oferta_id == "7" and rows["1"].producto == "Taza"
    assert rows["2"].oferta_id is None and rows["2"].producto == "Plato" and rows["2"].factura == "F2"
    assert rows["2"].nombre_archivo == "Outlet Río+.csv"
