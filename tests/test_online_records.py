"""Online records: typing-free text extraction and the quarantine."""

from __future__ import annotations

import datetime as dt
import json

from tiendalake.plans import layers

TS = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def test_records_keep_their_text_and_bad_ones_are_quarantined(spark):
    # Made-up records: numbers, quoted zeros, nulls, extra keys, a truncated
    # record and a JSON value that is not an object.
    records = [
        json.dumps({"VentaID": 5, "Factura": "F1", "Estado": "007", "Cupon": "X", "FechaOrden": None}),
        '{\n  "VentaID": "12",\n  "Factura": " f2 "\n}',
        '{"VentaID": 7, "Factura": "F3", "ClienteCode": "10',
        "[1, 2]",
        json.dumps({"VentaID": 8, "Factura": "F4", "Notas": {"a": 1}}),
    ]
    online = spark.createDataFrame([("landing/compras/Online_1.json", TS, r) for r in records],
                                   "file_path string, landed_at timestamp, record string")
    rows = layers.online_order_rows(online).orderBy("factura").collect()
    assert [(r.venta_id, r.factura, r.estado, r.fecha_orden, r.tipo_compra, r.subtotal) for r in rows] == [
        ("12", " f2 ", None, None, "Online", None),
        ("5", "F1", "007", None, "Online", None),
        ("8", "F4", None, None, "Online", None),
    ]
    bad = layers.online_records_quarantine(online).collect()
    assert sorted(r.record for r in bad) == sorted([records[2], records[3]])
    assert len(rows) + len(bad) == len(records)
