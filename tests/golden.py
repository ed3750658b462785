"""A small hand-made landing with known results, written as landing tables.

Every value is made up for the tests.  Spaces inside values are deliberate;
``None`` is an empty field.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import SparkSession

UTC = dt.timezone.utc
LANDED = dt.datetime(2025, 6, 16, 8, 0, tzinfo=UTC)

STORE_COLUMNS = ["VentaID", "Factura", "Fecha_Orden", "Fecha_Entrega", "Fecha_Envio", "Estado",
                 "Cliente_Code", "Tipo_Cliente", "Nombres", "Apellidos", "Vendedor", "Departamento",
                 "Metodo_Pago", "Subtotal"]
LINE_COLUMNS = ["Detalle_ID", "Factura", "Num_Tracking", "Categoria", "Subcategoria", "Producto_ID",
                "Producto", "Unidades", "Precio_Unitario", "Oferta_ID"]

STORE_ROWS = [
    ["1", " f000001 ", "2025-06-13", None, None, "1", "11-12345", " persona ", " ana maría ", "DE LA TORRE",
     " V1 ", " Norte ", " Efectivo ", "25.00"],
    ["2", "F000002", "2025-06-12", None, None, "3", "12-10123456789", "empresa", "luis-miguel", "rojas",
     "V1", "Norte", "Tarjeta", "7.50"],
    ["3", "F000003", "2025-06-01", None, None, "2", "13-20123456789", "empresa", "EVA", "paz",
     "V2", "Sur", "Tarjeta", "100.00"],
    ["4", "F000004", "2025-03-31", "02/04/2025", "31-03-25", "5", "14-87654321", "persona", "raúl", None,
     "V2", "Sur", "Efectivo", "40.00"],
]

ONLINE_RECORDS = [
    {"VentaID": 5, "Factura": "F000005", "FechaOrden": "2025-06-09", "Estado": 1, "ClienteCode": "15-123456789",
     "FechaEntrega": None, "FechaEnvio": None, "TipoCliente": "persona", "Nombres": "sol", "Apellidos": "vega",
     "Vendedor": "Web", "Departamento": "Norte", "MetodoPago": "Tarjeta"},
    {"VentaID": 6, "Factura": "F000006", "FechaOrden": "2025-06-08", "Estado": 3, "ClienteCode": "16-30123456789"},
    {"VentaID": 7, "Factura": "F000007", "FechaOrden": "2025-04-01", "Estado": 4, "ClienteCode": "17-"},
    {"VentaID": 8, "Factura": "F000008", "FechaOrden": "2025-05-20", "Estado": 9, "ClienteCode": "18-42-x"},
    {"VentaID": 9, "Factura": "F000009", "FechaOrden": "2025-07-01", "Estado": 1, "ClienteCode": None},
]

LINE_ROWS = [
    ("Centro.csv", ["1", "F000001", "T1", " Hogar ", "Cocina", "P1", " Taza ", "2", "10.50", None]),
    ("Centro.csv", ["2", "f000001", "T2", "Hogar", "Cocina", "P2", "Plato", "1", "4.00", "7"]),
    ("Centro.csv", ["3", "F000002", "T3", "Oficina", "Papel", "P3", "Bloc", "3", "2.50", None]),
    ("Centro.csv", ["4", "F000004", "T4", "Hogar", "Luz", "P4", "Foco", "5", "8.00", None]),
    ("Plaza Sur.v2.csv", ["5", "F000003", "T5", "Oficina", "Mueble", "P5", "Silla", "1", "100.00", None]),
    ("Plaza Sur.v2.csv", ["6", "F000007", "T6", "Hogar", "Luz", "P4", "Foco", None, "8.00", None]),
    ("Plaza Sur.v2.csv", ["7", "F000008", "T7", "Oficina", "Papel", "P3", "Bloc", "4", "2.50", "2"]),
    ("Plaza Sur.v2.csv", ["8", "F999999", "T8", "Hogar", "Cocina", "P1", "Taza", "1", "10.50", None]),
]


def write_landing(spark: SparkSession, folder: str, store_rows=None, online_records=None,
                  line_rows=None, landed_at: dt.datetime = LANDED, log_rows=()) -> str:
    """Writes the five landing tables of a landing folder and returns it."""
    store_rows = STORE_ROWS if store_rows is None else store_rows
    online_records = ONLINE_RECORDS if online_records is None else online_records
    line_rows = LINE_ROWS if line_rows is None else line_rows
    os.makedirs(folder, exist_ok=True)

    def save(df, name):
        df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"{name}.parquet"))

    store_schema = ", ".join(f"{c} STRING" for c in STORE_COLUMNS) + ", landed_at TIMESTAMP"
    save(spark.createDataFrame([r + [landed_at] for r in store_rows], store_schema), "store_orders")
    online = [(f"landing/compras/Online_{landed_at:%Y%m%d}.json", landed_at,
               r if isinstance(r, str) else json.dumps(r, ensure_ascii=False)) for r in online_records]
    save(spark.createDataFrame(online, "file_path STRING, landed_at TIMESTAMP, record STRING"), "online_orders")
    line_schema = ", ".join(f"{c} STRING" for c in LINE_COLUMNS) + ", file_path STRING, landed_at TIMESTAMP"
    lines = [r + [f"landing/detalles/{f}", landed_at] for f, r in line_rows]
    save(spark.createDataFrame(lines, line_schema), "order_lines")
    save(spark.createDataFrame(list(log_rows), "id BIGINT, tabla STRING, columna STRING, regla STRING, "
                               "cumple BOOLEAN, detalle STRING, fecha_validacion TIMESTAMP"), "quality_log")
    save(spark.createDataFrame([], "request_id BIGINT, tipo_carga STRING, fecha_carga STRING, "
                               "requested_at TIMESTAMP, origen STRING"), "load_requests")
    return folder
