"""Table schemas, header rename maps and label tables of the sales load.

Table, column and label names are the load's published output and stay in
Spanish; the code around them is English.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

UTC = _dt.timezone.utc

# Default as-of date of a load and the fixed load time used for repeatable runs.
DEFAULT_AS_OF = _dt.date(2025, 6, 16)
DEFAULT_NOW = _dt.datetime(2025, 6, 17, 0, 0, 0, tzinfo=UTC)

# Load modes accepted by the load jobs.
LOAD_MODES = ("Historico", "Incremental")

# Channel tags written to tipo_compra.
CHANNEL_STORE = "Presencial"
CHANNEL_ONLINE = "Online"

# In-store CSV header -> bronze column.
STORE_ORDER_RENAMES = {
    "VentaID": "venta_id",
    "Factura": "factura",
    "Fecha_Orden": "fecha_orden",
    "Fecha_Entrega": "fecha_entrega",
    "Fecha_Envio": "fecha_envio",
    "Estado": "estado",
    "Cliente_Code": "cliente_code",
    "Tipo_Cliente": "tipo_cliente",
    "Nombres": "nombres",
    "Apellidos": "apellidos",
    "Vendedor": "vendedor",
    "Departamento": "departamento",
    "Metodo_Pago": "metodo_pago",
    "Subtotal": "subtotal",
}

# Online JSON key -> bronze column.  Online records carry no subtotal.
ONLINE_ORDER_RENAMES = {
    "VentaID": "venta_id",
    "Factura": "factura",
    "FechaOrden": "fecha_orden",
    "FechaEntrega": "fecha_entrega",
    "FechaEnvio": "fecha_envio",
    "Estado": "estado",
    "ClienteCode": "cliente_code",
    "TipoCliente": "tipo_cliente",
    "Nombres": "nombres",
    "Apellidos": "apellidos",
    "Vendedor": "vendedor",
    "Departamento": "departamento",
    "MetodoPago": "metodo_pago",
}

# Store line-file header -> bronze column.  Producto_ID is dropped in bronze.
LINE_RENAMES = {
    "Detalle_ID": "detalle_id",
    "Factura": "factura",
    "Num_Tracking": "num_tracking",
    "Categoria": "categoria",
    "Subcategoria": "subcategoria",
    "Producto_ID": "producto_id",
    "Producto": "producto",
    "Unidades": "unidades",
    "Precio_Unitario": "precio_unitario",
    "Oferta_ID": "oferta_id",
}
LINE_DROPPED = ("producto_id",)

# Order status code -> label; any other value, NULL included, is the default.
STATUS_LABELS = {
    1: "Creado",
    2: "En Curso",
    3: "Programado",
    4: "Cancelado",
    5: "Entregado",
}
STATUS_DEFAULT = "No Definido"

# Statuses whose orders are aged.  "En curso" (lower-case c) never matches the
# decoded "En Curso", so in-progress orders are not aged.
OPEN_STATUSES = ("Creado", "En curso", "Programado")

# Aging buckets: (inclusive upper bound in days, label); above the last bound
# the overflow label applies.
AGING_BUCKETS = ((3, "0-3 dias"), (7, "4-7 dias"))
AGING_OVERFLOW = "más de 8 dias"

# Document number width and document type labels.
DOCUMENT_WIDTH = 8
DOCUMENT_UNKNOWN = "NULL"

# Months before the as-of month that an incremental load refreshes.
LOOKBACK_MONTHS = 2

# Gate verdicts.
VERDICT_PASS = "Validacion Exitosa"
VERDICT_FAIL = "Falla Critica"


_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
}


def struct_of(columns: str) -> T.StructType:
    """A flat schema from ``name TYPE, ...`` text (no session needed)."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


BRONZE_ORDERS = struct_of(
    "venta_id STRING, factura STRING, fecha_orden STRING, fecha_entrega STRING, "
    "fecha_envio STRING, estado STRING, cliente_code STRING, tipo_cliente STRING, "
    "nombres STRING, apellidos STRING, vendedor STRING, departamento STRING, "
    "metodo_pago STRING, subtotal STRING, tipo_compra STRING, fecha_carga TIMESTAMP"
)

BRONZE_LINES = struct_of(
    "detalle_id STRING, factura STRING, num_tracking STRING, categoria STRING, "
    "subcategoria STRING, producto STRING, unidades STRING, precio_unitario STRING, "
    "oferta_id STRING, nombre_archivo STRING, fecha_carga TIMESTAMP"
)

SILVER_ORDERS = struct_of(
    "periodo STRING, venta_id INT, factura STRING, tipo_compra STRING, fecha_orden DATE, "
    "fecha_entrega DATE, fecha_envio DATE, estado STRING, cliente_id INT, "
    "tipo_documento STRING, num_documento STRING, nombre_cliente STRING, "
    "tipo_cliente STRING, vendedor STRING, departamento STRING, metodo_pago STRING, "
    "dias_abierto INT, grupo_dias_abierto STRING, fecha_carga DATE"
)

SILVER_LINES = struct_of(
    "detalle_id INT, factura STRING, tienda STRING, oferta_id INT, categoria STRING, "
    "subcategoria STRING, producto STRING, unidades INT, subtotal DOUBLE, "
    "fecha_carga TIMESTAMP"
)

GOLD_FACT = struct_of(
    "periodo STRING, factura STRING, venta_id INT, fecha_orden DATE, fecha_envio DATE, "
    "estado STRING, metodo_pago STRING, grupo_dias_abierto STRING, cliente_id INT, "
    "tipo_documento STRING, num_documento STRING, nombre_cliente STRING, "
    "tipo_cliente STRING, vendedor STRING, departamento STRING, detalle_id INT, "
    "tienda STRING, categoria STRING, subcategoria STRING, producto STRING, "
    "unidades INT, subtotal DOUBLE, fecha_carga TIMESTAMP"
)

QUALITY_LOG = struct_of(
    "id BIGINT, tabla STRING, columna STRING, regla STRING, cumple BOOLEAN, "
    "detalle STRING, fecha_validacion TIMESTAMP"
)

GATE_ROWS = struct_of(
    "id BIGINT, tabla STRING, columna STRING, regla STRING, cumple BOOLEAN, "
    "detalle STRING, fecha_validacion TIMESTAMP, veredicto STRING"
)

# Warehouse table name -> (schema, partition column or None).
TABLES = {
    "bronze_compras": (BRONZE_ORDERS, None),
    "bronze_detalles": (BRONZE_LINES, None),
    "silver_compras": (SILVER_ORDERS, "periodo"),
    "silver_detalles": (SILVER_LINES, None),
    "gold_fact_compras": (GOLD_FACT, "periodo"),
    "silver_detalles_quarantine": (SILVER_LINES, None),
}
LOG_TABLE = "log_calidad_datos"


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
