"""The three layers of the sales load as DataFrame builders.

bronze: landed text, renamed, tagged by channel and stamped.
silver: typed, cleaned and enriched orders and lines; no row is dropped.
gold:   the line-level fact, orders joined to their lines on the invoice.

Each builder is a chain of projections over its input (a join for gold), so
Catalyst collapses it into one scan-project stage per table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import columns as C
from ..operators import frames
from ..sources.landing import Landing, parse_online_records

BRONZE_ORDER_COLUMNS = [c for c in schemas.column_names(schemas.BRONZE_ORDERS) if c != "fecha_carga"]
BRONZE_LINE_COLUMNS = [c for c in schemas.column_names(schemas.BRONZE_LINES) if c != "fecha_carga"]


# --------------------------------------------------------------------------- bronze


def store_order_rows(store_orders: DataFrame) -> DataFrame:
    """In-store CSV rows with bronze names, the channel tag and ``landed_at``."""
    df = frames.rename_columns(store_orders, schemas.STORE_ORDER_RENAMES)
    df = frames.tag_source(df, "tipo_compra", schemas.CHANNEL_STORE)
    return df.select(*BRONZE_ORDER_COLUMNS, "landed_at")


def online_order_rows(online_orders: DataFrame, *keep: str) -> DataFrame:
    """Valid online JSON records with bronze names, the channel tag, ``landed_at``
    and the columns named in ``keep``."""
    parsed = parse_online_records(online_orders).where("valid")
    fields = [F.col(f"j.{k}").alias(v) for k, v in schemas.ONLINE_ORDER_RENAMES.items()]
    df = parsed.select(*fields, "landed_at", *keep)
    df = frames.tag_source(df, "tipo_compra", schemas.CHANNEL_ONLINE)
    df = df.withColumn("subtotal", F.lit(None).cast("string"))
    return df.select(*BRONZE_ORDER_COLUMNS, "landed_at", *keep)


def landed_orders(landing: Landing) -> DataFrame:
    """Both channels stacked by name with ``landed_at``; duplicates kept."""
    return frames.union_channels(
        [store_order_rows(landing.store_orders), online_order_rows(landing.online_orders)]
    )


def online_records_quarantine(online_orders: DataFrame) -> DataFrame:
    """Online records that are not one valid JSON object, copied unchanged."""
    return parse_online_records(online_orders).where(~F.col("valid")).select(
        "file_path", "landed_at", "record"
    )


def bronze_orders(landing: Landing, now: _dt.datetime = schemas.DEFAULT_NOW) -> DataFrame:
    """The raw orders table: both channels as text, tagged and stamped."""
    df = landed_orders(landing).drop("landed_at")
    df = frames.stamp_load_time(df, "fecha_carga", now)
    return frames.project_contract(df, schemas.BRONZE_ORDERS)


def landed_lines(landing: Landing) -> DataFrame:
    """Line rows with bronze names, the source file name and ``landed_at``."""
    return landed_lines_from(landing.order_lines)


def landed_lines_from(order_lines: DataFrame) -> DataFrame:
    """:func:`landed_lines` over an order-lines frame (a batch or a stream)."""
    df = frames.rename_columns(order_lines, schemas.LINE_RENAMES)
    df = frames.drop_columns(df, schemas.LINE_DROPPED)
    df = df.withColumn("nombre_archivo", C.base_name("file_path"))
    return df.select(*BRONZE_LINE_COLUMNS, "landed_at")


def bronze_lines(landing: Landing, now: _dt.datetime = schemas.DEFAULT_NOW) -> DataFrame:
    """The raw lines table: every store's rows as text with their file name."""
    df = frames.stamp_load_time(landed_lines(landing).drop("landed_at"), "fecha_carga", now)
    return frames.project_contract(df, schemas.BRONZE_LINES)


# --------------------------------------------------------------------------- silver


def parse_order_dates(bronze: DataFrame) -> DataFrame:
    """Adds the typed order, delivery and ship dates and the status code."""
    return bronze.withColumns(
        {
            "fecha_orden_d": C.parse_iso_date("fecha_orden"),
            "fecha_entrega_d": C.parse_day_month_year("fecha_entrega"),
            "fecha_envio_d": C.parse_day_month_yy("fecha_envio"),
            "estado_code": C.parse_int("estado"),
        }
    )


def order_date_parsing(bronze: DataFrame) -> DataFrame:
    """Parsed dates and status of each bronze order, with a count of date
    texts that are present but unreadable."""
    df = parse_order_dates(bronze)
    bad = sum(
        (F.col(raw).isNotNull() & F.col(typed).isNull()).cast("int")
        for raw, typed in (
            ("fecha_orden", "fecha_orden_d"),
            ("fecha_entrega", "fecha_entrega_d"),
            ("fecha_envio", "fecha_envio_d"),
        )
    )
    return df.select(
        "factura",
        "venta_id",
        F.col("fecha_orden_d").alias("fecha_orden"),
        F.col("fecha_entrega_d").alias("fecha_entrega"),
        F.col("fecha_envio_d").alias("fecha_envio"),
        "estado_code",
        bad.cast("int").alias("bad_dates"),
    )


def customer_identity_columns(bronze: DataFrame) -> DataFrame:
    """Adds cliente_id, num_documento, tipo_documento and nombre_cliente."""
    cliente_id, documento = C.split_customer_code("cliente_code")
    df = bronze.withColumns({"cliente_id": cliente_id, "num_documento": C.pad_document(documento)})
    return df.withColumns(
        {
            "tipo_documento": C.classify_document("num_documento"),
            "nombre_cliente": C.full_name(C.normalize_name("nombres"), C.normalize_name("apellidos")),
        }
    )


def order_customer_identity(bronze: DataFrame) -> DataFrame:
    """Customer identity derived from each bronze order's code and names."""
    return customer_identity_columns(bronze).select(
        "factura", "cliente_code", "cliente_id", "num_documento", "tipo_documento", "nombre_cliente"
    )


def status_aging_columns(df: DataFrame, as_of: _dt.date) -> DataFrame:
    """Adds the status label, days open and aging bucket (needs estado_code
    and fecha_orden_d)."""
    df = df.withColumn("estado_label", C.decode_status("estado_code"))
    df = df.withColumn("dias_abierto", C.days_open("estado_label", "fecha_orden_d", as_of))
    return df.withColumn("grupo_dias_abierto", C.aging_bucket("dias_abierto"))


def order_status_aging(bronze: DataFrame, as_of: _dt.date = schemas.DEFAULT_AS_OF) -> DataFrame:
    """Status label and aging of each bronze order as of ``as_of``."""
    df = status_aging_columns(parse_order_dates(bronze), as_of)
    return df.select(
        "factura", F.col("estado_label").alias("estado"), "dias_abierto", "grupo_dias_abierto"
    )


def silver_orders(bronze: DataFrame, as_of: _dt.date = schemas.DEFAULT_AS_OF) -> DataFrame:
    """Typed, cleaned and enriched orders; one row per bronze row."""
    return frames.project_contract(_typed_orders(bronze, as_of), schemas.SILVER_ORDERS)


def silver_orders_with_landed_at(landed: DataFrame, as_of: _dt.date = schemas.DEFAULT_AS_OF) -> DataFrame:
    """Typed orders of :func:`landed_orders` rows, keeping ``landed_at``."""
    return _typed_orders(landed, as_of).select(*schemas.column_names(schemas.SILVER_ORDERS), "landed_at")


def _typed_orders(bronze: DataFrame, as_of: _dt.date) -> DataFrame:
    df = parse_order_dates(bronze)
    df = customer_identity_columns(df)
    df = status_aging_columns(df, as_of)
    df = df.withColumns(
        {
            "venta_id": C.parse_int("venta_id"),
            "factura": C.normalize_code("factura"),
            "tipo_cliente": C.normalize_code("tipo_cliente"),
            "vendedor": C.trim_text("vendedor"),
            "departamento": C.trim_text("departamento"),
            "metodo_pago": C.trim_text("metodo_pago"),
            "fecha_orden": F.col("fecha_orden_d"),
            "fecha_entrega": F.col("fecha_entrega_d"),
            "fecha_envio": F.col("fecha_envio_d"),
            "estado": F.col("estado_label"),
            "periodo": C.period_key("fecha_orden_d"),
        }
    )
    return frames.stamp_as_of(df, "fecha_carga", as_of)


def silver_lines(bronze: DataFrame, now: _dt.datetime = schemas.DEFAULT_NOW) -> DataFrame:
    """Typed lines with subtotal and store; one row per bronze row."""
    return frames.project_contract(_typed_lines(bronze, now), schemas.SILVER_LINES)


def silver_lines_with_landed_at(landed: DataFrame, now: _dt.datetime | None = schemas.DEFAULT_NOW) -> DataFrame:
    """Typed lines of :func:`landed_lines` rows, keeping ``landed_at``."""
    typed = _typed_lines(landed, now)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.SILVER_LINES.fields]
    return typed.select(*cols, "landed_at")


def _typed_lines(bronze: DataFrame, now: _dt.datetime) -> DataFrame:
    df = bronze.withColumns(
        {
            "detalle_id": C.parse_int("detalle_id"),
            "unidades": C.parse_int("unidades"),
            "oferta_id": C.parse_int("oferta_id"),
            "precio": C.parse_decimal("precio_unitario"),
            "factura": C.normalize_code("factura"),
            "categoria": C.trim_text("categoria"),
            "subcategoria": C.trim_text("subcategoria"),
            "producto": C.trim_text("producto"),
            "tienda": C.store_from_filename("nombre_archivo"),
        }
    )
    df = df.withColumn("subtotal", C.line_subtotal("unidades", "precio"))
    return frames.stamp_load_time(df, "fecha_carga", now)


# --------------------------------------------------------------------------- gold

ORDER_FACT_COLUMNS = [
    "periodo", "factura", "venta_id", "fecha_orden", "fecha_envio", "estado", "metodo_pago",
    "grupo_dias_abierto", "cliente_id", "tipo_documento", "num_documento", "nombre_cliente",
    "tipo_cliente", "vendedor", "departamento",
]
LINE_FACT_COLUMNS = [
    "factura", "detalle_id", "tienda", "categoria", "subcategoria", "producto", "unidades", "subtotal",
]


def join_orders_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner equi-join on the invoice.

    NULL never matches; an invoice on k order rows repeats each of its lines k
    times.  Both sides grow with the data, so the join is left to Spark's
    planner (sort-merge on ``factura``, or broadcast when statistics prove a
    side small) and to adaptive execution for skewed invoices.
    """
    return orders.select(*ORDER_FACT_COLUMNS).join(lines.select(*LINE_FACT_COLUMNS), "factura", "inner")


def gold_fact(orders: DataFrame, lines: DataFrame, now: _dt.datetime = schemas.DEFAULT_NOW) -> DataFrame:
    """The line-level sales fact: one row per matching order and line pair."""
    df = frames.stamp_load_time(join_orders_lines(orders, lines), "fecha_carga", now)
    return frames.project_contract(df, schemas.GOLD_FACT)


# --------------------------------------------------------------------------- convenience


def silver_from_landing(landing: Landing, as_of: _dt.date, now: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Silver orders and lines straight from a landing, without writing bronze."""
    return (
        silver_orders(bronze_orders(landing, now), as_of),
        silver_lines(bronze_lines(landing, now), now),
    )


__all__ = [
    "bronze_orders",
    "bronze_lines",
    "silver_orders",
    "silver_lines",
    "gold_fact",
]
