"""Audits of the landing and of the tables that loads leave behind."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import columns as C
from ..operators.quality import BRONZE_RULES, SILVER_RULES
from ..operators.tables import Warehouse

RULES = (*BRONZE_RULES, *SILVER_RULES)


def _daily_counts(df: DataFrame, tabla: str) -> DataFrame:
    """``(dia, ordinal, n)``: what each row rule of a table counts among the rows landed that day."""
    rules = [(i, r) for i, r in enumerate(RULES) if r.tabla == tabla and r.predicate is not None]
    counts = df.groupBy(C.utc_date("landed_at").alias("dia")).agg(*[F.count_if(r.predicate()).alias(f"r{i}") for i, r in rules])
    return counts.select("dia", F.inline(F.array(*[F.struct(F.lit(i).alias("ordinal"), F.col(f"r{i}").alias("n")) for i, _ in rules])))


def _daily_repeats(df: DataFrame, ordinal: int) -> DataFrame:
    """``(dia, ordinal, n)``: the keys whose second row landed that day."""
    keys = list(RULES[ordinal].unique_keys)
    by_day = df.groupBy(*keys, C.utc_date("landed_at").alias("dia")).agg(F.count("*").alias("rows"))
    so_far = F.sum("rows").over(Window.partitionBy(*keys).orderBy("dia"))
    second = by_day.withColumn("rows", so_far).where("rows > 1").groupBy(*keys).agg(F.min("dia").alias("dia"))
    return second.groupBy("dia").agg(F.count("*").alias("n")).select("dia", F.lit(ordinal).alias("ordinal"), "n")


def gate_rule_counts_by_day(orders: DataFrame, lines: DataFrame, typed_orders: DataFrame, typed_lines: DataFrame,
                            days: DataFrame, log: DataFrame) -> DataFrame:
    """What each gate rule counts in the whole landing of every day in ``days.dia``.

    Rows only ever land, so a day's count is the sum of what each day up to it
    added; a repeated key is added on the day of its second row.  All frames
    carry ``landed_at``; each is read once.  ``logged_n`` is the count that the
    day's latest gate run logged.
    """
    added = _daily_repeats(orders, next(i for i, r in enumerate(RULES) if r.unique_keys))
    for df, tabla in ((orders, "bronze_compras"), (lines, "bronze_detalles"), (typed_orders, "silver_compras"),
                      (typed_lines, "silver_detalles")):
        added = added.unionByName(_daily_counts(df, tabla))
    labels = F.array(*[F.struct(F.lit(i).alias("ordinal"), *[F.lit(getattr(r, c)).alias(c) for c in ("tabla", "columna", "regla")])
                       for i, r in enumerate(RULES)])
    n = F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("ordinal").orderBy("dia"))
    counts = days.select("dia", F.inline(labels)).join(added, ["dia", "ordinal"], "left").withColumn("n", n)
    rule = ["dia", "tabla", "columna", "regla"]
    logged = log.withColumn("dia", C.utc_date("fecha_validacion")).groupBy(*rule).agg(
        F.max_by("detalle", F.struct("fecha_validacion", "id")).alias("detalle"))
    logged_n = F.substring_index("detalle", ": ", -1).try_cast("bigint").alias("logged_n")
    return counts.join(logged, rule, "left").select(*rule, "n", (F.col("n") == 0).alias("cumple"), logged_n)


def compare_by_month(refreshed: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Two versions of the fact table month by month, load stamps aside.

    Equal rows are counted together on either side, so each pairs with one
    equal row of the other: ``stale_rows`` and ``missing_rows`` are left over.
    Repeated rows, NULL values and the NULL month count like any other.
    """
    columns = [c for c in schemas.column_names(schemas.GOLD_FACT) if c != "fecha_carga"]
    sides = refreshed.select(*columns, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        rebuilt.select(*columns, F.lit(0).alias("old"), F.lit(1).alias("new")))
    values = sides.groupBy(*columns).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))

    def revenue(side: str):
        return F.sum(F.when(F.col(side) > 0, F.coalesce("subtotal", F.lit(0.0)) * F.col(side)).otherwise(F.lit(0.0)))

    return values.groupBy("periodo").agg(
        F.sum("old").alias("refreshed_rows"), F.sum("new").alias("rebuilt_rows"),
        F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("stale_rows"),
        F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("missing_rows"),
        revenue("old").alias("refreshed_revenue"), revenue("new").alias("rebuilt_revenue"))


def repair_stale_months(wh: Warehouse, rebuilt: DataFrame, now: _dt.datetime) -> list[str | None]:
    """Replaces those months of the warehouse's fact table that differ from
    ``rebuilt`` and leaves all others as they are; returns the months."""
    differing = compare_by_month(wh.read("gold_fact_compras"), rebuilt).where("stale_rows + missing_rows > 0")
    stale = {r["periodo"] for r in differing.select("periodo").collect()}
    if stale:
        months = F.col("periodo").isin([m for m in stale if m is not None])
        wanted = (months | F.col("periodo").isNull()) if None in stale else months
        batch = rebuilt.where(wanted).withColumn("fecha_carga", F.lit(now))
        wh.replace_partitions("gold_fact_compras", batch, keep=lambda month: month not in stale, now=now)
    return sorted(stale, key=str)


def order_total_reconciliation(store_orders: DataFrame, lines: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """In-store orders whose declared total is not the sum of their lines.

    Both sides count in their latest landed version: an order's total by its
    invoice, a line by its id.  Orders without lines have a total of 0.
    """
    declared = store_orders.select(C.normalize_code("Factura").alias("factura"), "landed_at",
                                   C.parse_decimal("Subtotal").alias("declared")).where("factura is not null")
    orders = declared.groupBy("factura").agg(F.max(F.struct("landed_at", "declared")).alias("v")).select("factura", "v.declared")
    latest = lines.where("detalle_id is not null").groupBy("detalle_id").agg(
        F.max(F.struct("landed_at", "subtotal", "factura")).alias("v"))
    totals = latest.groupBy("v.factura").agg(F.sum(F.coalesce("v.subtotal", F.lit(0.0))).alias("lines_total"), F.count("*").alias("n_lines"))
    both = orders.where("declared is not null").join(totals, "factura", "left").select(
        "factura", "declared", F.coalesce("lines_total", F.lit(0.0)).alias("lines_total"), F.coalesce("n_lines", F.lit(0)).alias("n_lines"))
    return both.where(F.abs(F.col("declared") - F.col("lines_total")) > tolerance)


TRACKED = ("num_documento", "nombre_cliente", "tipo_cliente", "departamento")


def customer_history(typed_orders: DataFrame) -> DataFrame:
    """Each customer's document, name, type and department over time.

    Rows landed at one moment are reduced first, so a customer on a third of
    all orders has no more rows than there were deliveries.  A missing value
    keeps the earlier one; a version lasts while all four stay the same.
    """
    moments = typed_orders.where("cliente_id is not null").groupBy("cliente_id", "landed_at").agg(
        *[F.max(c).alias(c) for c in TRACKED])
    in_time = Window.partitionBy("cliente_id").orderBy("landed_at")
    known = moments.select("cliente_id", "landed_at", *[F.last(c, ignorenulls=True).over(in_time).alias(c) for c in TRACKED])
    values = F.struct(*TRACKED)
    changed = known.withColumn("before", F.lag(values).over(in_time)).where(F.col("before").isNull() | ~values.eqNullSafe(F.col("before")))
    return changed.select("cliente_id", F.row_number().over(in_time).alias("version"), *TRACKED, F.col("landed_at").alias("valid_from"),
                          F.lead("landed_at").over(in_time).alias("valid_to"))
