"""Business reports over the silver and gold layers and over the landing.

Every report is one declarative plan: partial (map-side) aggregation first,
then a shuffle on the report's grouping keys.  Sums ignore NULLs and are NULL
only when every value is NULL, as SQL's SUM is.  Windows run only over
aggregated rows whose per-key size is bounded by the calendar or by the
product catalog, never by raw row volume.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import columns as C
from ..operators import frames
from ..operators.windows import daily_sequence, lower_median


# --------------------------------------------------------------------------- gold reports


def monthly_sales_by_store(gold: DataFrame) -> DataFrame:
    """Lines, distinct invoices, units and revenue per month and store."""
    return gold.groupBy("periodo", "tienda").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("factura").alias("invoices"),
        F.sum("unidades").cast("bigint").alias("units"),
        F.sum("subtotal").alias("revenue"),
    )


def category_sales_month(gold: DataFrame) -> DataFrame:
    """Units and revenue per month, category and subcategory, with each
    subcategory's share of its category's revenue."""
    agg = gold.groupBy("periodo", "categoria", "subcategoria").agg(
        F.sum("unidades").cast("bigint").alias("units"),
        F.sum("subtotal").alias("revenue"),
    )
    total = F.sum("revenue").over(Window.partitionBy("periodo", "categoria"))
    return agg.withColumn(
        "share", F.when(total.isNull() | (total == 0), F.lit(None)).otherwise(F.col("revenue") / total)
    )


def customer_value(gold: DataFrame) -> DataFrame:
    """Invoices, lines, revenue and first and last order per customer."""
    return gold.where(F.col("cliente_id").isNotNull()).groupBy("cliente_id").agg(
        F.countDistinct("factura").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("subtotal").alias("revenue"),
        F.min("fecha_orden").alias("first_order"),
        F.max("fecha_orden").alias("last_order"),
    )


def top_products_monthly(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue in each month.

    Products are aggregated per month first; the ranking window then holds one
    row per product and month, and Spark's window group limit keeps only the
    top ``k`` per partition before the final sort.
    """
    agg = gold.where(F.col("periodo").isNotNull() & F.col("producto").isNotNull()).groupBy(
        "periodo", "producto"
    ).agg(
        F.sum(F.coalesce(F.col("subtotal"), F.lit(0.0))).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )
    w = Window.partitionBy("periodo").orderBy(F.col("revenue").desc(), F.col("producto").asc())
    ranked = agg.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "periodo", F.col("rank").cast("int").alias("rank"), "producto", "revenue", "lines"
    )


def daily_store_revenue(gold: DataFrame) -> DataFrame:
    """Revenue per store and order day (NULL subtotals count as 0)."""
    return gold.where(F.col("fecha_orden").isNotNull()).groupBy(
        "tienda", F.col("fecha_orden").alias("dia")
    ).agg(F.sum(F.coalesce(F.col("subtotal"), F.lit(0.0))).alias("revenue"))


def store_rolling_revenue(gold: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue per store with a trailing ``days``-day total.

    The window runs over daily aggregates, one row per store and day, with a
    range frame on the day number so that days without sales add nothing.
    """
    daily = daily_store_revenue(gold)
    w = Window.partitionBy("tienda").orderBy(F.unix_date("dia")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("revenue_7d", F.sum("revenue").over(w))


def revenue_anomalies(gold: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Store-days whose revenue is more than ``threshold`` median absolute
    deviations from the store's median daily revenue."""
    daily = store_rolling_revenue(gold).select("tienda", "dia", "revenue")
    med = lower_median(daily, ["tienda"], "revenue", out="median").select("tienda", "median")
    dev = daily.join(med, "tienda").withColumn("_dev", F.abs(F.col("revenue") - F.col("median")))
    mad = lower_median(dev, ["tienda"], "_dev", out="mad").select("tienda", "mad")
    out = dev.join(mad, "tienda")
    return out.where((F.col("mad") > 0) & (F.col("_dev") > threshold * F.col("mad"))).select(
        "tienda", "dia", "revenue", "median", "mad"
    )


def basket_size_distribution(gold: DataFrame) -> DataFrame:
    """How many invoices have each number of fact lines."""
    per_invoice = gold.where(F.col("factura").isNotNull()).groupBy("factura").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    return per_invoice.groupBy("n_lines").agg(F.count(F.lit(1)).alias("invoices"))


def seller_performance(silver_orders: DataFrame, gold: DataFrame) -> DataFrame:
    """Orders, cancellations, deliveries and fact revenue per seller and month."""
    orders = silver_orders.groupBy("vendedor", "periodo").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("estado") == "Cancelado").alias("cancelled"),
        F.count_if(F.col("estado") == "Entregado").alias("delivered"),
    )
    revenue = gold.groupBy("vendedor", "periodo").agg(F.sum("subtotal").alias("revenue"))
    cond = orders["vendedor"].eqNullSafe(revenue["vendedor"]) & orders["periodo"].eqNullSafe(revenue["periodo"])
    return orders.join(revenue, cond, "left").select(
        orders["vendedor"], orders["periodo"], "orders", "cancelled", "delivered", "revenue"
    )


# --------------------------------------------------------------------------- silver reports


def delivery_lead_times(silver_orders: DataFrame) -> DataFrame:
    """Days to ship and to deliver per department and month, delivered orders."""
    rows = silver_orders.where(
        (F.col("estado") == "Entregado") & F.col("fecha_orden").isNotNull() & F.col("fecha_envio").isNotNull()
    ).withColumns(
        {
            "_ship": F.datediff("fecha_envio", "fecha_orden"),
            "_deliver": F.datediff("fecha_entrega", "fecha_orden"),
        }
    )
    return rows.groupBy("departamento", "periodo").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("_ship").alias("avg_ship_days"),
        F.max("_ship").cast("int").alias("max_ship_days"),
        F.avg("_deliver").alias("avg_delivery_days"),
        F.count_if(F.col("fecha_envio") < F.col("fecha_orden")).alias("negative_ship"),
    )


def cancellation_rates(silver_orders: DataFrame) -> DataFrame:
    """Share of orders cancelled per payment method and channel."""
    agg = silver_orders.groupBy("metodo_pago", "tipo_compra").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("estado") == "Cancelado").alias("cancelled"),
    )
    return agg.withColumn("rate", F.col("cancelled") / F.col("orders"))


def document_type_mix(silver_orders: DataFrame) -> DataFrame:
    """Orders and distinct customers per month, document type and customer type."""
    return silver_orders.groupBy("periodo", "tipo_documento", "tipo_cliente").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("cliente_id").alias("customers"),
    )


def open_order_aging(silver_orders: DataFrame) -> DataFrame:
    """Open orders per status and aging bucket with their day range."""
    return silver_orders.where(F.col("grupo_dias_abierto").isNotNull()).groupBy(
        "estado", "grupo_dias_abierto"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("dias_abierto").alias("min_days"),
        F.max("dias_abierto").alias("max_days"),
    )


def repeat_purchase_gaps(silver_orders: DataFrame) -> DataFrame:
    """Days since the same customer's previous order, per customer order.

    Orders are first reduced to one row per (customer, invoice).  The
    sequence per customer uses :func:`daily_sequence`, which spreads a hot
    customer over many tasks instead of one window partition.
    """
    orders = silver_orders.where(
        F.col("cliente_id").isNotNull() & F.col("factura").isNotNull() & F.col("fecha_orden").isNotNull()
    ).groupBy("cliente_id", "factura").agg(F.min("fecha_orden").alias("fecha_orden"))
    seq = daily_sequence(orders, "cliente_id", "fecha_orden", "factura")
    return seq.select(
        "cliente_id", "factura", "fecha_orden", "seq",
        F.datediff("fecha_orden", "prev_fecha_orden").alias("gap_days"),
    )


def orphan_lines(silver_orders: DataFrame, silver_lines: DataFrame) -> DataFrame:
    """Lines whose invoice matches no order, and orders with no lines."""
    order_keys = silver_orders.select("factura").where(F.col("factura").isNotNull())
    line_keys = silver_lines.select("factura").where(F.col("factura").isNotNull())
    lines = silver_lines.join(order_keys, "factura", "left_anti").select(
        F.lit("line").alias("kind"), "factura", F.col("detalle_id").alias("id"), "tienda"
    )
    orders = silver_orders.join(line_keys, "factura", "left_anti").select(
        F.lit("order").alias("kind"), "factura", F.col("venta_id").alias("id"),
        F.lit(None).cast("string").alias("tienda"),
    )
    return lines.unionByName(orders)


def customer_document_conflicts(identity: DataFrame) -> DataFrame:
    """Customer ids seen with more than one document number or name."""
    agg = identity.where(F.col("cliente_id").isNotNull()).groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("num_documento").cast("int").alias("documents"),
        F.countDistinct("nombre_cliente").cast("int").alias("names"),
    )
    return agg.where((F.col("documents") >= 2) | (F.col("names") >= 2))


# --------------------------------------------------------------------------- landing reports


def duplicate_invoices(bronze: DataFrame) -> DataFrame:
    """Normalized invoices delivered in two or more order rows."""
    df = bronze.withColumn("factura_norm", C.normalize_code("factura"))
    agg = df.groupBy("factura_norm").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.countDistinct("factura") + F.max(F.col("factura").isNull().cast("int"))).alias("n_raw_values"),
        F.countDistinct("tipo_compra").cast("int").alias("n_channels"),
        F.countDistinct("venta_id").alias("n_sales"),
    )
    return agg.where(F.col("n_rows") >= 2)


def landing_null_profile(bronze_orders: DataFrame, bronze_lines: DataFrame) -> DataFrame:
    """Missing and blank values per column of each bronze table."""
    def profile(df: DataFrame, tabla: str) -> DataFrame:
        cols = [c for c in df.columns if c != "fecha_carga"]
        aggs = [F.count(F.lit(1)).alias("_n")]
        for i, c in enumerate(cols):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null{i}"))
            aggs.append(F.count_if(C.is_blank(c)).alias(f"_blank{i}"))
        structs = [
            F.struct(
                F.lit(tabla).alias("tabla"), F.lit(c).alias("columna"), F.col("_n").alias("n_rows"),
                F.col(f"_null{i}").alias("n_null"), F.col(f"_blank{i}").alias("n_blank"),
            )
            for i, c in enumerate(cols)
        ]
        return df.agg(*aggs).select(F.inline(F.array(*structs)))

    return profile(bronze_orders, "bronze_compras").unionByName(profile(bronze_lines, "bronze_detalles"))


def current_orders_snapshot(landed: DataFrame) -> DataFrame:
    """The latest landed version of each order key (normalized invoice and
    channel), with the number of versions seen.

    ``max`` over a struct led by ``landed_at`` picks the latest version with a
    deterministic tie-break and aggregates partially on the map side, so a
    key with many re-deliveries never gathers its rows in one place.
    """
    cols = [c for c in landed.columns if c != "landed_at"]
    df = landed.withColumn("factura_norm", C.normalize_code("factura")).where(
        F.col("factura_norm").isNotNull()
    )
    latest = F.max(F.struct("landed_at", *cols)).alias("_v")
    agg = df.groupBy("factura_norm", "tipo_compra").agg(latest, F.count(F.lit(1)).alias("versions"))
    out_cols = [F.col(f"_v.{c}").alias(c) for c in cols if c != "tipo_compra"]
    return agg.select("factura_norm", *out_cols, "tipo_compra", F.col("_v.landed_at").alias("landed_at"), "versions")


CURRENT_ORDERS = T.StructType(
    [T.StructField("factura_norm", T.StringType())]
    + [f for f in schemas.BRONZE_ORDERS.fields if f.name != "fecha_carga"]
    + [T.StructField("landed_at", T.TimestampType()), T.StructField("versions", T.LongType())]
)
CURRENT_ORDERS_TABLE = "compras_actuales"
ORDER_KEY = ["factura_norm", "tipo_compra"]


def merge_current_orders(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upserts a batch snapshot (one row per order key with its version count)
    into the current-orders table: per key the later version wins, with the
    same tie-break as :func:`current_orders_snapshot`, and counts add up."""
    names = CURRENT_ORDERS.names
    both = current.select(*names).unionByName(batch.select(*names))
    values = [c for c in names if c not in (*ORDER_KEY, "landed_at", "versions")]
    agg = both.groupBy(*ORDER_KEY).agg(
        F.max(F.struct("landed_at", *values)).alias("_v"), F.sum("versions").alias("versions")
    )
    return agg.select(
        *[F.col(f"_v.{c}").alias(c) if c not in (*ORDER_KEY, "versions") else F.col(c) for c in names]
    )


def upsert_current_orders(wh, landed: DataFrame, now=None) -> int:
    """Folds newly landed order rows into the warehouse's current-orders table
    and publishes the result as a new version."""
    if CURRENT_ORDERS_TABLE not in wh.tables:
        wh.tables[CURRENT_ORDERS_TABLE] = (CURRENT_ORDERS, None)
    merged = merge_current_orders(wh.read(CURRENT_ORDERS_TABLE), current_orders_snapshot(landed))
    return wh.overwrite(CURRENT_ORDERS_TABLE, merged, now)


def load_request_plan(requests: DataFrame) -> DataFrame:
    """Validates each load request and derives its refresh cutoff month."""
    mode = F.when(F.col("tipo_carga").isin(list(schemas.LOAD_MODES)), F.col("tipo_carga"))
    as_of = F.when(
        F.col("fecha_carga").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        F.try_to_date("fecha_carga", "yyyy-MM-dd"),
    )
    df = requests.withColumns({"mode": mode, "as_of": as_of})
    return df.select(
        "request_id", "mode", "as_of",
        C.cutoff_period_col("as_of").alias("cutoff"),
        (F.col("mode").isNotNull() & F.col("as_of").isNotNull()).alias("valid"),
    )


def bronze_preview(bronze: DataFrame, n: int = 10) -> DataFrame:
    """A stable first page of landed orders."""
    cols = [c for c in bronze.columns if c != "fecha_carga"]
    rest = [c for c in cols if c not in ("factura", "venta_id")]
    order = [F.col(c).asc_nulls_last() for c in ["factura", "venta_id", *rest]]
    return frames.preview(bronze.select(*cols), n, order)


def price_outliers(bronze_lines: DataFrame, factor: float = 10.0) -> DataFrame:
    """Lines priced more than ``factor`` times the product's lower median price.

    The median comes from :func:`lower_median` over (product, price) counts,
    so the best-selling product's rows are combined map-side before any
    shuffle.  Lines meet their product's median in a join on the product that
    adaptive execution splits when a product is hot.
    """
    rows = bronze_lines.select(
        "detalle_id",
        C.trim_text("producto").alias("producto"),
        C.parse_decimal("precio_unitario").alias("price"),
    ).where(F.col("producto").isNotNull() & F.col("price").isNotNull())
    med = lower_median(rows, ["producto"], "price").select("producto", "median")
    return rows.join(med, "producto").where(F.col("price") > factor * F.col("median")).select(
        "detalle_id", "producto", "price", "median"
    )


def sampled_store_revenue(gold: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Revenue per store and month estimated from a Bernoulli sample of lines.

    Each row is kept independently with probability ``fraction``.  Whether it
    is follows from the seed, the row's values and, for equal rows, its number
    among them, so the same seed keeps the same rows whatever the partitioning.
    """
    values = [c for c in gold.columns if c != "fecha_carga"]
    rows = gold.select("tienda", "periodo", "subtotal", F.xxhash64(F.lit(seed), *values).alias("_row"))
    copies = rows.groupBy("tienda", "periodo", "subtotal", "_row").agg(F.count(F.lit(1)).alias("_n"))
    each = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    sample = each.where(F.pmod(F.xxhash64("_row", "_copy"), F.lit(1 << 30)) < int(fraction * (1 << 30)))
    agg = sample.groupBy("tienda", "periodo").agg(
        F.sum(F.coalesce(F.col("subtotal"), F.lit(0.0))).alias("_s"),
        F.count(F.lit(1)).alias("sampled_rows"),
    )
    return agg.select("tienda", "periodo", (F.col("_s") / fraction).alias("est_revenue"), "sampled_rows")



def late_lines_by_store(silver_orders: DataFrame, lines_with_landing: DataFrame) -> DataFrame:
    """Per store and order month: fact lines, lines that landed after their
    order's month had closed, their share and the longest delay in days.

    A late line is what an incremental load may leave stale in gold once its
    month falls before the cutoff.  ``lines_with_landing`` holds typed lines
    with ``landed_at``; lines meet their orders on the invoice as in gold.
    """
    month_end = F.last_day(F.to_date(F.concat(F.col("periodo"), F.lit("01")), "yyyyMMdd"))
    orders = silver_orders.where(F.col("periodo").isNotNull()).select(
        "factura", "periodo", "fecha_orden", month_end.alias("_month_end"))
    lines = lines_with_landing.select("factura", "tienda", C.utc_date("landed_at").alias("_landed"))
    joined = orders.join(lines, "factura")
    late = F.col("_landed") > F.col("_month_end")
    agg = joined.groupBy("tienda", "periodo").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.max(F.when(late, F.datediff("_landed", "_month_end"))).cast("int").alias("max_days_late"),
    )
    return agg.withColumn("late_share", F.col("late_lines") / F.col("lines"))


def invoice_channel_collisions(bronze: DataFrame) -> DataFrame:
    """Normalized invoices delivered in both channels: their rows per channel
    and their distinct raw texts and sale numbers.  Each such invoice joins
    the lines of both orders in the fact table."""
    df = bronze.withColumn("factura_norm", C.normalize_code("factura")).where(F.col("factura_norm").isNotNull())
    agg = df.groupBy("factura_norm").agg(
        F.count_if(F.col("tipo_compra") == schemas.CHANNEL_STORE).alias("store_rows"),
        F.count_if(F.col("tipo_compra") == schemas.CHANNEL_ONLINE).alias("online_rows"),
        F.countDistinct("factura").alias("raw_values"),
        F.countDistinct("venta_id").alias("sales"),
    )
    return agg.where((F.col("store_rows") > 0) & (F.col("online_rows") > 0))


def store_file_delivery_gaps(lines: DataFrame, landing_days: DataFrame) -> DataFrame:
    """Per store, the landing days after its first line file on which none arrived.

    ``lines`` holds ``tienda`` and ``dia``, the day a line landed;
    ``landing_days`` the days on which any table received a row, a short list
    bounded by the calendar.  A gap between two deliveries lists the days in it.
    """
    deliveries = lines.where(F.col("tienda").isNotNull()).select("tienda", "dia").distinct()
    following = F.lead("dia").over(Window.partitionBy("tienda").orderBy("dia"))
    calendar = F.broadcast(landing_days.distinct().agg(F.array_sort(F.collect_set("dia")).alias("_days")))
    gaps = deliveries.withColumn("_next", following).join(calendar)
    inside = F.filter("_days", lambda d: (d > F.col("dia")) & (F.col("_next").isNull() | (d < F.col("_next"))))
    return gaps.select("tienda", F.explode(inside).alias("_gap"), F.col("dia").alias("last_delivery")).select(
        "tienda", F.col("_gap").alias("dia"), "last_delivery")


def customer_cohort_retention(gold: DataFrame) -> DataFrame:
    """Customers by the month of their first order: how many have fact lines in
    each later month, their share of the cohort, and the revenue."""
    rows = gold.where(F.col("cliente_id").isNotNull() & F.col("periodo").isNotNull())
    months = rows.groupBy("cliente_id", "periodo").agg(F.sum("subtotal").alias("revenue"))
    months = months.withColumn("cohort", F.min("periodo").over(Window.partitionBy("cliente_id")))

    def number(month: str) -> F.Column:
        return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 5, 2).cast("int")

    agg = months.groupBy("cohort", (number("periodo") - number("cohort")).alias("month_no")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"))
    size = F.max(F.when(F.col("month_no") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return agg.select("cohort", "month_no", "customers", (F.col("customers") / size).alias("retention"), "revenue")
