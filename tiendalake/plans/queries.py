"""Named jobs over a landing folder: each takes ``(spark, landing_dir)`` and
returns a DataFrame.

``landing_dir`` holds the delivered tables (``store_orders``,
``online_orders``, ``order_lines``, ``quality_log``, ``load_requests``) as
Parquet.  Parameters such as the as-of date and the load time default to the
load's standard values and can be passed by keyword.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..session import apply_recommended
from ..sources.landing import Landing
from . import layers, logs, reports

AS_OF = schemas.DEFAULT_AS_OF
NOW = schemas.DEFAULT_NOW


def _landing(spark: SparkSession, landing_dir: str, as_of: _dt.date | None = None) -> Landing:
    apply_recommended(spark)
    return Landing(spark, landing_dir, as_of)


def _bronze(spark, landing_dir, now=NOW, as_of=None):
    land = _landing(spark, landing_dir, as_of)
    return layers.bronze_orders(land, now), layers.bronze_lines(land, now)


def _silver(spark, landing_dir, as_of=AS_OF, now=NOW):
    bo, bl = _bronze(spark, landing_dir, now)
    return layers.silver_orders(bo, as_of), layers.silver_lines(bl, now)


def _gold(spark, landing_dir, as_of=AS_OF, now=NOW):
    so, sl = _silver(spark, landing_dir, as_of, now)
    return layers.gold_fact(so, sl, now)


# --------------------------------------------------------------------------- layers


def bronze_orders(spark: SparkSession, landing_dir: str, now: _dt.datetime = NOW) -> DataFrame:
    """Both order channels landed as one raw text table."""
    return layers.bronze_orders(_landing(spark, landing_dir), now)


def bronze_lines(spark: SparkSession, landing_dir: str, now: _dt.datetime = NOW) -> DataFrame:
    """All stores' line rows landed as one raw text table with file names."""
    return layers.bronze_lines(_landing(spark, landing_dir), now)


def online_records_quarantine(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Online records that are not one valid JSON object."""
    return layers.online_records_quarantine(_landing(spark, landing_dir).online_orders)


def bronze_preview(spark: SparkSession, landing_dir: str, n: int = 10) -> DataFrame:
    """A stable first page of bronze orders."""
    return reports.bronze_preview(bronze_orders(spark, landing_dir), n)


def order_date_parsing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Parsed order, delivery and ship dates and status code of every order."""
    return layers.order_date_parsing(bronze_orders(spark, landing_dir))


def order_customer_identity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer id, document and display name of every order."""
    return layers.order_customer_identity(bronze_orders(spark, landing_dir))


def order_status_aging(spark: SparkSession, landing_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Status label and aging of every order."""
    return layers.order_status_aging(bronze_orders(spark, landing_dir), as_of)


def silver_orders(spark: SparkSession, landing_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Typed and enriched orders."""
    return layers.silver_orders(bronze_orders(spark, landing_dir), as_of)


def silver_lines(spark: SparkSession, landing_dir: str, now: _dt.datetime = NOW) -> DataFrame:
    """Typed lines with subtotal and store."""
    return layers.silver_lines(bronze_lines(spark, landing_dir, now), now)


def gold_fact(spark: SparkSession, landing_dir: str, as_of: _dt.date = AS_OF,
              now: _dt.datetime = NOW) -> DataFrame:
    """The line-level sales fact."""
    return _gold(spark, landing_dir, as_of, now)


# --------------------------------------------------------------------------- gates and log


def _logged_gate(spark, landing_dir, tables, rules, now):
    """Runs a gate in a new warehouse: its rows join the log, and the failed
    rules are published for alerting."""
    from .loads import run_gate

    _, rows = run_gate(_warehouse(spark, landing_dir, "gate"), tables, rules, now)
    return spark.createDataFrame([r.asDict() for r in rows], schemas.GATE_ROWS)


def bronze_quality_gate(spark: SparkSession, landing_dir: str, now: _dt.datetime = NOW) -> DataFrame:
    """The six bronze rules with ids continuing the log and the verdict."""
    from ..operators.quality import BRONZE_RULES

    land = _landing(spark, landing_dir)
    tables = {"bronze_compras": layers.bronze_orders(land, now), "bronze_detalles": layers.bronze_lines(land, now)}
    return _logged_gate(spark, landing_dir, tables, BRONZE_RULES, now)


def silver_quality_gate(spark: SparkSession, landing_dir: str, as_of: _dt.date = AS_OF,
                        now: _dt.datetime = NOW) -> DataFrame:
    """The three silver rules with ids continuing the log and the verdict."""
    from ..operators.quality import SILVER_RULES

    so, sl = _silver(spark, landing_dir, as_of, now)
    return _logged_gate(spark, landing_dir, {"silver_compras": so, "silver_detalles": sl}, SILVER_RULES, now)


def gate_verdicts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The verdict of every logged gate run."""
    return logs.gate_verdicts(_landing(spark, landing_dir).quality_log())


def failure_payloads(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The JSON alert payload of every failed gate run."""
    return logs.failure_payloads(_landing(spark, landing_dir).quality_log())


def failure_digest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The plain-text alert message of every failed gate run."""
    return logs.failure_digest(_landing(spark, landing_dir).quality_log())


def rule_failure_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly failure history of every quality rule."""
    return logs.rule_failure_trend(_landing(spark, landing_dir).quality_log())


def stopped_runs(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load days with an interrupted or repeated gate run."""
    return logs.stopped_runs(_landing(spark, landing_dir).quality_log())


def log_identity_append(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The log after re-appending the latest gate runs with fresh ids."""
    return logs.append_latest_gates(_warehouse(spark, landing_dir, "log-append"))


def load_request_plan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Validated load requests with their refresh cutoff month."""
    return reports.load_request_plan(_landing(spark, landing_dir).load_requests())


# --------------------------------------------------------------------------- landing reports


def duplicate_invoices(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Invoices delivered in more than one order row."""
    return reports.duplicate_invoices(bronze_orders(spark, landing_dir))


def invoice_channel_collisions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Invoices delivered in both order channels."""
    return reports.invoice_channel_collisions(bronze_orders(spark, landing_dir))


def landing_null_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Missing and blank values per bronze column."""
    bo, bl = _bronze(spark, landing_dir)
    return reports.landing_null_profile(bo, bl)


def current_orders_snapshot(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The latest landed version of every order, upserted into a
    current-orders table of a new warehouse."""
    from ..operators.tables import Warehouse
    from ..session import fresh_work_dir

    land = _landing(spark, landing_dir)
    wh = Warehouse(spark, fresh_work_dir(spark, "current-orders"))
    reports.upsert_current_orders(wh, layers.landed_orders(land), NOW)
    return wh.read(reports.CURRENT_ORDERS_TABLE)


def customer_document_conflicts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer ids with more than one document number or name."""
    return reports.customer_document_conflicts(order_customer_identity(spark, landing_dir))


def price_outliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lines priced far above their product's median."""
    return reports.price_outliers(bronze_lines(spark, landing_dir))


# --------------------------------------------------------------------------- silver reports


def open_order_aging(spark: SparkSession, landing_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return reports.open_order_aging(silver_orders(spark, landing_dir, as_of))


def delivery_lead_times(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.delivery_lead_times(silver_orders(spark, landing_dir))


def cancellation_rates(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.cancellation_rates(silver_orders(spark, landing_dir))


def document_type_mix(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.document_type_mix(silver_orders(spark, landing_dir))


def repeat_purchase_gaps(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.repeat_purchase_gaps(silver_orders(spark, landing_dir))


def orphan_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    so, sl = _silver(spark, landing_dir)
    return reports.orphan_lines(so, sl)


# --------------------------------------------------------------------------- gold reports


def late_lines_by_store(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lines landed after their order's month closed, per store and month."""
    land = _landing(spark, landing_dir)
    orders = layers.silver_orders(layers.bronze_orders(land, NOW), AS_OF)
    lines = layers.silver_lines_with_landed_at(layers.landed_lines(land), NOW)
    return reports.late_lines_by_store(orders, lines)


def monthly_sales_by_store(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.monthly_sales_by_store(gold_fact(spark, landing_dir))


def category_sales_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.category_sales_month(gold_fact(spark, landing_dir))


def seller_performance(spark: SparkSession, landing_dir: str) -> DataFrame:
    so, sl = _silver(spark, landing_dir)
    return reports.seller_performance(so, layers.gold_fact(so, sl, NOW))


def customer_value(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.customer_value(gold_fact(spark, landing_dir))


def top_products_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.top_products_monthly(gold_fact(spark, landing_dir))


def store_rolling_revenue(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.store_rolling_revenue(gold_fact(spark, landing_dir))


def revenue_anomalies(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.revenue_anomalies(gold_fact(spark, landing_dir))


def basket_size_distribution(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.basket_size_distribution(gold_fact(spark, landing_dir))


def sampled_store_revenue(spark: SparkSession, landing_dir: str, fraction: float = 0.01,
                          seed: int = 17) -> DataFrame:
    return reports.sampled_store_revenue(gold_fact(spark, landing_dir), fraction, seed)


# --------------------------------------------------------------------------- loads

# As-of date of the earlier load that incremental jobs start from.
EARLIER_AS_OF = _dt.date(2025, 4, 30)

# Landing tables from files that keep the quality rules, so loads reach gold.
CHECKED = "checked_"


def _warehouse(spark: SparkSession, landing_dir: str, label: str):
    """A new warehouse under the shared checkpoint folder, holding the
    landing's quality-log history so that new gate ids continue it."""
    from ..operators.tables import Warehouse
    from ..session import fresh_work_dir

    wh = Warehouse(spark, fresh_work_dir(spark, label))
    wh.import_log(_landing(spark, landing_dir).quality_log())
    return wh


def _without_stamp(df: DataFrame) -> DataFrame:
    return df.drop("fecha_carga")


def load_historical(spark: SparkSession, landing_dir: str, as_of: _dt.date = AS_OF,
                    now: _dt.datetime = NOW) -> DataFrame:
    """Full rebuild with both gates; the gate rows the run appended."""
    from .loads import load_historical as run

    return run(_warehouse(spark, landing_dir, "historical"), landing_dir, as_of, now)


def load_historical_after_stop(spark: SparkSession, landing_dir: str, as_of: _dt.date = AS_OF,
                               now: _dt.datetime = NOW, stop_after: str = "silver_compras") -> DataFrame:
    """A full rebuild stopped after ``stop_after`` and run again; the fact
    table afterwards, without its load stamp."""
    from .loads import LoadInterrupted
    from .loads import load_historical as run

    wh = _warehouse(spark, landing_dir, "historical-restart")
    try:
        run(wh, landing_dir, as_of, now, stop_after=stop_after, prefix=CHECKED)
    except LoadInterrupted:
        pass
    run(wh, landing_dir, as_of, now, prefix=CHECKED)
    return _without_stamp(wh.read("gold_fact_compras"))


def load_incremental(spark: SparkSession, landing_dir: str, as_of: _dt.date = AS_OF,
                     now: _dt.datetime = NOW, earlier_as_of: _dt.date = EARLIER_AS_OF) -> DataFrame:
    """An incremental load as of ``as_of`` after a full one as of
    ``earlier_as_of``; the gate rows the incremental run appended."""
    from .loads import load_historical as full
    from .loads import load_incremental as run

    wh = _warehouse(spark, landing_dir, "incremental")
    full(wh, landing_dir, earlier_as_of, now, prefix=CHECKED)
    return run(wh, landing_dir, as_of, now, prefix=CHECKED)


def load_incremental_rerun(spark: SparkSession, landing_dir: str, as_of: _dt.date = AS_OF,
                           now: _dt.datetime = NOW, earlier_as_of: _dt.date = EARLIER_AS_OF,
                           stop_after: str = "silver_compras") -> DataFrame:
    """An incremental load stopped after ``stop_after``, run again and then
    once more; the fact table afterwards, without its load stamp."""
    from .loads import LoadInterrupted
    from .loads import load_historical as full
    from .loads import load_incremental as run

    wh = _warehouse(spark, landing_dir, "incremental-rerun")
    full(wh, landing_dir, earlier_as_of, now, prefix=CHECKED)
    try:
        run(wh, landing_dir, as_of, now, stop_after=stop_after, prefix=CHECKED)
    except LoadInterrupted:
        pass
    run(wh, landing_dir, as_of, now, prefix=CHECKED)
    run(wh, landing_dir, as_of, now, prefix=CHECKED)
    return _without_stamp(wh.read("gold_fact_compras"))


def _start_silver(spark, landing_dir, earlier_as_of, now, label, orders=True, lines=True, prefix=""):
    """A warehouse whose silver tables hold the landing as of ``earlier_as_of``
    (orders typed as of that date, lines reduced to their latest version)."""
    from .loads import latest_lines

    from ..operators.tables import Warehouse
    from ..session import fresh_work_dir

    wh = Warehouse(spark, fresh_work_dir(spark, label))
    land = Landing(spark, landing_dir, earlier_as_of, prefix)
    if orders:
        wh.overwrite("silver_compras", layers.silver_orders(layers.bronze_orders(land, now), earlier_as_of), now)
    if lines:
        wh.overwrite("silver_detalles", latest_lines(land, now), now)
    return wh


def silver_orders_refresh(spark: SparkSession, landing_dir: str, as_of: _dt.date = AS_OF,
                          now: _dt.datetime = NOW, earlier_as_of: _dt.date = EARLIER_AS_OF) -> DataFrame:
    """Silver orders after refreshing the months from the cutoff on."""
    from .loads import refresh_silver_orders

    apply_recommended(spark)
    wh = _start_silver(spark, landing_dir, earlier_as_of, now, "orders-refresh", lines=False)
    refresh_silver_orders(wh, layers.bronze_orders(Landing(spark, landing_dir, as_of), now), as_of, now)
    return wh.read("silver_compras")


def silver_lines_upsert(spark: SparkSession, landing_dir: str, as_of: _dt.date = AS_OF,
                        now: _dt.datetime = NOW, earlier_as_of: _dt.date = EARLIER_AS_OF) -> DataFrame:
    """Silver lines after merging the landing's latest line versions."""
    from .loads import upsert_silver_lines

    apply_recommended(spark)
    wh = _start_silver(spark, landing_dir, earlier_as_of, now, "lines-upsert", orders=False)
    upsert_silver_lines(wh, Landing(spark, landing_dir, as_of), now)
    return wh.read("silver_detalles")


def gold_fact_refresh(spark: SparkSession, landing_dir: str, as_of: _dt.date = AS_OF,
                      now: _dt.datetime = NOW, earlier_as_of: _dt.date = EARLIER_AS_OF) -> DataFrame:
    """The fact table after refreshing the months from the cutoff on."""
    return _refreshed_gold(spark, landing_dir, as_of, now, earlier_as_of).read("gold_fact_compras")


def _refreshed_gold(spark, landing_dir, as_of, now, earlier_as_of, prefix=""):
    """A warehouse loaded as of ``earlier_as_of`` and refreshed as of ``as_of``."""
    from .loads import refresh_gold, refresh_silver_orders, upsert_silver_lines

    apply_recommended(spark)
    wh = _start_silver(spark, landing_dir, earlier_as_of, now, "gold-refresh", prefix=prefix)
    wh.overwrite("gold_fact_compras",
                 layers.gold_fact(wh.read("silver_compras"), wh.read("silver_detalles"), now), now, rebalance=False)
    land = Landing(spark, landing_dir, as_of, prefix)
    refresh_silver_orders(wh, layers.bronze_orders(land, now), as_of, now)
    upsert_silver_lines(wh, land, now)
    refresh_gold(wh, as_of, now)
    return wh


def silver_lines_compaction(spark: SparkSession, landing_dir: str, now: _dt.datetime = NOW,
                            rows_per_file: int = 2_000_000) -> DataFrame:
    """Silver lines rewritten into files clustered by line id."""
    from ..operators.tables import Warehouse
    from ..session import fresh_work_dir

    apply_recommended(spark)
    wh = Warehouse(spark, fresh_work_dir(spark, "compaction"))
    wh.overwrite("silver_detalles", silver_lines(spark, landing_dir, now), now)
    wh.compact("silver_detalles", "detalle_id", rows_per_file=rows_per_file, now=now)
    return wh.read("silver_detalles")


# --------------------------------------------------------------------------- sketches, mining, models


def _lines_with_product(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed line rows with bronze names, product id kept."""
    from ..operators.frames import rename_columns

    return rename_columns(_landing(spark, landing_dir).order_lines, schemas.LINE_RENAMES)


def approx_distinct_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    from .sketches import approx_distinct_customers as run

    return run(silver_orders(spark, landing_dir))


def approx_line_value_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    from .sketches import approx_line_value_quantiles as run

    return run(silver_lines(spark, landing_dir))


def approx_top_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    from .sketches import approx_top_products as run

    return run(_lines_with_product(spark, landing_dir))


def customer_identity_graph(spark: SparkSession, landing_dir: str) -> DataFrame:
    from .mining import customer_identity_graph as run

    return run(order_customer_identity(spark, landing_dir))


def frequent_itemsets(spark: SparkSession, landing_dir: str, min_support: float = 0.01) -> DataFrame:
    from .mining import frequent_itemsets as run

    return run(_lines_with_product(spark, landing_dir), min_support)


def cancellation_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    from .models import cancellation_model as run

    return run(silver_orders(spark, landing_dir))


def ship_time_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    from .models import ship_time_model as run

    return run(silver_orders(spark, landing_dir))


def product_category_classifier(spark: SparkSession, landing_dir: str) -> DataFrame:
    from .models import product_category_classifier as run

    return run(_lines_with_product(spark, landing_dir))


def customer_segments(spark: SparkSession, landing_dir: str) -> DataFrame:
    from .models import customer_segments as run

    return run(gold_fact(spark, landing_dir))


def product_recommendations(spark: SparkSession, landing_dir: str, before: _dt.date | None = None) -> DataFrame:
    """Ten products for every customer that they haven't bought yet, learnt
    from all orders or from those placed before a date."""
    from . import recommendations as r

    lines = _lines_with_product(spark, landing_dir)
    return r.product_recommendations(r.purchases(silver_orders(spark, landing_dir), lines, before), r.product_categories(lines))


def demand_forecast(spark: SparkSession, landing_dir: str) -> DataFrame:
    from .models import demand_forecast as run

    return run(gold_fact(spark, landing_dir))


# --------------------------------------------------------------------------- streams


def _stream_root(spark: SparkSession, label: str) -> str:
    from ..session import fresh_work_dir

    apply_recommended(spark)
    return fresh_work_dir(spark, label)


def stream_bronze_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    from ..streaming.jobs import stream_bronze_orders as run

    return run(spark, landing_dir, _stream_root(spark, "stream-orders"))


def stream_bronze_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    from ..streaming.jobs import stream_bronze_lines as run

    return run(spark, landing_dir, _stream_root(spark, "stream-lines"))


def stream_lines_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    from ..streaming.jobs import stream_lines_upsert as run

    return run(spark, landing_dir, _stream_root(spark, "stream-upsert"))


def stream_order_status_latest(spark: SparkSession, landing_dir: str) -> DataFrame:
    from ..streaming.jobs import stream_order_status_latest as run

    return run(spark, landing_dir, _stream_root(spark, "stream-status"))


def stream_landing_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    from ..streaming.jobs import stream_landing_counts as run

    return run(spark, landing_dir, _stream_root(spark, "stream-counts"))


def stream_monthly_revenue(spark: SparkSession, landing_dir: str) -> DataFrame:
    from ..streaming.jobs import stream_monthly_revenue as run

    return run(spark, landing_dir, _stream_root(spark, "stream-revenue"))


def stream_quality_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    from ..streaming.jobs import stream_quality_counts as run

    return run(spark, landing_dir, _stream_root(spark, "stream-quality"))


# --------------------------------------------------------------------------- notices and follow-ups


def load_failure_notice(spark: SparkSession, landing_dir: str, as_of: _dt.date = AS_OF,
                        now: _dt.datetime = NOW) -> DataFrame:
    """The failed rules and the message that a full load publishes when a gate
    stops it; no row when it passes."""
    from .loads import failures_path
    from .loads import load_historical as run

    wh = _warehouse(spark, landing_dir, "failure-notice")
    gates = run(wh, landing_dir, as_of, now)
    schema = "layer string, fecha_validacion timestamp, n_failed int, payload string, digest string"
    if gates.where("not cumple").isEmpty():
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(failures_path(wh))


def store_file_delivery_gaps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per store, the landing days on which no line file arrived."""
    from ..functions import columns as C

    land = _landing(spark, landing_dir)
    day = C.utc_date("landed_at").alias("dia")
    lines = land.order_lines.select(C.store_from_filename(C.base_name("file_path")).alias("tienda"), day)
    days = [t.select(day).distinct() for t in (land.store_orders, land.online_orders, land.order_lines)]
    return reports.store_file_delivery_gaps(lines, days[0].union(days[1]).union(days[2]))


def customer_cohort_retention(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers per cohort and month since their first order."""
    return reports.customer_cohort_retention(gold_fact(spark, landing_dir))


# --------------------------------------------------------------------------- audits, repairs and tables for readers


def _landing_days(land: Landing) -> DataFrame:
    """The UTC days on which any landing table received rows."""
    from ..functions import columns as C

    days = [t.select(C.utc_date("landed_at").alias("dia")).distinct() for t in (land.store_orders, land.online_orders, land.order_lines)]
    return days[0].union(days[1]).union(days[2]).distinct()


def load_with_quarantine(spark: SparkSession, landing_dir: str, as_of: _dt.date = AS_OF, now: _dt.datetime = NOW) -> DataFrame:
    """The fact table of a load that sets faulty rows aside instead of stopping."""
    from .loads import load_with_quarantine as run

    wh = _warehouse(spark, landing_dir, "quarantine")
    run(wh, Landing(spark, landing_dir, as_of), as_of, now)
    return _without_stamp(wh.read("gold_fact_compras"))


def load_named_tables(spark: SparkSession, landing_dir: str, as_of: _dt.date = AS_OF, now: _dt.datetime = NOW,
                      database: str | None = None) -> DataFrame:
    """Columns, rows and months of the six tables, read by name after a full
    load; by default in a database of their own."""
    import uuid

    from ..operators.catalog import NamedTables
    from .loads import load_historical as run

    tables = NamedTables(_warehouse(spark, landing_dir, "named"), database or f"ventas_{uuid.uuid4().hex[:8]}")
    tables.create()
    run(tables.warehouse, landing_dir, as_of, now, prefix=CHECKED)
    tables.refresh()
    return tables.stock()


def gate_rule_counts_by_day(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The nine gate counts of every landing day, beside those logged that day."""
    from .audits import gate_rule_counts_by_day as run

    land = _landing(spark, landing_dir)
    orders, lines = layers.landed_orders(land), layers.landed_lines(land)
    return run(orders, lines, layers.silver_orders_with_landed_at(orders), layers.silver_lines_with_landed_at(lines),
               _landing_days(land), land.quality_log())


def _refreshed_and_rebuilt(spark, landing_dir, as_of, now, earlier_as_of):
    wh = _refreshed_gold(spark, landing_dir, as_of, now, earlier_as_of, CHECKED)
    orders, lines = layers.silver_from_landing(Landing(spark, landing_dir, as_of, CHECKED), as_of, now)
    return wh, layers.gold_fact(orders, lines, now)


def gold_staleness_audit(spark: SparkSession, landing_dir: str, as_of: _dt.date = AS_OF, now: _dt.datetime = NOW,
                         earlier_as_of: _dt.date = EARLIER_AS_OF) -> DataFrame:
    """The refreshed fact table against a full rebuild, month by month."""
    from .audits import compare_by_month

    wh, rebuilt = _refreshed_and_rebuilt(spark, landing_dir, as_of, now, earlier_as_of)
    return compare_by_month(wh.read("gold_fact_compras"), rebuilt)


def stale_months_repair(spark: SparkSession, landing_dir: str, as_of: _dt.date = AS_OF, now: _dt.datetime = NOW,
                        earlier_as_of: _dt.date = EARLIER_AS_OF) -> DataFrame:
    """The refreshed fact table after rewriting its stale months only."""
    from .audits import repair_stale_months

    loaded = now - _dt.timedelta(days=1)
    wh, rebuilt = _refreshed_and_rebuilt(spark, landing_dir, as_of, loaded, earlier_as_of)
    repair_stale_months(wh, rebuilt, now)
    return wh.read("gold_fact_compras")


def order_total_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """In-store orders whose delivered total disagrees with their lines."""
    from .audits import order_total_reconciliation as run

    land = _landing(spark, landing_dir)
    return run(land.store_orders, layers.silver_lines_with_landed_at(layers.landed_lines(land)))


def customer_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Which document, name, type and department each customer had, and when."""
    from .audits import customer_history as run

    return run(layers.silver_orders_with_landed_at(layers.landed_orders(_landing(spark, landing_dir))))


def gold_star_schema(spark: SparkSession, landing_dir: str, as_of: _dt.date = AS_OF, now: _dt.datetime = NOW,
                     earlier_as_of: _dt.date = EARLIER_AS_OF) -> DataFrame:
    """The narrow fact table of a star schema after an earlier and a later load."""
    from ..operators.tables import Warehouse
    from ..session import fresh_work_dir
    from .star import FACT_TABLE, load_star, star_tables

    apply_recommended(spark)
    wh = Warehouse(spark, fresh_work_dir(spark, "star"), star_tables())
    for day in (earlier_as_of, as_of):
        orders, lines = layers.silver_from_landing(Landing(spark, landing_dir, day), day, now)
        load_star(wh, layers.gold_fact(orders, lines, now), now)
    return wh.read(FACT_TABLE)


def stream_gold_fact(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A live fact table over the latest versions of all orders and lines."""
    from ..streaming.jobs import stream_gold_fact as run

    return run(spark, landing_dir, _stream_root(spark, "stream-gold"))
