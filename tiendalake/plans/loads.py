"""The historical and incremental loads, gated after bronze and after silver.

A load validates its mode and as-of date before any write, lands bronze,
runs the bronze gate over the written tables, and only on success builds
silver; the silver gate then admits or blocks gold.  Gate rows are appended
to the quality log with ids that continue it.  Every table write is
published all at once (see :mod:`tiendalake.operators.tables`), so a load
stopped at any point can simply be run again.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.columns import cutoff_period
from ..operators import quality
from ..operators.frames import project_contract, stamp_load_time
from ..operators.tables import (
    Warehouse,
    clustered,
    latest_per_key,
    merge_upsert,
    period_at_or_after,
    period_before,
)
from ..session import FILTERED_JOIN_CONF, saved_table, session_settings
from ..sources.landing import Landing
from . import layers, logs

HISTORICAL, INCREMENTAL = schemas.LOAD_MODES
LINES_QUARANTINE = "silver_detalles_quarantine"
SET_ASIDE_TABLE = "filas_apartadas"
ONLINE_QUARANTINE = "bronze_compras_quarantine"
QUARANTINED_RECORD = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("record", T.StringType()),
])


class LoadInterrupted(RuntimeError):
    """Raised by a restart drill after the named step has been published."""


def validate_request(mode: str | None, as_of) -> _dt.date:
    """Checks the load mode and as-of date before anything is written."""
    if mode not in schemas.LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {schemas.LOAD_MODES}")
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.date()
    if isinstance(as_of, str):
        try:
            as_of = _dt.date.fromisoformat(as_of) if len(as_of) == 10 else None
        except ValueError:
            as_of = None
    if not isinstance(as_of, _dt.date):
        raise ValueError(f"invalid as-of date {as_of!r}; expected yyyy-MM-dd")
    return as_of


def _step(stop_after: str | None, name: str) -> None:
    if stop_after == name:
        raise LoadInterrupted(name)


def run_gate(wh: Warehouse, tables: dict[str, DataFrame], rules: Sequence[quality.Rule],
             now: _dt.datetime) -> tuple[bool, list]:
    """Runs a gate over published tables and appends its rows to the log;
    a failed gate also publishes its failed rules and the message about them.

    The gate rows (one per rule) are brought to the driver once: they are both
    appended and used for the verdict, so the rule counts run a single time.
    """
    rows = quality.gate(tables, rules, wh.read_log(), now).collect()
    spark = wh.spark
    wh.append_log(spark.createDataFrame([r.asDict() for r in rows], schemas.GATE_ROWS).drop("veredicto"))
    ok = all(r["cumple"] for r in rows)
    if not ok:
        notice = logs.failure_notice(spark.createDataFrame([r.asDict() for r in rows], schemas.GATE_ROWS))
        notice.coalesce(1).write.mode("append").parquet(failures_path(wh))
    return ok, rows


def failures_path(wh: Warehouse) -> str:
    """Where the alerting step finds the failed rules of stopped loads."""
    return wh.log_path().rstrip("/") + "_fallas"


def _gate_frame(spark: SparkSession, rows: list) -> DataFrame:
    return spark.createDataFrame([r.asDict() for r in rows], schemas.GATE_ROWS)


def _bronze(wh: Warehouse, land: Landing, now: _dt.datetime, stop_after: str | None):
    wh.tables.setdefault(ONLINE_QUARANTINE, (QUARANTINED_RECORD, None))
    wh.overwrite(ONLINE_QUARANTINE, layers.online_records_quarantine(land.online_orders), now)
    wh.overwrite("bronze_compras", layers.bronze_orders(land, now), now)
    _step(stop_after, "bronze_compras")
    wh.overwrite("bronze_detalles", layers.bronze_lines(land, now), now)
    _step(stop_after, "bronze_detalles")
    tables = {"bronze_compras": wh.read("bronze_compras"), "bronze_detalles": wh.read("bronze_detalles")}
    return run_gate(wh, tables, quality.BRONZE_RULES, now)


def _silver_gate(wh: Warehouse, now: _dt.datetime):
    tables = {"silver_compras": wh.read("silver_compras"), "silver_detalles": wh.read("silver_detalles")}
    return run_gate(wh, tables, quality.SILVER_RULES, now)


def load_historical(wh: Warehouse, landing_dir: str | Landing, as_of=schemas.DEFAULT_AS_OF,
                    now: _dt.datetime = schemas.DEFAULT_NOW, mode: str = HISTORICAL,
                    stop_after: str | None = None, prefix: str = "") -> DataFrame:
    """Rebuilds bronze, silver and gold from the landing as of ``as_of``.

    Returns the gate rows this run appended (6 when bronze fails, else 9).
    ``stop_after`` names a table after whose publication the run stops, for
    restart drills; ``prefix`` selects another set of landing tables.  A
    landing such as :class:`~tiendalake.sources.files.DeliveredFiles` may be
    given instead of a folder and is loaded as it stands.
    """
    as_of = validate_request(mode, as_of)
    if mode != HISTORICAL:
        raise ValueError("load_historical runs the historical mode only")
    spark = wh.spark
    land = landing_dir if isinstance(landing_dir, Landing) else Landing(spark, landing_dir, as_of, prefix)
    # Reads of a table never written return it empty, so no table needs
    # creating first; a failed gate leaves later tables exactly as they were.
    ok, rows = _bronze(wh, land, now, stop_after)
    if not ok:
        return _gate_frame(spark, rows)
    wh.overwrite("silver_compras", layers.silver_orders(wh.read("bronze_compras"), as_of), now)
    _step(stop_after, "silver_compras")
    # Written clustered by line id at once; typing keeps the number of rows.
    landed = wh.read("bronze_detalles")
    wh.overwrite("silver_detalles", clustered(layers.silver_lines(landed, now), "detalle_id", landed.count()), now)
    _step(stop_after, "silver_detalles")
    ok, silver_rows = _silver_gate(wh, now)
    rows = rows + silver_rows
    if ok:
        gold = layers.gold_fact(wh.read("silver_compras"), wh.read("silver_detalles"), now)
        wh.overwrite("gold_fact_compras", gold, now, rebalance=False)
        _step(stop_after, "gold_fact_compras")
    return _gate_frame(spark, rows)


def recover_online_orders(wh: Warehouse, documents: DataFrame, now: _dt.datetime = schemas.DEFAULT_NOW) -> DataFrame:
    """Every intact online order of scanned JSON documents, with the document it came from.

    ``documents`` holds the rows of :func:`~tiendalake.sources.files.scan_json_documents`.
    Damaged text is quarantined in ``wh`` with its ``file_path``.
    """
    found = saved_table(documents, "online-records")
    wh.tables.setdefault(ONLINE_QUARANTINE, (QUARANTINED_RECORD, None))
    wh.overwrite(ONLINE_QUARANTINE, layers.online_records_quarantine(found.drop("damaged")), now)
    columns = [c for c in layers.BRONZE_ORDER_COLUMNS if c != "subtotal"]
    return layers.online_order_rows(found, "file_path").select("file_path", *columns)


def load_with_quarantine(wh: Warehouse, landing: Landing, as_of: _dt.date = schemas.DEFAULT_AS_OF,
                         now: _dt.datetime = schemas.DEFAULT_NOW) -> DataFrame:
    """A historical load that sets rows aside instead of stopping at a gate.

    What the gate rules of a layer would count is removed before the layer is
    written and kept, with table and rule, in ``SET_ASIDE_TABLE``; every landed
    row is in silver or there, once.  Online records that are no JSON objects
    go to their own quarantine.  Both gates then run over the written tables;
    returns their rows.
    """
    wh.tables.setdefault(SET_ASIDE_TABLE, (quality.SET_ASIDE, None))
    wh.tables.setdefault(ONLINE_QUARANTINE, (QUARANTINED_RECORD, None))
    wh.overwrite(ONLINE_QUARANTINE, layers.online_records_quarantine(landing.online_orders), now)

    def rules(tabla: str) -> list[quality.Rule]:
        return [r for r in (*quality.BRONZE_RULES, *quality.SILVER_RULES) if r.tabla == tabla]

    def stamped(df: DataFrame, schema: T.StructType) -> DataFrame:
        return project_contract(stamp_load_time(df, "fecha_carga", now), schema)

    orders, removed_orders = quality.set_aside(layers.landed_orders(landing), rules("bronze_compras"), "landed_at")
    lines, removed_lines = quality.set_aside(layers.landed_lines(landing), rules("bronze_detalles"))
    wh.overwrite("bronze_compras", stamped(orders, schemas.BRONZE_ORDERS), now)
    wh.overwrite("bronze_detalles", stamped(lines, schemas.BRONZE_LINES), now)
    tables = {"bronze_compras": wh.read("bronze_compras"), "bronze_detalles": wh.read("bronze_detalles")}
    _, bronze_rows = run_gate(wh, tables, quality.BRONZE_RULES, now)

    typed_orders, late_orders = quality.set_aside(
        layers.silver_orders(tables["bronze_compras"], as_of), rules("silver_compras"))
    typed_lines, late_lines = quality.set_aside(
        layers.silver_lines(tables["bronze_detalles"], now), rules("silver_detalles"))
    wh.overwrite("silver_compras", typed_orders, now)
    wh.overwrite("silver_detalles", clustered(typed_lines, "detalle_id", tables["bronze_detalles"].count()), now)
    wh.overwrite(SET_ASIDE_TABLE, reduce(DataFrame.unionByName, [removed_orders, removed_lines, late_orders, late_lines]), now)
    ok, silver_rows = _silver_gate(wh, now)
    if ok:
        wh.overwrite("gold_fact_compras", layers.gold_fact(wh.read("silver_compras"), wh.read("silver_detalles"), now), now,
                     rebalance=False)
    return _gate_frame(wh.spark, bronze_rows + silver_rows)


# --------------------------------------------------------------------------- incremental steps


def typed_lines(land: Landing, now: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Typed lines of a landing with ``landed_at``: every landed version of
    those with a line id, and the rows without one for quarantine."""
    typed = layers.silver_lines_with_landed_at(layers.landed_lines(land), now)
    return typed.where(F.col("detalle_id").isNotNull()), typed.where(F.col("detalle_id").isNull())


def latest_lines(land: Landing, now: _dt.datetime) -> DataFrame:
    """One typed row per line id of a landing: the version landed last."""
    return latest_per_key(typed_lines(land, now)[0], ["detalle_id"], "landed_at").drop("landed_at")


def refresh_silver_orders(wh: Warehouse, bronze_orders: DataFrame, as_of: _dt.date,
                          now: _dt.datetime) -> int:
    """Replaces the months from the cutoff on (and the NULL month) with freshly
    typed orders; older months stay exactly as they were."""
    cutoff = cutoff_period(as_of)
    batch = layers.silver_orders(bronze_orders, as_of).where(F.col("periodo") >= cutoff)
    return wh.replace_partitions("silver_compras", batch, keep=period_before(cutoff), now=now)


def upsert_silver_lines(wh: Warehouse, land: Landing, now: _dt.datetime) -> int:
    """Merges the landing's latest line versions into silver lines by line id.

    The merged table is written as a new version (the staging copy) and
    published only once complete.  Rows without a line id are quarantined.
    """
    landed, quarantined = typed_lines(land, now)
    merged = merge_upsert(wh.read("silver_detalles"), landed, ["detalle_id"], "landed_at")
    version = wh.overwrite("silver_detalles", merged, now)
    wh.overwrite(LINES_QUARANTINE, quarantined.drop("landed_at"), now)
    return version


def refresh_gold(wh: Warehouse, as_of: _dt.date, now: _dt.datetime) -> int:
    """Rebuilds the fact's months from the cutoff on: in-window orders (only
    those partitions are read) joined to all lines.  Lines of older orders are
    mostly dropped before they are dealt by invoice."""
    cutoff = cutoff_period(as_of)
    orders = wh.read("silver_compras", partitions=period_at_or_after(cutoff)).where(
        F.col("periodo") >= cutoff
    )
    batch = layers.gold_fact(orders, wh.read("silver_detalles"), now)
    with session_settings(wh.spark, FILTERED_JOIN_CONF):
        return wh.replace_partitions("gold_fact_compras", batch, keep=period_before(cutoff), now=now, rebalance=False)


def load_incremental(wh: Warehouse, landing_dir: str, as_of=schemas.DEFAULT_AS_OF,
                     now: _dt.datetime = schemas.DEFAULT_NOW, mode: str = INCREMENTAL,
                     stop_after: str | None = None, prefix: str = "") -> DataFrame:
    """Reloads bronze, refreshes recent months of silver orders and gold and
    upserts all lines, gated after bronze and silver.  Returns the gate rows
    this run appended."""
    as_of = validate_request(mode, as_of)
    if mode != INCREMENTAL:
        raise ValueError("load_incremental runs the incremental mode only")
    spark = wh.spark
    land = Landing(spark, landing_dir, as_of, prefix)
    # Reads of a table never written return it empty, so no table needs
    # creating first; a failed gate leaves later tables exactly as they were.
    ok, rows = _bronze(wh, land, now, stop_after)
    if not ok:
        return _gate_frame(spark, rows)
    refresh_silver_orders(wh, wh.read("bronze_compras"), as_of, now)
    _step(stop_after, "silver_compras")
    upsert_silver_lines(wh, land, now)
    _step(stop_after, "silver_detalles")
    ok, silver_rows = _silver_gate(wh, now)
    rows = rows + silver_rows
    if ok:
        refresh_gold(wh, as_of, now)
        _step(stop_after, "gold_fact_compras")
    return _gate_frame(spark, rows)


def run_load(wh: Warehouse, landing_dir: str, mode: str, as_of, now: _dt.datetime = schemas.DEFAULT_NOW,
             stop_after: str | None = None, prefix: str = "") -> DataFrame:
    """Runs the load that ``mode`` names; an unknown mode raises before any write."""
    as_of = validate_request(mode, as_of)
    if mode == HISTORICAL:
        return load_historical(wh, landing_dir, as_of, now, stop_after=stop_after, prefix=prefix)
    return load_incremental(wh, landing_dir, as_of, now, stop_after=stop_after, prefix=prefix)
