"""Structured Streaming jobs over the landing zone.

Each landing table is read as a file stream: new files of the table are
picked up as they arrive, and every query keeps its progress in a checkpoint
folder, so a stopped job resumes where it left off.

* Raw landing (bronze orders and lines, invalid-record quarantine) uses the
  Parquet file sink, whose commit log makes every micro-batch land exactly
  once.
* Keyed views (latest line versions, latest order status, quality counts,
  landing counts) keep their state in Spark's state store and merge each
  micro-batch's updated keys into a warehouse table with ``foreachBatch``.
  The table version is tagged with the batch id, so a batch replayed after a
  failure is skipped.
* Monthly revenue joins the order and line streams without a watermark, so a
  line arriving months after its order still meets it.

``run_available`` processes everything that has arrived and returns; the
same queries run continuously with any other trigger.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions import columns as C
from ..operators import frames, quality
from ..operators.tables import Warehouse
from ..plans import layers
from ..sources.landing import ONLINE_ORDERS, ORDER_LINES, STORE_ORDERS, parse_online_records

log = logging.getLogger(__name__)


def landing_schema(spark: SparkSession, landing_dir: str, name: str) -> T.StructType:
    """The schema of a landing table, read once from its files."""
    return spark.read.parquet(stream_path(landing_dir, name)).schema


def stream_path(landing_dir: str, name: str) -> str:
    """Glob of a landing table's files (or folders) inside the landing."""
    return f"{landing_dir.rstrip('/')}/{name}*.parquet"


# Files per micro-batch: a backlog of deliveries is worked off in bounded
# batches, each a restart point, instead of one batch of everything.
MAX_FILES_PER_TRIGGER = 1000

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state_store(spark: SparkSession) -> None:
    """Keeps streaming state in RocksDB on executor disk, checkpointed to the
    shared folder, unless the session already names a state store: keyed
    state grows with the number of orders and lines, not with a batch."""
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)


def read_stream(spark: SparkSession, landing_dir: str, name: str,
                max_files: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """A landing table as a file stream with its declared schema."""
    use_disk_state_store(spark)
    reader = spark.readStream.schema(landing_schema(spark, landing_dir, name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(landing_dir, name))


class StreamWarehouse:
    """Where streaming jobs keep their outputs and checkpoints."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def sink(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def tables(self, name: str, schema: T.StructType, partition: str | None = None) -> Warehouse:
        return Warehouse(self.spark, self.root, {name: (schema, partition)})


def run_available(queries: list[StreamingQuery]) -> None:
    """Waits for queries started with the available-now trigger to finish."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _file_sink(df: DataFrame, sw: StreamWarehouse, name: str, trigger_once: bool = True) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", sw.sink(name)).option(
        "checkpointLocation", sw.checkpoint(name)
    ).outputMode("append")
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def upsert_batches(sw: StreamWarehouse, name: str, schema: T.StructType, keys: list[str],
                   prefer: str | None = None, on_batch: Callable[[DataFrame, int], None] | None = None,
                   query: str = "batch", partition: tuple[str, Column] | None = None):
    """A ``foreachBatch`` function that merges each batch's rows into table
    ``name`` by ``keys``, exactly once per batch id.

    With ``prefer``, a batch row replaces the table row only when its
    ``prefer`` value is not older; otherwise the batch row always wins.

    With ``partition`` (a column name and its expression over the row, a
    function of the keys), the table is partitioned by it and a batch
    rewrites only the partitions its rows fall in; the others are kept by
    reference.  The partition values of a batch, a short list, are the only
    data brought to the driver.
    """
    part_name = partition[0] if partition else None
    full = schema if partition is None else T.StructType(
        list(schema.fields) + [T.StructField(part_name, T.StringType())]
    )
    tables = sw.tables(name, full, part_name)

    def combine(current: DataFrame, incoming: DataFrame) -> DataFrame:
        if prefer is None:
            kept = current.join(incoming.select(*keys), keys, "left_anti")
            return kept.unionByName(incoming)
        both = current.unionByName(incoming)
        others = [c for c in full.names if c not in keys and c != prefer]
        return both.groupBy(*keys).agg(F.max(F.struct(prefer, *others)).alias("_v")).select(
            *keys, *[F.col(f"_v.{c}").alias(c) for c in [prefer, *others]]
        )

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The batch is read by the merge, by its partition list and by on_batch.
        batch.persist()
        try:
            if not tables.has_tag(name, f"{query}-{batch_id}"):
                publish(batch, f"{query}-{batch_id}")
            # Also for a replayed batch: the run may have stopped right after publishing.
            if on_batch is not None:
                on_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def publish(batch: DataFrame, tag: str) -> None:
        incoming = batch.select(*schema.names)
        if partition is None:
            tables.overwrite(name, combine(tables.read(name), incoming), tag=tag)
        else:
            incoming = incoming.withColumn(part_name, partition[1].cast("string"))
            touched = {r[0] for r in incoming.select(part_name).distinct().collect()}
            current = tables.read(name, partitions=lambda p: p in touched)
            tables.replace_partitions(name, combine(current, incoming),
                                      keep=lambda p: p not in touched, tag=tag)

    return merge, tables


# Batches appended to a log-structured table before it is folded into one
# partition again.
COMPACT_EVERY = 64


def append_batches(sw: StreamWarehouse, name: str, schema: T.StructType, keys: list[str],
                   compact_every: int | None = None, fold: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that appends each batch's updated keys, with
    their full current state, as a new partition of table ``name``, and a
    reader that takes the newest entry per key.

    Earlier partitions are kept by reference, so a batch writes only its own
    rows however random its keys.  Every ``compact_every`` batches the table
    is folded into one partition holding the newest entry per key, which keeps
    both reads and the publish log short.  Batch ids tag the versions, so a
    replayed batch is skipped.

    With ``fold``, entries of a key are not replaced but combined: it takes
    rows of ``schema`` and returns one per key.
    """
    every = compact_every or COMPACT_EVERY
    full = T.StructType(list(schema.fields) + [T.StructField("lote", T.StringType())])
    tables = sw.tables(name, full, "lote")
    others = [c for c in schema.names if c not in keys]

    def newest(df: DataFrame) -> DataFrame:
        if fold is not None:
            return fold(df)
        agg = df.groupBy(*keys).agg(F.max(F.struct("lote", *others)).alias("_v"))
        return agg.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in [*others, "lote"]])

    def append(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if tables.has_tag(name, tag):
            return
        lote = f"{batch_id:012d}"
        rows = batch.select(*schema.names).withColumn("lote", F.lit(lote))
        if batch_id > 0 and batch_id % every == 0:
            folded = newest(tables.read(name).unionByName(rows)).withColumn("lote", F.lit(lote))
            tables.replace_partitions(name, folded, keep=lambda p: False, tag=tag)
        else:
            tables.replace_partitions(name, rows, keep=lambda p: p != lote, tag=tag)

    def read() -> DataFrame:
        return newest(tables.read(name)).select(*schema.names)

    return append, read


# --------------------------------------------------------------------------- raw landing


def _bronze_order_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    store = layers.store_order_rows(read_stream(spark, landing_dir, STORE_ORDERS))
    online = layers.online_order_rows(read_stream(spark, landing_dir, ONLINE_ORDERS))
    both = frames.union_channels([store, online]).drop("landed_at")
    return frames.project_contract(frames.stamp_load_time(both, "fecha_carga"), schemas.BRONZE_ORDERS)


def stream_bronze_orders(spark: SparkSession, landing_dir: str, root: str) -> DataFrame:
    """Lands new in-store rows and valid online records into bronze orders and
    quarantines invalid records; returns the raw orders table."""
    sw = StreamWarehouse(spark, root)
    orders = _file_sink(_bronze_order_stream(spark, landing_dir), sw, "bronze_compras")
    online = read_stream(spark, landing_dir, ONLINE_ORDERS)
    bad = parse_online_records(online).where(~F.col("valid")).select("file_path", "landed_at", "record")
    quarantine = _file_sink(bad, sw, "online_quarantine")
    run_available([orders, quarantine])
    return spark.read.schema(schemas.BRONZE_ORDERS).parquet(sw.sink("bronze_compras"))


def stream_bronze_lines(spark: SparkSession, landing_dir: str, root: str) -> DataFrame:
    """Lands new line rows with their file names into bronze lines."""
    sw = StreamWarehouse(spark, root)
    landed = layers.landed_lines_from(read_stream(spark, landing_dir, ORDER_LINES))
    rows = frames.project_contract(frames.stamp_load_time(landed.drop("landed_at"), "fecha_carga"),
                                   schemas.BRONZE_LINES)
    run_available([_file_sink(rows, sw, "bronze_detalles")])
    return spark.read.schema(schemas.BRONZE_LINES).parquet(sw.sink("bronze_detalles"))


# --------------------------------------------------------------------------- keyed views

LINE_ID_RANGE = 1_000_000

STREAM_LINES = T.StructType(schemas.SILVER_LINES.fields[:-1] + [
    T.StructField("landed_at", T.TimestampType()), schemas.SILVER_LINES.fields[-1]
])


def stream_lines_upsert(spark: SparkSession, landing_dir: str, root: str) -> DataFrame:
    """Keeps typed lines current: per line id the version landed last.

    Each batch is first reduced per line id, then merged into the table
    keeping the later ``landed_at``; rows without a line id go to a
    quarantine file sink.
    """
    sw = StreamWarehouse(spark, root)
    landed = layers.landed_lines_from(read_stream(spark, landing_dir, ORDER_LINES))
    typed = layers.silver_lines_with_landed_at(landed, None).select(*STREAM_LINES.names)
    # Line ids grow as lines are created, so a batch mostly touches the
    # newest id ranges; each range is one partition of the table.
    id_range = ("rango_id", F.floor(F.col("detalle_id") / F.lit(LINE_ID_RANGE)))
    merge, tables = upsert_batches(sw, "silver_detalles", STREAM_LINES, ["detalle_id"], prefer="landed_at",
                                   partition=id_range)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        merge(batch.where(F.col("detalle_id").isNotNull()), batch_id)

    lines = typed.writeStream.foreachBatch(per_batch).option(
        "checkpointLocation", sw.checkpoint("silver_detalles")
    ).trigger(availableNow=True).start()
    quarantine = _file_sink(typed.where(F.col("detalle_id").isNull()), sw, "silver_detalles_quarantine")
    run_available([lines, quarantine])
    return tables.read("silver_detalles").select(*STREAM_LINES.names)


ORDER_STATUS = T.StructType([
    T.StructField("factura_norm", T.StringType()),
    T.StructField("tipo_compra", T.StringType()),
    T.StructField("estado", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("versions", T.LongType()),
])


def _landed_order_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    store = layers.store_order_rows(read_stream(spark, landing_dir, STORE_ORDERS))
    online = layers.online_order_rows(read_stream(spark, landing_dir, ONLINE_ORDERS))
    return frames.union_channels([store, online])


def stream_order_status_latest(spark: SparkSession, landing_dir: str, root: str) -> DataFrame:
    """Latest known status of every order key from both order streams.

    A streaming aggregation keeps, per key, the latest (landed_at, status)
    and the number of versions in the state store; each batch's updated keys
    replace their rows in the table.
    """
    sw = StreamWarehouse(spark, root)
    df = _landed_order_stream(spark, landing_dir).withColumns({
        "factura_norm": C.normalize_code("factura"),
        "_estado": C.decode_status(C.parse_int("estado")),
    }).where(F.col("factura_norm").isNotNull())
    state = df.groupBy("factura_norm", "tipo_compra").agg(
        F.max(F.struct("landed_at", "_estado")).alias("_v"),
        F.count(F.lit(1)).alias("versions"),
    ).select("factura_norm", "tipo_compra", F.col("_v._estado").alias("estado"),
             F.col("_v.landed_at").alias("landed_at"), "versions")
    keys = ["factura_norm", "tipo_compra"]
    append, read = append_batches(sw, "order_status", ORDER_STATUS, keys)
    q = state.writeStream.outputMode("update").foreachBatch(append).option(
        "checkpointLocation", sw.checkpoint("order_status")
    ).trigger(availableNow=True).start()
    run_available([q])
    return read()


LANDING_COUNTS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("dia", T.DateType()),
    T.StructField("invoice", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def stream_landing_counts(spark: SparkSession, landing_dir: str, root: str) -> DataFrame:
    """Rows and distinct invoice texts per landing table and UTC landing day.

    State is kept per (table, day, invoice) so that distinct invoices are
    exact; the per-day report aggregates that state table.
    """
    sw = StreamWarehouse(spark, root)
    store = read_stream(spark, landing_dir, STORE_ORDERS).select(
        F.lit(STORE_ORDERS).alias("source"), "landed_at", F.col("Factura").alias("invoice"))
    online = parse_online_records(read_stream(spark, landing_dir, ONLINE_ORDERS)).select(
        F.lit(ONLINE_ORDERS).alias("source"), "landed_at",
        F.when(F.col("valid"), F.col("j.Factura")).alias("invoice"))
    lines = read_stream(spark, landing_dir, ORDER_LINES).select(
        F.lit(ORDER_LINES).alias("source"), "landed_at", F.col("Factura").alias("invoice"))
    rows = store.unionByName(online).unionByName(lines).withColumn("dia", C.utc_date("landed_at"))
    state = rows.groupBy("source", "dia", "invoice").agg(F.count(F.lit(1)).alias("rows"))
    keys = ["source", "dia", "invoice"]
    # Batches carry recent landing days, so the state table is partitioned
    # by day and a batch rewrites only the days it saw.
    merge, tables = upsert_batches(sw, "landing_counts", LANDING_COUNTS, keys,
                                   partition=("dia_part", F.col("dia")))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        merge(batch.withColumn("invoice", F.coalesce("invoice", F.lit(_NULL_KEY))), batch_id)

    q = state.writeStream.outputMode("update").foreachBatch(per_batch).option(
        "checkpointLocation", sw.checkpoint("landing_counts")
    ).trigger(availableNow=True).start()
    run_available([q])
    counts = tables.read("landing_counts")
    return counts.groupBy("source", "dia").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count_if(F.col("invoice") != _NULL_KEY).alias("invoices"),
    )


# Placeholder key for a NULL invoice inside the state table; NULL keys would
# never match in the merge join.
_NULL_KEY = "\u0000"


QUALITY_COUNTS = T.StructType([
    T.StructField("dia", T.DateType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("n", T.LongType()),
])


def stream_quality_counts(spark: SparkSession, landing_dir: str, root: str,
                          alert: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """The five row-level bronze rules counted per UTC landing day.

    Order and line rows become one stream of per-row rule flags (a rule of
    the other table is simply false), so one streaming aggregation keeps all
    five counts of every landing day, including days on which only one table
    received rows.  After each batch, days whose counts break a rule are
    passed to ``alert`` (by default logged).
    """
    sw = StreamWarehouse(spark, root)
    row_rules = [(i, r) for i, r in enumerate(quality.BRONZE_RULES, start=1) if not r.unique_keys]

    def flags(df: DataFrame, tabla: str) -> DataFrame:
        cols = [
            (r.predicate() if r.tabla == tabla else F.lit(False)).alias(f"f{i}") for i, r in row_rules
        ]
        return df.select(C.utc_date("landed_at").alias("dia"), *cols)

    rows = flags(_landed_order_stream(spark, landing_dir), "bronze_compras").unionByName(
        flags(layers.landed_lines_from(read_stream(spark, landing_dir, ORDER_LINES)), "bronze_detalles")
    )
    daily = rows.groupBy("dia").agg(*[F.count_if(F.col(f"f{i}")).alias(f"c{i}") for i, _ in row_rules])
    structs = [F.struct(F.lit(i).alias("ordinal"), F.col(f"c{i}").cast("long").alias("n")) for i, _ in row_rules]
    long = daily.select("dia", F.inline(F.array(*structs)))

    labels = spark.createDataFrame(
        [(i, r.tabla, r.columna, r.regla) for i, r in row_rules],
        "ordinal INT, tabla STRING, columna STRING, regla STRING",
    )

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        failing = batch.where(F.col("n") > 0).join(F.broadcast(labels), "ordinal")
        if alert is not None:
            alert(failing)
        else:
            alerts = failing.select(F.lit(batch_id).alias("batch"), "dia", "tabla", "columna", "regla", "n")
            alerts.write.mode("append").parquet(sw.sink("quality_alerts"))
            log.warning("quality alerts: %s rules failed on some day of batch %s", alerts.count(), batch_id)

    merge, tables = upsert_batches(sw, "quality_counts", QUALITY_COUNTS, ["dia", "ordinal"],
                                   on_batch=raise_alerts)
    run_available([long.writeStream.outputMode("update").foreachBatch(merge).option(
        "checkpointLocation", sw.checkpoint("quality_counts")
    ).trigger(availableNow=True).start()])
    counts = tables.read("quality_counts").join(F.broadcast(labels), "ordinal")
    return counts.select("dia", "tabla", "columna", "regla", "n", (F.col("n") == 0).alias("cumple"))


# --------------------------------------------------------------------------- joined view


MONTHLY_REVENUE = T.StructType([
    T.StructField("periodo", T.StringType()), T.StructField("tienda", T.StringType()),
    T.StructField("lines", T.LongType()), T.StructField("revenue", T.DoubleType()),
])


def stream_monthly_revenue(spark: SparkSession, landing_dir: str, root: str) -> DataFrame:
    """Monthly lines and revenue per store from arriving orders and lines.

    The typed order and line streams are joined on the invoice with no
    watermark: both sides stay in the join state, so a line (or an order)
    arriving months late still meets its partner and counts in its order's
    month.  Each batch of joined rows is summed per month and store before it
    is stored, exactly once, so what is stored and read grows with the batches
    and stores, not with the lines.
    """
    sw = StreamWarehouse(spark, root)
    orders = layers.silver_orders(
        frames.project_contract(
            frames.stamp_load_time(_landed_order_stream(spark, landing_dir).drop("landed_at"), "fecha_carga"),
            schemas.BRONZE_ORDERS,
        )
    ).select(F.col("factura").alias("o_factura"), "periodo")
    landed = layers.landed_lines_from(read_stream(spark, landing_dir, ORDER_LINES))
    lines = layers.silver_lines(landed.drop("landed_at")).select(
        F.col("factura").alias("l_factura"), "tienda", "subtotal"
    )
    joined = orders.join(lines, F.col("o_factura") == F.col("l_factura"), "inner").select(
        "periodo", "tienda", F.lit(1).cast("long").alias("lines"), F.col("subtotal").alias("revenue")
    )

    def sums(rows: DataFrame) -> DataFrame:
        return rows.groupBy("periodo", "tienda").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))

    append, read = append_batches(sw, "monthly_revenue", MONTHLY_REVENUE, ["periodo", "tienda"], fold=sums)
    run_available([joined.writeStream.foreachBatch(lambda batch, batch_id: append(sums(batch), batch_id)).option(
        "checkpointLocation", sw.checkpoint("monthly_revenue")
    ).trigger(availableNow=True).start()])
    return read()


# --------------------------------------------------------------------------- live fact table

CURRENT_ORDERS = T.StructType([
    T.StructField("factura_norm", T.StringType()), T.StructField("landed_at", T.TimestampType()),
    *[f for f in schemas.BRONZE_ORDERS.fields if f.name != "fecha_carga"],
])


def latest_orders(rows: DataFrame) -> DataFrame:
    """One row of ``CURRENT_ORDERS`` per channel and invoice: the version landed
    last; of equals, the last in the order of its columns, NULL first."""
    keys = ["factura_norm", "tipo_compra"]
    values = [c for c in CURRENT_ORDERS.names if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max(F.struct(*values)).alias("_v"))
    return latest.select(*keys, "_v.*").select(*CURRENT_ORDERS.names)


def stream_gold_fact(spark: SparkSession, landing_dir: str, root: str, as_of=schemas.DEFAULT_AS_OF) -> DataFrame:
    """The fact over the latest version of every order and line, as both arrive.

    Two streams keep one row for every order and every line; the fact joins
    the two tables when it is read.  So a version that is replaced takes its
    fact rows with it, also when its invoice or month changed, and no row comes
    too late.  Unreadable online records and lines without an id are
    quarantined.  Each stream goes on from its checkpoint after a stop.
    """
    sw = StreamWarehouse(spark, root)
    append, read = append_batches(sw, "current_orders", CURRENT_ORDERS, ["factura_norm", "tipo_compra"], fold=latest_orders)
    landed = _landed_order_stream(spark, landing_dir).withColumn("factura_norm", C.normalize_code("factura"))
    orders = landed.where("factura_norm is not null").writeStream.foreachBatch(
        lambda batch, batch_id: append(latest_orders(batch), batch_id)
    ).option("checkpointLocation", sw.checkpoint("current_orders")).trigger(availableNow=True).start()
    bad = parse_online_records(read_stream(spark, landing_dir, ONLINE_ORDERS)).where(~F.col("valid")).select("file_path", "landed_at", "record")
    run_available([orders, _file_sink(bad, sw, "online_quarantine")])
    lines = stream_lines_upsert(spark, landing_dir, root)
    return layers.gold_fact(layers.silver_orders(read(), as_of), lines).drop("fecha_carga")
