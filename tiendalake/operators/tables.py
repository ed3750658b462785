"""Warehouse tables on plain Parquet with all-or-nothing publishing.

Every write of a table goes to a new folder under the table's root.  The
write becomes visible only when one row per live partition (plus a header
row) is appended to the table's publish log, a small append-only Parquet
folder; readers take the highest published version.  A job stopped at any
point therefore leaves each table either at its old version or at its new
one, never a mix, and rerunning the job simply publishes a newer version.

Nothing is ever deleted: earlier versions stay on storage.  A partitioned
table can publish a version that keeps some partitions of the previous
version by reference, so an incremental refresh rewrites only the months it
replaces.  The design assumes one writer per table at a time.
"""

from __future__ import annotations

import datetime as _dt
import math
import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..session import saved_table
from .frames import project_contract

MANIFEST = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("part", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("tag", T.StringType()),
    ]
)
# Folders of a table are named like partitions, so that one scan reads many.
PUBLICATION = "publication"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Versions per folder of the publish log.
EPOCH_VERSIONS = 256
_EPOCH_SEGMENT = re.compile(r"/epoch=([0-9]+)/")


class Warehouse:
    """The five data tables and the quality log of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str, tables=schemas.TABLES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = dict(tables)
        # Published state of each table as this instance last read or wrote
        # it; with one writer per table it stays current between publishes.
        self._state: dict[str, tuple[int, list[tuple[str, str | None]]]] = {}

    # ------------------------------------------------------------------ layout

    def table_root(self, name: str) -> str:
        return f"{self.root}/{name}"

    def manifest_path(self, name: str) -> str:
        return f"{self.table_root(name)}/_published"

    def log_path(self) -> str:
        return f"{self.root}/{schemas.LOG_TABLE}"

    def schema(self, name: str) -> T.StructType:
        return self.tables[name][0]

    def partition_column(self, name: str) -> str | None:
        return self.tables[name][1]

    # ------------------------------------------------------------------ manifest

    def _epoch_path(self, name: str, version: int) -> str:
        return f"{self.manifest_path(name)}/epoch={version // EPOCH_VERSIONS:06d}"

    def _manifest(self, name: str) -> DataFrame | None:
        """The publish log of the newest epoch.

        Every version lists all of its live entries, so the newest version is
        always found in the newest epoch; older epochs are only listed, never
        read, and a long-running stream that publishes per micro-batch keeps
        its reads short.
        """
        try:
            files = self.spark.read.schema(MANIFEST).parquet(self.manifest_path(name)).inputFiles()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        epochs = sorted({m.group(1) for f in files if (m := _EPOCH_SEGMENT.search(f))})
        if not epochs:
            return None
        return self.spark.read.schema(MANIFEST).parquet(f"{self.manifest_path(name)}/epoch={epochs[-1]}")

    def current(self, name: str) -> tuple[int, list[tuple[str, str | None]]] | None:
        """The published version and its (folder, partition) entries.

        Only the manifest rows of the latest version reach the driver: one
        per live partition, a number bounded by the months of the table.
        """
        if name in self._state:
            return self._state[name]
        man = self._manifest(name)
        if man is None:
            return None
        latest = man.agg(F.max("version")).scalar()
        rows = man.where(F.col("version") == latest).collect()
        if not rows:
            return None
        version = rows[0]["version"]
        entries = [(r["folder"], r["part"]) for r in rows if r["kind"] == "partition"]
        if self.partition_column(name) is None:
            entries = [(r["folder"], None) for r in rows if r["kind"] == "version"]
        self._state[name] = (version, entries)
        return version, entries

    def _publish(self, name: str, version: int, header_folder: str,
                 entries: Iterable[tuple[str, str | None]], now: _dt.datetime | None,
                 tag: str | None = None) -> None:
        entries = list(entries)
        stamp = now or _dt.datetime.now(tz=schemas.UTC)
        rows = [(version, header_folder, "version", None, stamp, tag)]
        rows += [(version, folder, "partition", part, stamp, tag) for folder, part in entries]
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(
            self._epoch_path(name, version)
        )
        if self.partition_column(name) is None:
            self._state[name] = (version, [(header_folder, None)])
        else:
            self._state[name] = (version, entries)

    def _new_folder(self, name: str, version: int) -> str:
        return f"{self.table_root(name)}/{PUBLICATION}=v{version:06d}-{uuid.uuid4().hex[:8]}"

    # ------------------------------------------------------------------ reads

    def read(self, name: str, partitions: Callable[[str | None], bool] | None = None) -> DataFrame:
        """The published rows of a table with its declared schema and order.

        ``partitions`` optionally selects partition values before any file is
        read, so only the chosen months are listed and scanned.
        """
        schema = self.schema(name)
        cur = self.current(name)
        if cur is None:
            return self.spark.createDataFrame([], schema)
        _, entries = cur
        part_col = self.partition_column(name)
        if part_col is None:
            return project_contract(self.spark.read.schema(schema).parquet(entries[0][0]), schema)
        chosen = [(folder, part) for folder, part in entries if partitions is None or partitions(part)]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        # Both columns of the condition are partition columns: files that an
        # earlier publication holds but this one replaced are never opened.
        live = F.concat(F.col(PUBLICATION), F.lit("/"), F.coalesce(F.col(part_col), F.lit(NULL_PARTITION)))
        out = self.spark.read.schema(T.StructType([*schema.fields, T.StructField(PUBLICATION, T.StringType())])).option(
            "basePath", self.table_root(name)).parquet(*sorted({folder for folder, _ in chosen}))
        out = out.where(live.isin([f"{f.rsplit('=', 1)[1]}/{NULL_PARTITION if p is None else p}" for f, p in chosen]))
        return project_contract(out, schema)

    def version(self, name: str) -> int:
        cur = self.current(name)
        return 0 if cur is None else cur[0]

    def tags(self, name: str) -> DataFrame | None:
        """Versions of the newest epoch with the tags their writers gave them."""
        man = self._manifest(name)
        return None if man is None else man.where(F.col("kind") == "version").select("version", "tag")

    def has_tag(self, name: str, tag: str) -> bool:
        """Whether a version of the newest epoch carries ``tag``; used to make
        a replayed streaming batch, always the latest one attempted, a no-op."""
        tags = self.tags(name)
        return tags is not None and tags.where(F.col("tag") == tag).limit(1).count() > 0

    # ------------------------------------------------------------------ writes

    def _write(self, name: str, df: DataFrame, version: int,
               rebalance: bool = True) -> tuple[str, list[tuple[str, str | None]]]:
        schema = self.schema(name)
        part_col = self.partition_column(name)
        declared, found = ({f.name: f.dataType for f in t.fields} for t in (schema, df.schema))
        if declared != found:
            wrong = sorted(c for c in declared.keys() | found.keys() if declared.get(c) != found.get(c))
            raise ValueError(f"columns {wrong} of the rows for {name} are not those that the table declares")
        folder = self._new_folder(name, version)
        data = project_contract(df, schema)
        if part_col is None:
            data.write.mode("errorifexists").parquet(folder)
            return folder, [(folder, None)]
        if rebalance:
            # Each month's rows are spread over evenly sized files.
            data = data.hint("rebalance", part_col)
        data.write.mode("errorifexists").partitionBy(part_col).parquet(folder)
        return folder, [(folder, p) for p in self._folder_partitions(folder, part_col)]

    def _folder_partitions(self, folder: str, part_col: str) -> list[str | None]:
        """The distinct partition values of a written folder; no other column is read."""
        only = T.StructType([T.StructField(part_col, T.StringType())])
        rows = self.spark.read.schema(only).option("basePath", folder).parquet(folder).distinct().collect()
        return sorted((r[0] for r in rows), key=lambda v: (v is None, v or ""))

    def overwrite(self, name: str, df: DataFrame, now: _dt.datetime | None = None,
                  tag: str | None = None, rebalance: bool = True) -> int:
        """Replaces all rows (and for partitioned tables all partitions).

        Rows of a partitioned table are dealt by partition before the write.
        Without ``rebalance`` each task writes what it holds, one file per
        partition: for wide rows that a join has just dealt evenly.
        """
        version = self.version(name) + 1
        folder, entries = self._write(name, df, version, rebalance)
        self._publish(name, version, folder, entries, now, tag)
        return version

    def replace_partitions(self, name: str, batch: DataFrame, keep: Callable[[str | None], bool],
                           now: _dt.datetime | None = None, tag: str | None = None, rebalance: bool = True) -> int:
        """Publishes the previous version's partitions for which ``keep`` is
        true, unchanged and by reference, plus every partition of ``batch``.

        Partitions of the previous version that are not kept and not in the
        batch disappear from the new version.  ``rebalance`` is that of
        :meth:`overwrite`.
        """
        if self.partition_column(name) is None:
            raise ValueError(f"{name} is not partitioned")
        cur = self.current(name)
        kept = [] if cur is None else [(f, p) for f, p in cur[1] if keep(p)]
        version = (0 if cur is None else cur[0]) + 1
        folder, entries = self._write(name, batch, version, rebalance)
        clash = {p for _, p in entries} & {p for _, p in kept}
        if clash:
            raise ValueError(f"batch rows fall in kept partitions of {name}: {sorted(map(str, clash))}")
        self._publish(name, version, folder, kept + entries, now, tag)
        return version

    def create(self, now: _dt.datetime | None = None) -> None:
        """Publishes an empty first version of every table that has none, so
        that an incremental load can run before any historical one."""
        for name in self.tables:
            if self.current(name) is None:
                self.overwrite(name, self.spark.createDataFrame([], self.schema(name)), now)

    def reset(self, name: str, now: _dt.datetime | None = None) -> int:
        """Leaves ``name`` empty with its declared schema (a new, empty version)."""
        return self.overwrite(name, self.spark.createDataFrame([], self.schema(name)), now)

    def register_views(self) -> None:
        """Exposes the published version of every table as a temporary view."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)
        self.read_log().createOrReplaceTempView(schemas.LOG_TABLE)

    # ------------------------------------------------------------------ quality log

    def read_log(self) -> DataFrame:
        try:
            return self.spark.read.schema(schemas.QUALITY_LOG).parquet(self.log_path())
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], schemas.QUALITY_LOG)
            raise

    def append_log(self, rows: DataFrame) -> None:
        """Appends rule rows (ids already assigned) to the quality log."""
        out = project_contract(rows, schemas.QUALITY_LOG)
        out.coalesce(1).write.mode("append").parquet(self.log_path())

    def import_log(self, history: DataFrame) -> None:
        """Brings an existing log's rows, ids included, into this warehouse."""
        project_contract(history, schemas.QUALITY_LOG).write.mode("append").parquet(self.log_path())

    # ------------------------------------------------------------------ maintenance

    def compact(self, name: str, column: str, rows_per_file: int = 2_000_000,
                now: _dt.datetime | None = None) -> int:
        """Rewrites a table into files holding disjoint, ascending ranges of
        ``column`` (NULLs together), sized by the table's row count.

        The content is unchanged; the rewrite is published like any write, so
        readers switch to it only once every new file is complete.
        """
        if self.partition_column(name) is not None:
            raise ValueError("compaction applies to unpartitioned tables")
        df = self.read(name)
        return self.overwrite(name, clustered(df, column, df.count(), rows_per_file), now)


def period_at_or_after(cutoff: str) -> Callable[[str | None], bool]:
    """Partition filter: months from ``cutoff`` on, plus the NULL month."""
    return lambda p: p is None or p >= cutoff


def period_before(cutoff: str) -> Callable[[str | None], bool]:
    """Partition filter: months strictly before ``cutoff`` (never NULL)."""
    return lambda p: p is not None and p < cutoff


def clustered(df: DataFrame, column: str, n_rows: int, rows_per_file: int = 2_000_000) -> DataFrame:
    """``df``, of about ``n_rows`` rows, dealt and sorted for a write into files
    that hold disjoint, ascending ranges of ``column`` (NULLs together)."""
    n_files = max(1, math.ceil(n_rows / rows_per_file))
    return df.repartitionByRange(n_files, F.col(column).asc_nulls_first()).sortWithinPartitions(column)


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Update-all / insert-all merge: the source row with the greatest
    ``order_col`` (never NULL, and no column of the target) replaces the target
    row with the same keys, new keys are inserted, nothing is deleted.

    The keys alone are counted first.  Whole rows are dealt by key only where
    needed: those of the source if it holds several versions of a key, those
    of the target if some of its keys are not in the source.  Target rows with
    a NULL key match nothing and stay; source rows must have their keys.
    """
    keyless = F.lit(False)
    for k in keys:
        keyless = keyless | F.col(k).isNull()
    keyed = target.where(~keyless)
    versions = keyed.select(*keys, F.lit(0).alias("_new")).unionByName(source.select(*keys, F.lit(1).alias("_new")))
    open_keys = saved_table(versions.groupBy(*keys).agg(F.sum("_new").alias("_new")).where("_new != 1"), "open-keys")
    n = open_keys.agg(F.count_if(F.col("_new") == 0).alias("unmatched"), F.count_if(F.col("_new") > 1).alias("repeated")).first()
    newest = latest_per_key(source, keys, order_col) if n["repeated"] else source
    merged = newest.select(*target.columns).unionByName(target.where(keyless))
    if n["unmatched"]:
        kept = keyed.join(open_keys.where("_new = 0"), keys, "left_semi").withColumn(order_col, F.lit(0))
        merged = merged.unionByName(latest_per_key(kept, keys, order_col).select(*target.columns))
    return merged


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``; ties are
    broken by the other columns, so the pick is repeatable.

    ``max`` over a struct aggregates partially on the map side, so keys with
    many versions are reduced before the shuffle.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    agg = df.groupBy(*keys).agg(F.max(F.struct(order_col, *others)).alias("_v"))
    return agg.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in [order_col, *others]]).select(*df.columns)
