"""The warehouse tables under names of Spark's catalog.

Every table is an external Parquet table with its declared columns.  Its
location, and that of each of its partitions, is where the warehouse has
published the rows, so readers by name see the last published version.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from .tables import NULL_PARTITION, Warehouse

NAMED = ("bronze_compras", "bronze_detalles", "silver_compras", "silver_detalles", "gold_fact_compras")


class NamedTables:
    """The data tables and the quality log of ``warehouse`` in ``database``."""

    def __init__(self, warehouse: Warehouse, database: str, names: Iterable[str] = NAMED):
        self.warehouse, self.database, self.names = warehouse, database, tuple(names)
        self.spark = warehouse.spark

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create(self) -> None:
        """Creates the database and the tables that are missing; others keep their rows."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        self.warehouse.create()
        for table in self.names:
            column, entries = self.warehouse.partition_column(table), self.warehouse.current(table)[1]
            # The rows of a partitioned table lie where its partitions say.
            location = f"{self.warehouse.table_root(table)}/_partitions" if column else entries[0][0]
            self._create(table, self.warehouse.schema(table), column, location)
        self._create(schemas.LOG_TABLE, schemas.QUALITY_LOG, None, self.warehouse.log_path())
        self.refresh()

    def _create(self, table: str, schema, partition: str | None, location: str) -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        by = f"PARTITIONED BY (`{partition}`)" if partition else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}) USING parquet {by} LOCATION '{location}'")

    def refresh(self) -> None:
        """Points every name to the rows last published.

        For a partitioned table these are its months: new ones are added,
        rewritten ones moved and those that are gone dropped.
        """
        for table in self.names:
            column, entries = self.warehouse.partition_column(table), self.warehouse.current(table)[1]
            if column is None:
                self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{entries[0][0]}'")
            else:
                self._refresh_partitions(table, column, entries)
            self.spark.catalog.refreshTable(self.name(table))
        self.spark.catalog.refreshTable(self.name(schemas.LOG_TABLE))

    def _refresh_partitions(self, table: str, column: str, entries: list[tuple[str, str | None]]) -> None:
        live = {NULL_PARTITION if p is None else p: folder for folder, p in entries}
        known = {r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()}
        known = {NULL_PARTITION if p == "null" else p for p in known}
        for part in sorted(known - set(live)):
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP PARTITION ({_spec(column, part)})")
        for part, folder in sorted(live.items()):
            location = f"'{folder}/{column}={part}'"
            if part in known:
                self.spark.sql(f"ALTER TABLE {self.name(table)} PARTITION ({_spec(column, part)}) SET LOCATION {location}")
            else:
                self.spark.sql(f"ALTER TABLE {self.name(table)} ADD PARTITION ({_spec(column, part)}) LOCATION {location}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def stock(self) -> DataFrame:
        """Columns, rows and months of every table, as a reader finds it by name."""
        counts = None
        for table in (*self.names, schemas.LOG_TABLE):
            df = self.read(table)
            months = F.count_distinct("periodo") if "periodo" in df.columns else F.lit(None).cast("bigint")
            row = df.agg(F.lit(table).alias("tabla"), F.lit(len(df.columns)).alias("n_columns"), F.count("*").alias("n_rows"),
                         months.alias("n_periodos"))
            counts = row if counts is None else counts.unionByName(row)
        return counts


def _spec(column: str, part: str) -> str:
    return f"`{column}`=null" if part == NULL_PARTITION else f"`{column}`='{part}'"
