"""Frame-level operators: renames, tags, stamps, projections, unions, previews
and counting aggregates.  All are lazy DataFrame transformations."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import cutoff_period


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Renames columns by name; absent names are ignored, others pass through."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def tag_source(df: DataFrame, name: str, value: str) -> DataFrame:
    """Adds a constant text column, e.g. the sales channel."""
    return df.withColumn(name, F.lit(value))


def stamp_load_time(df: DataFrame, name: str, now: _dt.datetime | None = None) -> DataFrame:
    """Adds the load time; pass ``now`` for repeatable runs."""
    return df.withColumn(name, F.lit(now).cast("timestamp") if now else F.current_timestamp())


def stamp_as_of(df: DataFrame, name: str, as_of: _dt.date) -> DataFrame:
    """Adds the as-of date as a DATE column."""
    return df.withColumn(name, F.lit(as_of).cast("date"))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.drop(*names)


def project_contract(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Selects and orders a table's columns, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def filter_load_window(df: DataFrame, mode: str, as_of: _dt.date, column: str = "periodo") -> DataFrame:
    """Historical keeps every row; incremental keeps months from the cutoff on.

    NULL months drop out of an incremental window.
    """
    if mode == "Historico":
        return df
    return df.where(F.col(column) >= F.lit(cutoff_period(as_of)))


def union_channels(frames: Sequence[DataFrame]) -> DataFrame:
    """Stacks frames by column name, keeping duplicates; missing columns are NULL."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def preview(df: DataFrame, n: int = 10, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """A first page of ``n`` rows, stable when ``order_by`` is given.

    Spark plans an ordered limit as a top-k per partition followed by a merge
    of at most ``n`` rows per partition, so no full sort happens.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def count_where(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """One row with, per name, the rows where the predicate is TRUE.

    All predicates share one scan and one aggregation.
    """
    return df.agg(*[F.count_if(p).cast("long").alias(name) for name, p in predicates.items()])


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys seen more than once, with their row counts; NULLs form one group."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)
