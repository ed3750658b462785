"""Dense number keys for tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved_table


def numbered(df: DataFrame, name: str, order_by: Sequence[str], base: int | Column = 0) -> DataFrame:
    """``df`` with ``name``: base + 1, base + 2, ... in ``order_by`` order (NULL first).

    Sorted ranges number their own rows, and one row for each range says how
    many rows came before, so no task sees the whole table.  The ranges are
    written once to the shared folder, so that a lost executor can't deal them
    anew and repeat a number.
    """
    at, part = F.col("_at"), F.shiftright("_at", 33)
    ranges = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    rows = saved_table(ranges.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    # One row per range, a number that the session's settings bound.
    sizes = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows")).select(
        "_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_before"))
    start = base if isinstance(base, Column) else F.lit(base)
    number = start + F.col("_before") + at - F.shiftleft(part, 33) + 1
    return rows.join(F.broadcast(sizes), part == F.col("_part")).withColumn(name, number.cast("bigint")).drop("_at", "_part", "_before")
