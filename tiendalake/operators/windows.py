"""Order statistics and per-key sequences that stay parallel under skew.

Grouped windows put every row of a key into one task.  The operators here
avoid that wherever a key can be hot (a corporate customer, a best-selling
product): medians are computed over pre-aggregated ``(key, value, count)``
rows, and per-key sequences are numbered day by day and stitched together from
a summary of one row per key and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Per key, the value at position ceil(n/2) of its sorted non-NULL values
    (duplicates counted).

    Values are first counted per ``(key, value)`` with map-side partial
    aggregation, so a key's window holds its distinct values only, however
    many rows the key has.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    cum = counts.withColumns({"_cum": F.sum("_c").over(ordered), "_n": F.sum("_c").over(whole)})
    target = F.ceil(F.col("_n") / 2)
    pick = cum.where((F.col("_cum") >= target) & (F.col("_cum") - F.col("_c") < target))
    return pick.select(*keys, F.col(value).alias(out), F.col("_n").alias(f"{out}_n"))


def daily_sequence(df: DataFrame, key: str, day: str, order_by: str) -> DataFrame:
    """Adds ``seq`` (1-based position within ``key`` by ``day``, then
    ``order_by``) and ``prev_<day>`` (the day of the previous row of the key).

    ``(key, day, order_by)`` must be unique.  Rows are numbered within their
    key and day; a summary of one row per key and day says how many rows came
    on earlier days.  A key's window therefore holds one row per day, however
    many rows the key has.
    """
    days = df.groupBy(key, day).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy(day)
    days = days.select(
        key, day, (F.sum("_n").over(earlier) - F.col("_n")).alias("_before"), F.lag(day).over(earlier).alias("_last"))
    numbered = df.withColumn("_rn", F.row_number().over(Window.partitionBy(key, day).orderBy(order_by)))
    return numbered.join(days, [key, day]).withColumns({
        "seq": (F.col("_before") + F.col("_rn")).cast("int"),
        f"prev_{day}": F.when(F.col("_rn") == 1, F.col("_last")).otherwise(F.col(day)),
    }).drop("_rn", "_before", "_last")
