"""Readers of the landing zone.

The landing holds three delivered tables: in-store order rows, online order
records (one JSON document per row, as text) and store line rows.  Every
business value is text exactly as delivered; ``landed_at`` is when the file
carrying the row arrived.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas

STORE_ORDERS = "store_orders"
ONLINE_ORDERS = "online_orders"
ORDER_LINES = "order_lines"
QUALITY_LOG = "quality_log"
LOAD_REQUESTS = "load_requests"

# Online records are read with every known key as text so that no value is
# retyped: a JSON number keeps its digits and quoted text keeps its zeros.
# The end mark is a member of the element that closes the array a record is read in.
END_MARK = "_end_of_record"
ONLINE_RECORD_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in [*schemas.ONLINE_ORDER_RENAMES, END_MARK]])

# A known key whose value is a JSON number.  Inside a text value the key's
# quotes would be escaped, so only real members match.
NUMBER_MEMBER = (
    r'("(?:' + "|".join(schemas.ONLINE_ORDER_RENAMES)
    + r')"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'
)


def table_path(landing_dir: str, name: str) -> str:
    return f"{landing_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Reads one landing table stored as Parquet."""
    return spark.read.parquet(table_path(landing_dir, name))


def landed_before(as_of: _dt.date | None) -> Column | None:
    """Predicate selecting rows that landed before ``as_of`` plus one day (UTC)."""
    if as_of is None:
        return None
    limit = _dt.datetime.combine(as_of + _dt.timedelta(days=1), _dt.time(0), tzinfo=schemas.UTC)
    return F.col("landed_at") < F.lit(limit)


def as_of_landing(df: DataFrame, as_of: _dt.date | None) -> DataFrame:
    """The rows of a landing table as they stood at the end of ``as_of`` (UTC).

    The predicate is on a plain column, so it reaches the Parquet scan.
    """
    cond = landed_before(as_of)
    return df if cond is None else df.where(cond)


def parse_online_records(online: DataFrame) -> DataFrame:
    """Adds ``j``, the record parsed as text fields, and ``valid``.

    A record is valid when it is exactly one JSON object.  Truncated text,
    broken syntax, single quotes, ``NaN``, text after the object, a second
    object and JSON values that are not objects are invalid.  The record is
    read as an element of an array that a marked element closes; whatever
    stands beside the object breaks the array, ends it before the mark or adds
    an element.  Numbers of known keys are quoted first, which keeps their
    digits as written.  Each record is parsed once: the parse runs inside a
    one-element ``inline`` so that filters on its result stay above it instead
    of being pushed down as repeated parses.
    """
    text = F.regexp_replace(F.col("record"), NUMBER_MEMBER, '$1"$2"')
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":"1"}}]')), T.ArrayType(ONLINE_RECORD_SCHEMA),
        {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    out = online.select(*online.columns, F.inline(F.array(F.struct(parsed.alias("_all")))))
    closed = F.get("_all", F.lit(1))[END_MARK].isNotNull()
    one = F.coalesce((F.size("_all") == 2) & F.get("_all", F.lit(0)).isNotNull() & closed, F.lit(False))
    return out.withColumns({"j": F.get("_all", F.lit(0)), "valid": one}).drop("_all")


class Landing:
    """The three landing tables of one landing folder, optionally as of a date.

    ``prefix`` names another set of the three tables in the same folder, such
    as ``checked_`` for files whose senders keep the quality rules.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, as_of: _dt.date | None = None, prefix: str = ""):
        self.prefix = prefix
        self.spark = spark
        self.landing_dir = landing_dir
        self.as_of = as_of

    def _read(self, name: str) -> DataFrame:
        return as_of_landing(read_table(self.spark, self.landing_dir, self.prefix + name), self.as_of)

    @property
    def store_orders(self) -> DataFrame:
        return self._read(STORE_ORDERS)

    @property
    def online_orders(self) -> DataFrame:
        return self._read(ONLINE_ORDERS)

    @property
    def order_lines(self) -> DataFrame:
        return self._read(ORDER_LINES)

    def quality_log(self) -> DataFrame:
        return read_table(self.spark, self.landing_dir, QUALITY_LOG)

    def load_requests(self) -> DataFrame:
        return read_table(self.spark, self.landing_dir, LOAD_REQUESTS)
