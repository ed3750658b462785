"""Readers of delivered landing files: in-store CSV files, online JSON
documents and folders of per-store line files.

Every value is read as text and arrives as it was written, with separators,
quotes, line breaks and outer spaces inside values; an empty field is NULL, a
quoted empty one is empty text.  Columns are mapped by each file's own header
names, and a damaged JSON record costs that record alone.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from .landing import Landing, parse_online_records

# Stands for an empty field while reading, so that quoted empty text stays text.
NO_VALUE = "\uffff"
DELIMITED = {"quote": '"', "escape": '"', "multiLine": True, "nullValue": NO_VALUE, "emptyValue": "",
             "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

FIRST_BRACE = re.compile(r"^[^\S\n]*\{", re.MULTILINE)


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


# Only finds where an object ends; numbers stay text.
_OBJECTS = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_no_constant)


def records_of(document: str) -> Iterator[tuple[bool, str]]:
    """The records of a JSON document, in order, and the damaged text between
    them, as ``(damaged, text)``.

    A record is a valid JSON object that begins first on its line and outside
    every earlier record.  White space, commas and the outer brackets are
    neither.
    """
    def damage(text: str) -> Iterator[tuple[bool, str]]:
        text = text.strip(" \t\r\n,")
        if text not in ("", "[", "]", "[]"):
            yield True, text

    done = 0
    for line in FIRST_BRACE.finditer(document):
        begin = line.end() - 1
        if begin < done:
            continue
        try:
            _, end = _OBJECTS.raw_decode(document, begin)
        except (ValueError, RecursionError):
            continue
        yield from damage(document[done:begin])
        yield False, document[begin:end]
        done = end
    yield from damage(document[done:])


def _split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            found = list(records_of(batch.column(1)[i].as_py()))
            at = pa.array([i] * len(found), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(2).take(at), pa.array([d for d, _ in found], pa.bool_()),
                 pa.array([t for _, t in found], pa.string())], ["file_path", "landed_at", "damaged", "record"])


def below(folder: str, path: Column) -> Column:
    """``path`` as seen from ``folder``."""
    return F.substring_index(path, f"/{folder.rstrip('/').rsplit('/', 1)[-1]}/", -1)


def scan_json_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_path, landed_at, damaged, record)`` of all JSON documents below
    ``folder``: a row for each record, as text, and for each damaged stretch.

    A document is read whole by one task, as only its beginning tells where
    records lie; large deliveries come as many documents.  ``file_path`` is
    relative to ``folder`` and ``landed_at`` is the file's own time.
    """
    docs = spark.read.option("recursiveFileLookup", True).text(folder, wholetext=True)
    path = below(folder, decoded(F.col("_metadata.file_path")))
    return docs.select(path.alias("file_path"), "value", F.col("_metadata.file_modification_time").alias("landed_at")).mapInArrow(
        _split_documents, "file_path string, landed_at timestamp, damaged boolean, record string")


def scan_json(spark: SparkSession, path: str) -> DataFrame:
    """Online orders of JSON documents, one row per record with every field as text.

    Numbers keep their digits and quoted zeros stay.  Returns ``file_path``,
    ``valid``, ``document`` and the fields; damaged text gives a row with
    ``valid`` false and the text in ``document``.
    """
    found = parse_online_records(scan_json_documents(spark, path))
    valid = F.col("valid") & ~F.col("damaged")
    fields = [F.when(valid, F.col(f"j.{n}")).alias(n) for n in schemas.ONLINE_ORDER_RENAMES]
    return found.select("file_path", valid.alias("valid"), F.when(~valid, F.col("record")).alias("document"), *fields)


def decoded(path: Column) -> Column:
    """A file path as written on storage: file metadata reports a space as
    ``%20``; a literal plus sign survives."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def file_name(path_col: Column | None = None) -> Column:
    """The base name of each row's source file, as written on storage."""
    return decoded(path_col if path_col is not None else F.col("_metadata.file_name"))


def file_lineage(df: DataFrame, name: str = "nombre_archivo") -> DataFrame:
    """Adds the base name of each row's source file."""
    return df.withColumn(name, file_name())


def scan_csv(spark: SparkSession, path: str, sep: str = ";", columns: Sequence[str] | None = None) -> DataFrame:
    """The delimited files of a file or folder as one text table, columns
    matched to each file's own header by name.

    ``columns`` names the wanted ones (default: those of in-store orders);
    others are left out and those that a file lacks are NULL there.  Records
    may span lines, so one task reads a file; large deliveries come as many
    files.  Each row keeps its ``file_path``, relative to the folder, and the
    file's own time as ``landed_at``.
    """
    wanted = list(columns) if columns is not None else list(schemas.STORE_ORDER_RENAMES)
    # The widest header, by its separators, sets how many fields are read.
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"),
        F.monotonically_increasing_id().alias("row"), F.size(F.split("value", re.escape(sep))).alias("fields"))
    firsts = lines.where("at = 0").groupBy("file").agg(F.min_by("fields", "row").alias("fields"))
    fields = [f"_c{i}" for i in range(firsts.agg(F.max("fields")).first()[0] or len(wanted))]
    raw = (
        spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in fields])).options(**DELIMITED)
        .option("recursiveFileLookup", True).option("header", False).option("sep", sep).csv(path)
        .withColumns({"_file": F.col("_metadata.file_path"), "landed_at": F.col("_metadata.file_modification_time"),
                      "_rid": F.monotonically_increasing_id()})
    )
    # A file's first record is its header; where it names each wanted column is one small row per file.
    header = F.array(*[F.trim(F.regexp_replace(c, "^\ufeff", "")) for c in fields])
    places = F.array(*[F.array_position(header, F.lit(n)).cast("int") for n in wanted])
    headers = raw.groupBy("_file").agg(F.min_by(places, "_rid").alias("_places"), F.min("_rid").alias("_first"))
    rows = raw.join(headers, "_file").where("_rid != _first").withColumn("_values", F.array(*fields))
    picked = [F.get("_values", F.col("_places")[i] - 1).alias(n) for i, n in enumerate(wanted)]
    return rows.select(*picked, below(path, decoded(F.col("_file"))).alias("file_path"), "landed_at")


def scan_csv_folder(spark: SparkSession, path: str, sep: str = "|", columns: Sequence[str] | None = None) -> DataFrame:
    """All line files of a folder; see :func:`scan_csv`."""
    return scan_csv(spark, path, sep, list(columns) if columns is not None else list(schemas.LINE_RENAMES))


class DeliveredFiles(Landing):
    """A landing of delivered files: ``orders`` holds in-store ``;`` files,
    ``online`` JSON documents and ``lines`` the stores' ``|`` files.

    The files are the landing as it stands; everything in them is loaded.
    """

    def __init__(self, spark: SparkSession, orders: str, online: str, lines: str):
        super().__init__(spark, "")
        self.folders = {"orders": orders, "online": online, "lines": lines}

    @property
    def store_orders(self) -> DataFrame:
        return scan_csv(self.spark, self.folders["orders"])

    @property
    def online_orders(self) -> DataFrame:
        """Records and damaged stretches alike; the latter are no JSON objects."""
        return scan_json_documents(self.spark, self.folders["online"]).drop("damaged")

    @property
    def order_lines(self) -> DataFrame:
        return scan_csv_folder(self.spark, self.folders["lines"])
