"""Web archives (WARC), one gzip member per record, written and read in parallel.

A task that opens an archive somewhere inside cannot know whether the magic
bytes it finds begin a record or lie within a payload.  So tasks list every
candidate with the place where it would end, which is where its successor must
begin, and only candidates that a chain from the start of the file reaches are
records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_work_dir, saved_table
from .files import read_range, write_new
from .texts import schema_of

FILE_BYTES, RANGE_BYTES, CHUNK = 32 << 20, 4 << 20, 1 << 16
MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit of an earlier one."""
    name = "" if page_id is None else page_id
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or f"urn:page:{name}")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Target-URI: {target}", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def first_copies(pages: DataFrame, id_column: str, text_column: str, least_bytes: int) -> DataFrame:
    """``(id, sha, refers_to)`` of pages whose payload an earlier page holds."""
    payload = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    seen = saved_table(pages.select(F.col(id_column).alias("id"), F.sha1(payload).alias("sha"),
                                    F.octet_length(payload).alias("size")), "payloads")
    first = seen.where(F.col("size") >= least_bytes).groupBy("sha").agg(F.min("id").alias("refers_to"))
    later = seen.join(first, "sha").where("id > refers_to or (id is null and refers_to is not null)")
    return later.select("id", "sha", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   id_column: str = "page_id", url_column: str = "url", text_column: str = "html") -> DataFrame:
    """Writes a record per page and returns ``(folder, file, size)`` of the archives.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest id is a response and the others revisit it; smaller
    payloads are always responses.  A NULL payload is empty.  Pages without an
    id revisit like others but are never referred to.  ``date`` is the time of
    capture.
    """
    rows = pages.select(F.col(id_column).cast("bigint").alias("id"), F.col(url_column).alias("url"),
                        F.col(text_column).alias("html"))
    copies = first_copies(rows, "id", "html", least_bytes).withColumnRenamed("id", "_id")
    sha = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    rows = rows.join(copies, F.col("id").eqNullSafe(F.col("_id")) & (sha == F.col("sha")), "left").select(
        "id", "url", "html", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        size = 0

        def written() -> pa.RecordBatch:
            name = write_new(folder, ".warc.gz", b"".join(held))
            held.clear()
            return pa.RecordBatch.from_pydict({"folder": [folder], "file": [name], "size": pa.array([size], pa.int64())})

        for batch in batches:
            for page, url, html, refers_to in zip(*(c.cast(pa.binary()) if i == 2 else c for i, c in enumerate(batch.columns)),
                                                  strict=True):
                held.append(record(page.as_py(), url.as_py(), html.as_py() or b"", refers_to.as_py(), date))
                size += len(held[-1])
                if size >= FILE_BYTES:
                    yield written()
                    size = 0
        if held:
            yield written()

    return saved_table(rows.mapInArrow(run, "folder string, file string, size bigint"), "archives")


def member(read, at: int) -> tuple[bytes, int] | None:
    """The content and end of the gzip member at ``at``, if it is a whole WARC record.

    ``read(start, size)`` gives bytes of the archive.
    """
    unpacker, parts = zlib.decompressobj(31), []
    try:
        while not unpacker.eof:
            data = read(at, CHUNK)
            if not data:
                return None
            parts.append(unpacker.decompress(data))
            at += len(data) - len(unpacker.unused_data)
            if len(parts) == 1 and not parts[0].startswith(VERSION[: len(parts[0])]):
                return None
    except zlib.error:
        return None
    content = b"".join(parts)
    return (content, at) if content.startswith(VERSION) else None


def fields(content: bytes) -> dict:
    """What a record says; a response's payload must match its digest."""
    head, _, rest = content.partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    block = rest[: int(named.get("Content-Length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)

    def page(key: str) -> int | None:
        name = re.search(r"urn:page:(-?\d+)>", named.get(key, ""))
        return int(name[1]) if name else None

    found = {"page_id": page("WARC-Record-ID"), "payload_bytes": int(size[1]) if size else len(payload),
             "payload_digest": named.get("WARC-Payload-Digest", "").removeprefix("sha1:"),
             "record_type": named.get("WARC-Type"), "refers_to": page("WARC-Refers-To"), "payload": None}
    if found["record_type"] == "response":
        found |= {"payload": payload, "intact": digest(payload) == found["payload_digest"]}
    return {"intact": True} | found


def reached(at: np.ndarray, after: np.ndarray, size: int) -> np.ndarray:
    """Which candidates a chain from offset 0 reaches, by pointer jumping.

    The chain must end at the end of the file.
    """
    order = np.argsort(at)
    at, after = at[order], after[order]
    end = len(at)
    place = np.searchsorted(at, after)
    jump = np.append(np.where((place < end) & (np.append(at, -1)[place] == after), place, end), end)
    on = np.zeros(end + 1, bool)
    on[0] = end > 0 and at[0] == 0
    for _ in range(end.bit_length() + 1):  # after k turns the first 2^k records are marked
        on[jump[on]] = True
        jump = jump[jump]
    if size and (not on[0] or after[np.flatnonzero(on[:-1])[-1]] != size):
        raise ValueError("the archive is damaged: its records don't reach its end")
    marked = np.zeros(end, bool)
    marked[order] = on[:-1]
    return marked


# Ranges that one task reads where archives hold many more than there are tasks.
RANGES_PER_TASK = 64


def read_archives(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """The records of the listed archives: ``page_id``, ``payload_bytes``,
    ``payload_digest``, ``record_type``, ``refers_to`` and, with ``payloads``,
    the ``payload`` of responses.

    Tasks read ranges of a few megabytes.  An archive whose chain of records
    breaks, or a payload that differs from its digest, raises an error.
    """
    columns = ("file string, file_size bigint, at bigint, after bigint, page_id bigint, payload_bytes bigint, "
               "payload_digest string, record_type string, refers_to bigint, intact boolean") + ", payload binary" * payloads
    schema = schema_of(columns)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                low, size = row["low"], row["size"]
                data = read_range(row["folder"], row["file"], low, RANGE_BYTES + CHUNK)

                def read(start: int, n: int, row: dict = row, data: bytes = data, low: int = low) -> bytes:
                    own = data[start - low : start - low + n]
                    return own or read_range(row["folder"], row["file"], start, n)

                found, at = [], data.find(MAGIC)
                while 0 <= at < RANGE_BYTES:
                    if whole := member(read, low + at):
                        found.append(fields(whole[0]) | {"file": row["file"], "file_size": size, "at": low + at, "after": whole[1]})
                    if len(found) >= 1000:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found = []
                    at = data.find(MAGIC, at + 1)
                if found:
                    yield pa.RecordBatch.from_pylist(found, schema)

    def chained(rows: pd.DataFrame) -> pd.DataFrame:
        kept = rows[reached(rows["at"].to_numpy(), rows["after"].to_numpy(), int(rows["file_size"].iloc[0]))]
        if not kept["intact"].all():
            raise ValueError(f"payload and digest differ in {kept['file'].iloc[0]}")
        return kept[["file", "at"]]

    ranges = archives.withColumn("low", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(RANGE_BYTES))))
    # Ranges are short rows that stand for megabytes: a number given outright
    # keeps Spark from merging them into one task.
    n, least = ranges.count(), int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = ranges.repartition(max(1, min(n, max(least, n // RANGES_PER_TASK))), "file", "low")
    found = saved_table(ranges.mapInArrow(candidates, columns), "records")
    records = found.select("file", "file_size", "at", "after", "intact").groupBy("file").applyInPandas(
        chained, "file string, at bigint")
    return found.join(records, ["file", "at"], "left_semi").drop("file", "file_size", "at", "after", "intact")


def round_trip(pages: DataFrame) -> DataFrame:
    """Writes all pages to new archives in the shared work folder and reads them back."""
    return read_archives(write_archives(pages, fresh_work_dir(pages.sparkSession, "warc")))
