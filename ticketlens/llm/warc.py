"""WARC archives of stored pages: one gzip member per record, read back in sequence.

Each part of a table becomes one archive in the shared folder. Pages with equal
payloads are stored once: the page with the smallest id as a response, the others as
revisits that refer to it. The reader inflates a small piece at a time, frames
records by their content length and checks every block and payload digest.
"""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.hash_tables import mounted_path
from ticketlens.sources.store import stored
from ticketlens.workspace import fresh_dir

# Smaller payloads are always stored in full.
LEAST_REVISIT_BYTES = 100
_PIECE = 1 << 16
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines if b":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str, level: int) -> bytes:
    """One record as a gzip member: an HTTP response, or a revisit with its head only."""
    digest = hashlib.sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = uuid.uuid4() if page_id is None else page_id
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_SAME_PAYLOAD}"]
    deflate = zlib.compressobj(level, zlib.DEFLATED, 31)
    return deflate.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + deflate.flush()


def _members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The inflated pieces of each gzip member in turn."""
    rest = stream.read(_PIECE)
    while rest:
        inflate = zlib.decompressobj(31)

        def pieces() -> Iterator[bytes]:
            nonlocal rest
            while not inflate.eof:
                if not rest and not inflate.unconsumed_tail:
                    rest = stream.read(_PIECE)
                    if not rest:
                        raise ValueError("archive ends inside a record")
                yield inflate.decompress(inflate.unconsumed_tail + rest, _PIECE)
                rest = b""
            rest = inflate.unused_data or stream.read(_PIECE)

        yield pieces()


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Reads an archive record by record; raises ValueError where framing or a digest is wrong."""
    for pieces in _members(stream):
        text = b""
        while b"\r\n\r\n" not in text:
            piece = next(pieces, None)
            if piece is None:
                raise ValueError("record without a complete head")
            text += piece
        head, _, start = text.partition(b"\r\n\r\n")
        version, *lines = head.split(b"\r\n")
        headers = _fields(lines)
        if not version.startswith(b"WARC/") or not headers.get("content-length", "").isdigit():
            raise ValueError("not a WARC record")
        body = b"".join([start, *pieces])
        length = int(headers["content-length"])
        block, end = body[:length], body[length:]
        if len(block) != length or end != b"\r\n\r\n":
            raise ValueError(f"{headers.get('warc-record-id')}: content length does not fit the record")
        http, _, payload = block.partition(b"\r\n\r\n")
        checks = [("warc-block-digest", block)] + [("warc-payload-digest", payload)] * (headers["warc-type"] == "response")
        for field, content in checks:
            if headers.get(field, "").removeprefix("sha256:") != hashlib.sha256(content).hexdigest():
                raise ValueError(f"{headers.get('warc-record-id')}: wrong {field}")
        yield Record(headers, _fields(http.split(b"\r\n")[1:]), payload)


def _writer(folder: str, date: str, level: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, rows = os.path.join(folder, f"{uuid.uuid4().hex}.warc.gz"), 0
        os.makedirs(folder, exist_ok=True)
        with open(path, "wb") as archive:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*batch.columns):
                    payload = (html.as_py() or "").encode()
                    archive.write(record_bytes(page_id.as_py(), url.as_py(), payload, refers_to.as_py(), date, level))
                    rows += 1
        if rows:
            yield pa.RecordBatch.from_pydict({"archive": [os.path.basename(path)], "records": [rows]})

    return write


def write_archives(
    spark: SparkSession, pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    date: str = "1970-01-01T00:00:00Z", level: int = 3,
) -> tuple[str, DataFrame]:
    """Writes one archive per part of the table; its folder, and (archive, records) of each.

    Archives of failed or repeated tasks are not listed. Null html is an empty
    payload. Rows that repeat a page id and its payload are all stored in full.
    """
    path = fresh_dir(spark, "warc")
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html")
    ).withColumn("digest", F.unhex(F.sha2("html", 256)))
    large = rows.where(F.octet_length("html") >= LEAST_REVISIT_BYTES)
    first = large.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers_to = F.when(F.col("first") != F.coalesce(F.col("id"), F.lit(-1)), F.col("first"))
    records = rows.join(first, "digest", "left").select("id", "url", "html", refers_to.alias("refers_to"))
    folder = mounted_path(f"{path}/archives")
    return folder, stored(spark, records.mapInArrow(_writer(folder, date, level), "archive string, records long"), f"{path}/listed")


def read_archives(folder: str, archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per record of the listed archives.

    Columns: page_id, url, payload_bytes and payload_digest (of the full payload, also
    for revisits), record_type, refers_to and, unless ``with_payload`` is off, payload
    (null for revisits).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (n.as_py() for batch in batches for n in batch.column(0)):
            with open(os.path.join(folder, name), "rb") as stream:
                rows, size = [], 0
                for record in read_records(stream):
                    rows.append(_row(record, with_payload))
                    size += 500 + len(record.payload) * with_payload
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    kinds = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
        + [("payload", pa.binary())] * with_payload
    )
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long" + ", payload binary" * with_payload
    parts = archives.sparkSession.sparkContext.defaultParallelism
    spread = archives.select("archive").repartition(max(parts, archives.count()), "archive")
    return spread.mapInArrow(read, schema)


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").rstrip(">")
    return int(number) if number.lstrip("-").isdigit() else None


def _row(record: Record, with_payload: bool) -> dict:
    headers, revisit = record.headers, record.headers["warc-type"] == "revisit"
    row = {
        "page_id": _page(headers["warc-record-id"]),
        "url": headers["warc-target-uri"],
        "payload_bytes": int(record.http["content-length"]),
        "payload_digest": headers["warc-payload-digest"].removeprefix("sha256:"),
        "record_type": headers["warc-type"],
        "refers_to": _page(headers.get("warc-refers-to")),
    }
    return row | ({"payload": None if revisit else record.payload} if with_payload else {})
