"""Web archives: write pages as WARC records, read them back one record at a time.

An archive file holds one gzip member for each record, so a damaged or lost record leaves
the others readable. The reader streams: it inflates a member piece by piece, takes the
header, then exactly as many payload bytes as the header states, and checks their digest.

A page whose payload appears on a page with a larger id is written as a ``revisit`` record,
without the payload, that names the page holding it. Files are written under names that no
other attempt uses, and only those reported by successful tasks are read: a lost or
repeated task leaves no half-written archive in the result.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import IO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.shared import fresh_path, materialize, read_table

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 16
RECORDS = (
    "page_id bigint, url string, record_type string, payload_bytes bigint, "
    "payload_digest string, refers_to bigint, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_member(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def record_id(page_id) -> str:
    """The same for every record of a page, so that revisits can name the response."""
    return f"<urn:uuid:{uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_OID, str(page_id))}>"


def page_record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """The record of one page: a response with its payload, or a revisit without."""
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "Content-Type": "text/html",
        "X-Page-Id": "" if page_id is None else str(page_id),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "X-Payload-Length": str(len(payload)),
    }
    if url is not None:
        headers["WARC-Target-URI"] = " ".join(url.split())
    if refers_to is None:
        return record_member(headers, payload)
    target = {"WARC-Refers-To": record_id(refers_to), "X-Refers-To-Page-Id": str(refers_to)}
    return record_member(headers | {"WARC-Profile": PROFILE} | target, b"")


class _Member:
    """The inflated bytes of one gzip member, on demand."""

    def __init__(self, source: IO[bytes], rest: bytes):
        self.source, self.rest = source, rest
        self.inflater = zlib.decompressobj(31)
        self.ready = bytearray()

    def _more(self) -> bool:
        if self.inflater.eof:
            return False
        self.rest = self.rest or self.source.read(READ_BYTES)
        if not self.rest:
            raise ValueError("the archive ends within a record")
        self.ready += self.inflater.decompress(self.rest, READ_BYTES)
        self.rest = self.inflater.unconsumed_tail or self.inflater.unused_data
        return True

    def take(self, size: int) -> bytes:
        while len(self.ready) < size:
            if not self._more():
                raise ValueError("the record is shorter than its stated length")
        taken = bytes(self.ready[:size])
        del self.ready[:size]
        return taken

    def header(self) -> bytes:
        begin = 0
        while (end := self.ready.find(b"\r\n\r\n", begin)) < 0:
            begin = max(0, len(self.ready) - 3)
            if not self._more():
                raise ValueError("the record has no end of header")
        return self.take(end + 4)[:-4]

    def close(self) -> bytes:
        """Check the record's end; the bytes read beyond this member."""
        if self.take(4) != b"\r\n\r\n":
            raise ValueError("the record is longer than its stated length")
        while self._more():
            pass
        if self.ready:
            raise ValueError("a member holds more than one record")
        return self.rest


def read_records(source: IO[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record of an archive, in order.

    The payload of a stored HTTP message is what follows its own headers. Records of every
    type are returned. Raises ``ValueError`` for a cut or overlong record and for a response
    whose payload does not match its SHA-1 digest.
    """
    rest = source.read(READ_BYTES)
    while rest:
        member = _Member(source, rest)
        version, *lines = member.header().decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError("not a WARC record")
        headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines)
        payload = member.take(int(headers["Content-Length"]))
        if headers.get("Content-Type", "").startswith("application/http"):
            payload = payload.partition(b"\r\n\r\n")[2]
        algorithm, _, stated = headers.get("WARC-Payload-Digest", "").partition(":")
        if headers["WARC-Type"] == "response" and algorithm == "sha1" and stated != payload_digest(payload):
            raise ValueError(f"digest mismatch in record {headers.get('WARC-Record-ID')}")
        yield headers, payload
        rest = member.close() or source.read(READ_BYTES)


def _open(path: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _digest() -> Column:
    return F.unhex(F.sha1(F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))))


def plan_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id, digest, refers_to`` for each page whose payload a page with a larger id holds.

    Payloads under ``min_bytes`` are never revisits. Only ids and digests are shuffled.
    """
    digests = materialize(
        pages.select(
            "page_id",
            _digest().alias("digest"),
            F.coalesce(F.octet_length("html"), F.lit(0)).alias("size"),
        ).where((F.col("size") >= min_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest"),
        "page-digests",
    )
    repeated = (
        digests.groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    return (
        digests.join(repeated, "digest")
        .where("page_id < refers_to")
        .select("page_id", "digest", "refers_to")
        .distinct()
    )


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to WARC files in ``folder``; their ``path``s.

    The result is a materialised list of the files that successful tasks completed. A null
    html is an empty payload. Pages without an id are written as responses. Rows that share an
    id are separate pages.
    """
    rows = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string")
    )
    revisits = plan_revisits(rows, min_bytes)
    marked = rows.withColumn("digest", _digest()).join(revisits, ["page_id", "digest"], "left").drop("digest")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = path = None
        for batch in batches:
            for row in batch.astype({"page_id": "Int64", "refers_to": "Int64"}).itertuples():
                if out is None:
                    path = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz"
                    system, name = _open(path)
                    system.create_dir(name.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(name, compression=None)
                html = (row.html if isinstance(row.html, str) else "").encode()
                page_id = None if pd.isna(row.page_id) else row.page_id
                target = None if pd.isna(row.refers_to) else row.refers_to
                url = row.url if isinstance(row.url, str) else None
                out.write(page_record(page_id, url, html, target, date))
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path]})

    return materialize(marked.mapInPandas(write, "path string"), "archive-list")


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``files(path)``; see ``RECORDS`` for columns.

    Without ``payloads`` every payload is still read and checked, but returned as null.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                system, name = _open(path)
                with system.open_input_stream(name, compression=None) as source:
                    rows, held = [], 0
                    for headers, payload in read_records(source):
                        rows.append(_row(headers, payload, payloads))
                        held += len(payload) if payloads else 100
                        if held > 1 << 24:
                            yield _frame(rows)
                            rows, held = [], 0
                    yield _frame(rows)

    return files.select("path").mapInPandas(read, RECORDS)


def _row(headers: dict[str, str], payload: bytes, with_payload: bool) -> tuple:
    """A record as a row of ``RECORDS``; archives of others lack the ids of pages."""
    kind = headers["WARC-Type"]
    number = {name: int(headers[name]) if headers.get(name) else None for name in ("X-Page-Id", "X-Refers-To-Page-Id")}
    return (
        number["X-Page-Id"],
        headers.get("WARC-Target-URI"),
        kind,
        int(headers.get("X-Payload-Length", len(payload))),
        headers.get("WARC-Payload-Digest", "").removeprefix("sha1:") or payload_digest(payload),
        number["X-Refers-To-Page-Id"],
        payload if with_payload and kind != "revisit" else None,
    )


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [column.split()[0] for column in RECORDS.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives and read back, one row per page."""
    files = write_archives(read_table(spark, data_dir, "pages"), fresh_path(spark, "archives"))
    # A file for each task, so that reading is as parallel as writing was.
    spread = files.repartition(max(1, files.count()))
    return read_archives(spread, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
