"""Web archives: one gzip member per record, with repeated payloads stored once.

Pages are written as WARC 1.1 records.  Of equal payloads the page with the
smallest id becomes a response record; the others become revisit records
that name it and carry no payload.  The reader goes through an archive from
start to end and holds one record at a time: it inflates a member piece by
piece, takes the block's size from the record's header, and checks the
payload against its digest.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edscoring.llm.files import new_file, open_file
from edscoring.llm.stored import stored
from edscoring.session import run_folder
from edscoring.sources.tables import read_table

#: Payloads from this size on may become revisits.
LEAST_REVISIT_BYTES = 0
READ_BYTES = 1 << 16
#: An archive is closed after the record that reaches this size.
ARCHIVE_BYTES = 1 << 28
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

FOUND = pa.schema(
    [
        ("page_id", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
    ]
)


@dataclass
class Record:
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def _header_lines(lines: list[tuple[str, object]]) -> str:
    return "".join(f"{name}: {value}\r\n" for name, value in lines if value is not None)


def _one_line(text: str | None) -> str | None:
    return None if text is None else "".join(c if c.isprintable() else "%{:02X}".format(ord(c)) for c in text)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def record_member(
    page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, date: str
) -> bytes:
    """One record as a gzip member; ``size`` and ``digest`` describe the full payload."""
    revisit = refers_to is not None
    http = "HTTP/1.1 200 OK\r\n" + _header_lines([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", size)])
    block = f"{http}\r\n".encode() + payload
    headers = "WARC/1.1\r\n" + _header_lines(
        [
            ("WARC-Type", "revisit" if revisit else "response"),
            ("WARC-Record-ID", _record_id(page_id, digest)),
            ("WARC-Date", date),
            ("WARC-Target-URI", _one_line(url)),
            ("WARC-Payload-Digest", f"sha1:{digest}"),
            ("WARC-Profile", IDENTICAL if revisit else None),
            ("WARC-Refers-To", _record_id(refers_to, digest) if revisit else None),
            ("Page-ID", page_id),
            ("Refers-To-Page-ID", refers_to),
            ("Content-Type", "application/http;msgtype=response"),
            ("Content-Length", len(block)),
        ]
    )
    press = zlib.compressobj(level=4, wbits=31)
    return press.compress(f"{headers}\r\n".encode("utf-8", "surrogatepass") + block + b"\r\n\r\n") + press.flush()


class ArchiveError(ValueError):
    """An archive that breaks off, or whose content isn't what its headers say."""


class ArchiveReader:
    """Records of a gzip-compressed archive in their order."""

    def __init__(self, source):
        self.source, self.left = source, b""

    def _member(self) -> Iterator[bytes]:
        inflate = zlib.decompressobj(wbits=31)
        while not inflate.eof:
            data = self.left or self.source.read(READ_BYTES)
            if not data:
                raise ArchiveError("the archive ends inside a record")
            yield inflate.decompress(data)
            self.left = inflate.unused_data

    def __iter__(self) -> Iterator[Record]:
        while self.left or (data := self.source.read(READ_BYTES)):
            self.left = self.left or data
            yield self._record(self._member())

    @staticmethod
    def _headers(text: bytes) -> dict[str, str]:
        lines = text.decode("utf-8", "surrogatepass").split("\r\n")[1:]
        return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}

    def _record(self, pieces: Iterator[bytes]) -> Record:
        data = bytearray()
        while (end := data.find(b"\r\n\r\n")) < 0:
            data += next(pieces, b"") or self._missing(pieces)
        headers = self._headers(bytes(data[:end]))
        del data[: end + 4]
        for piece in pieces:
            data += piece
        size = int(headers["content-length"])
        if len(data) != size + 4 or data[size:] != b"\r\n\r\n":
            raise ArchiveError(f"a record has {len(data) - 4} bytes of content, not {size}")
        http, _, payload = bytes(data[:size]).partition(b"\r\n\r\n")
        record = Record(headers, self._headers(http), payload)
        if headers["warc-type"] == "response" and headers["warc-payload-digest"] != f"sha1:{sha1_base32(payload)}":
            raise ArchiveError(f"the payload of {headers['warc-record-id']} doesn't have its digest")
        return record

    @staticmethod
    def _missing(pieces: Iterator[bytes]) -> bytes:
        for piece in pieces:
            if piece:
                return piece
        raise ArchiveError("a record has no end of its headers")


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(k) for k in range(6))))
        row = next(rows, None)
        while row:
            with new_file(folder, ".warc.gz") as (path, out):
                written = 0
                while row and written < ARCHIVE_BYTES:
                    page_id, url, html, size, sha1, refers_to = (value.as_py() for value in row)
                    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                    payload = (html or "").encode("utf-8", "surrogatepass")
                    member = record_member(page_id, url, payload, size, digest, refers_to, date)
                    out.write(member)
                    written += len(member)
                    row = next(rows, None)
            yield pa.RecordBatch.from_arrays([pa.array([path])], names=["path"])

    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as a record; returns each file's ``path``.

    A null ``html`` is an empty payload.  A row with a null id is always a
    response, and nothing refers to it.  Rows that repeat an id are records
    of their own: with other payloads they refer to those, and exact repeats of
    a response are responses too.  No rows give no files.  All records are
    dated with the start of the writing.
    """
    pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    ).withColumn("sha1", F.sha1("html"))
    payloads = pages.where("page_id is not null").select("page_id", F.octet_length("html").alias("size"), "sha1")
    payloads = payloads.where(F.col("size") >= LEAST_REVISIT_BYTES)
    firsts = payloads.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages"))
    revisits = (
        payloads.join(firsts.where("pages > 1").drop("pages"), "sha1")
        .where("page_id != refers_to")
        .select("page_id", "sha1", "refers_to")
        .distinct()
    )
    rows = pages.join(revisits, ["page_id", "sha1"], "left").select(
        "page_id",
        "url",
        F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"),
        F.octet_length("html").cast("bigint").alias("size"),
        "sha1",
        "refers_to",
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(rows.mapInArrow(_writer(folder, date), "path string"), "archives")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column(0).to_pylist():
            rows = []
            with open_file(path) as source:
                for record in ArchiveReader(source):
                    page_id, refers_to = (record.headers.get(k) for k in ("page-id", "refers-to-page-id"))
                    rows.append(
                        {
                            "page_id": None if page_id is None else int(page_id),
                            "payload_bytes": int(record.http_headers["content-length"]),
                            "payload_digest": record.headers["warc-payload-digest"].removeprefix("sha1:"),
                            "record_type": record.headers["warc-type"],
                            "refers_to": None if refers_to is None else int(refers_to),
                        }
                    )
            yield pa.RecordBatch.from_pylist(rows, schema=FOUND)


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the archives at ``path``, one task for each, and describe every record."""
    columns = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(_read, columns)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive the whole ``pages`` table and read the archives back."""
    return read_archives(write_archives(read_table(spark, root, "pages"), run_folder(spark, "warc")))
