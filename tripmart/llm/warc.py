"""Web archives (WARC 1.1): writing pages, and reading damaged archives record by record.

Every record is a gzip member of its own.  The reader checks each member's length and
checksum, the record's form, and its payload digest.  After a failure it searches for
the next gzip member or version line that starts a sound record, goes on from there,
and reports the bytes between as a quarantined gap.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import shared_files
from tripmart.llm.batches import slices, utf8
from tripmart.session import materialize

#: Smaller payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
#: A new archive begins after about this many compressed bytes.
ARCHIVE_BYTES = 16 << 20

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = b"\x1f\x8b\x08"
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")


@dataclass
class Record:
    """One sound record, or (``kind`` 'gap') bytes that hold none."""

    kind: str
    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    reason: str = ""

    def http(self) -> tuple[dict[str, str], bytes]:
        """The stored response's header fields and payload."""
        head, _, payload = self.block.partition(b"\r\n\r\n")
        return _fields(head.split(b"\r\n")[1:]), payload


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parse(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and end of the uncompressed record at a place; ValueError if unsound."""
    head = data.find(b"\r\n\r\n", at)
    if head < 0 or not data.startswith((b"WARC/1.0\r\n", b"WARC/1.1\r\n"), at):
        raise ValueError("no record header")
    headers = _fields(data[at:head].split(b"\r\n")[1:])
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    begin = head + 4
    end = begin + int(headers["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where it says")
    block = data[begin:end]
    known = headers.get("warc-block-digest", "")
    if known.startswith("sha256:") and sha256(block).hexdigest() != known[7:]:
        raise ValueError("block digest differs")
    return headers, block, end + 4


def _inflate(data: bytes, at: int) -> tuple[bytes, int]:
    """A whole gzip member and its end; ValueError if it is damaged or cut off."""
    member, parts = zlib.decompressobj(31), []
    while not member.eof:
        part = data[at : at + (1 << 16)]
        if not part:
            raise ValueError("gzip member is cut off")
        try:
            parts.append(member.decompress(part))
        except zlib.error as error:
            raise ValueError(f"gzip member is damaged: {error}") from error
        at += len(part)
    return b"".join(parts), at - len(member.unused_data)


def read_records(data: bytes) -> Iterator[Record]:
    """All sound records of an archive's bytes, compressed or not, and the gaps between them."""
    at, bad_from, reason = 0, None, ""
    while at < len(data):
        try:
            if data.startswith(_GZIP, at):
                plain, end = _inflate(data, at)
                found, place = [], 0
                while place < len(plain):
                    headers, block, place = _parse(plain, place)
                    found.append(Record("record", at, end - at, headers, block))
            else:
                headers, block, end = _parse(data, at)
                found = [Record("record", at, end - at, headers, block)]
        except ValueError as error:
            if bad_from is None:
                bad_from, reason = at, str(error)
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if bad_from is not None:
            yield Record("gap", bad_from, at - bad_from, reason=reason)
            bad_from = None
        yield from found
        at = end
    if bad_from is not None:
        yield Record("gap", bad_from, len(data) - bad_from, reason=reason)


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, written: str) -> bytes:
    """A gzip member with the page's response, or (``first`` given) its reference to one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": written,
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if first is not None:
        headers |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": f"<urn:page:{first}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head.encode()) + packer.compress(block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, written: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page to archives in ``folder``; returns ``path`` and ``records`` of each.

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES`` bytes, the one with the
    smallest ``page_id`` is stored and the others refer to it.  A NULL ``html`` is an empty
    payload.  Rows that repeat the smallest ``page_id`` are stored each.
    """
    pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")
    ).withColumn("digest", F.sha2("html", 256))
    first = (
        pages.where(F.octet_length("html") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, stream, size, count = "", None, 0, 0
        for batch in slices(batches):
            columns = [batch.column(x).to_pylist() for x in ("page_id", "url", "digest", "first")]
            for page_id, url, digest, known, html in zip(*columns, utf8(batch, "html"), strict=True):
                if stream is None:
                    path, stream = shared_files.create(folder, "pages", "warc.gz")
                    size = count = 0
                record = page_record(page_id, url, html, digest, None if known == page_id else known, written)
                stream.write(record)
                size, count = size + len(record), count + 1
                if size >= ARCHIVE_BYTES:
                    stream.close()
                    stream = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return materialize(pages.join(first, "digest", "left").mapInArrow(run, "path string, records bigint"))


_SCHEMA = (
    "path string, offset bigint, length bigint, kind string, reason string, page_id bigint, url string, "
    "payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
)


def read_archives(archives: DataFrame) -> DataFrame:
    """A row for every record and every gap of the archives named in column ``path``.

    ``kind`` is 'record' or 'gap'; a gap has its ``reason`` and no page.  Size and digest are
    those of the full payload, for references too.  A stored payload that does not match
    its digest makes its record a gap.
    """

    def number(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits.lstrip("-").isdecimal() else None

    def row(path: str, found: Record) -> dict:
        place = {"path": path, "offset": found.offset, "length": found.length, "kind": found.kind, "reason": found.reason or None}
        if found.kind == "gap":
            return place
        http, payload = found.http()
        digest = found.headers.get("warc-payload-digest", "").removeprefix("sha256:")
        kind = found.headers.get("warc-type")
        if kind == "response" and sha256(payload).hexdigest() != digest:
            return place | {"kind": "gap", "reason": "payload digest differs"}
        return place | {
            "page_id": number(found.headers.get("warc-record-id")),
            "url": found.headers.get("warc-target-uri"),
            "payload_bytes": len(payload) if kind == "response" else int(http.get("content-length", 0)),
            "payload_digest": digest,
            "record_type": kind,
            "refers_to": number(found.headers.get("warc-refers-to")),
        }

    kinds = {"bigint": pa.int64(), "string": pa.string()}
    schema = pa.schema([(n, kinds[k]) for n, k in (x.split() for x in _SCHEMA.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with shared_files.open_file(path) as source:
                    rows = [row(path, x) for x in read_records(source.read())]
                for at in range(0, len(rows), 10_000):
                    yield pa.RecordBatch.from_pylist(rows[at : at + 10_000], schema)

    spread = archives.select("path").repartition(archives.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInArrow(run, _SCHEMA)
