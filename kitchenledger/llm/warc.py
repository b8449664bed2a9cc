"""Web archives: writing pages as WARC records, and reading archives that may be damaged.

Records go through Spark's text writer, so the files land in any store that Spark can
write to, and appear only once a task has committed. Each record is a gzip member of its
own, so that damage to one leaves the others readable. The writer's line separator is an
empty member, which adds nothing to what the file unpacks to. Of pages with the same payload one
is stored in full and the others as revisits that refer to it.

The reader checks every record. Where a check fails it looks for the next gzip member or
version line that begins a valid record, goes on from there, and reports the bytes in
between as a gap. Of a damaged gzip member, the records before the damage count.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.operators.sizing import fits
from kitchenledger.operators.skew import join_unevenly
from kitchenledger.session import checkpoint_root, scratch_path
from kitchenledger.sources.tables import table_path

#: Payloads of at least so many bytes are stored once only.
MIN_REVISIT_BYTES = 0
#: Records, and bytes of pages, that an archive file holds at most; a reader holds one file at a time.
FILE_RECORDS = 1000
FILE_BYTES = 1 << 30

_END = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/\d\.\d\r\n")
_MEMBER = b"\x1f\x8b\x08"
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_DIGEST = re.compile(r"[A-Za-z0-9][A-Za-z0-9/_-]*:[!-~]+")
_ALGORITHMS = {"md5", "sha1", "sha224", "sha256", "sha384", "sha512"}
#: Packed bytes of a damaged member that are unpacked at a time.
_STEP = 4096


class Record(NamedTuple):
    offset: int
    headers: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """Bytes from ``offset`` on that belong to no valid record, or to a damaged gzip member."""

    offset: int
    length: int
    reason: str


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def digest_holds(stated: str, block: bytes) -> bool:
    """Whether a labelled digest is that of ``block``; one by an unknown algorithm is only checked for its form."""
    label, _, value = stated.partition(":")
    name = label.strip().lower().replace("-", "")
    if name not in _ALGORITHMS:
        return bool(_DIGEST.fullmatch(stated))
    digest, value = hashlib.new(name, block).digest(), value.strip().rstrip("=")
    encoded = [base64.b32encode(digest).decode().rstrip("="), digest.hex().upper()]
    return value.upper() in encoded or value == base64.b64encode(digest).decode().rstrip("=")


def parse_record(data: bytes, at: int) -> tuple[Record, int] | str:
    """The record that begins at ``at`` and where it ends, or what is wrong with it."""
    version = _VERSION.match(data, at)
    if not version:
        return "no version line"
    end = data.find(_END, version.end() - 2)
    if end < 0:
        return "headers do not end"
    headers = {}
    for line in data[version.end() : end].split(b"\r\n"):
        name, colon, value = line.partition(b":")
        if not colon:
            return "bad header line"
        headers[name.decode("latin-1").strip().lower()] = value.decode("utf-8", "replace").strip()
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        return "bad content length"
    start = end + len(_END)
    stop = start + int(length)
    if data[stop : stop + len(_END)] != _END:
        return "block does not end where it should"
    block = data[start:stop]
    digest = headers.get("warc-block-digest")
    if digest and not digest_holds(digest, block):
        return "digest does not match"
    return Record(at, headers, block), stop + len(_END)


def read_plain(data: bytes, base: int = 0) -> Iterator[Record | Gap]:
    """All valid records of uncompressed archive bytes, and the gaps between them."""
    at = 0
    while at < len(data):
        found = parse_record(data, at)
        if not isinstance(found, str):
            yield found[0]._replace(offset=base + at)
            at = found[1]
            continue
        lost, reason = at, found
        while isinstance(found, str):
            following = _VERSION.search(data, at + 1)
            at = following.start() if following else len(data)
            if at == len(data):
                break
            found = parse_record(data, at)
        yield Gap(base + lost, at - lost, reason)


def _member(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``at`` and where it ends, if its checksum holds."""
    inflate = zlib.decompressobj(zlib.MAX_WBITS | 16)
    try:
        content = inflate.decompress(memoryview(data)[at:])
    except zlib.error:
        return None
    return (content, len(data) - len(inflate.unused_data)) if inflate.eof else None


def _unpacked(data: bytes, at: int) -> tuple[bytes, bool]:
    """What the damaged member at ``at`` unpacks to, and whether it ends in an error rather than too early."""
    inflate, out = zlib.decompressobj(zlib.MAX_WBITS | 16), []
    for i in range(at, len(data), _STEP):
        before = inflate.copy()
        try:
            out.append(inflate.decompress(data[i : i + _STEP]))
        except zlib.error:
            try:
                for k in range(i, i + _STEP):
                    out.append(before.decompress(data[k : k + 1]))
            except zlib.error:
                pass
            return b"".join(out), True
    return b"".join(out), False


def _saved(data: bytes, at: int) -> list[Record]:
    """The records of a damaged member before the one that the damage is in.

    A digest covers a record's block alone. If all records look right and the member's
    checksum does not hold, any of their headers may be wrong, and none counts.
    """
    content, error = _unpacked(data, at)
    records: list[Record] = []
    for item in read_plain(content):
        if isinstance(item, Gap):
            return records
        records.append(item._replace(offset=at))
    return [] if error else records[:-1]


def read_archive(data: bytes) -> Iterator[Record | Gap]:
    """Records and gaps of an archive file, plain or of gzip members; offsets count bytes of the file.

    Records within one member share its offset. A damaged member is a gap up to the next
    one that can be read, and follows the records that were saved from it.
    """
    if not data.startswith(_MEMBER) and _VERSION.search(data):
        yield from read_plain(data)
        return
    at = 0
    while at < len(data):
        found = _member(data, at)
        if found:
            for item in read_plain(found[0]):
                yield item._replace(offset=at) if isinstance(item, Record) else Gap(at, found[1] - at, item.reason)
            at = found[1]
            continue
        lost = at
        while not found and at < len(data):
            yield from _saved(data, at)
            at = data.find(_MEMBER, at + 1)
            at = len(data) if at < 0 else at
            found = _member(data, at) if at < len(data) else None
        yield Gap(lost, at - lost, "damaged member")


def write_archives(
    pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES, file_records: int = FILE_RECORDS, file_bytes: int = FILE_BYTES
) -> None:
    """Write each row of ``page_id``, ``url`` and ``html`` as one record under the new folder ``path``.

    A NULL page is an empty payload. Among equal payloads the row of the largest id is
    stored as a response, as is every repeat of that row; the others become revisits.
    Ids may be NULL and are never referred to. A page that alone exceeds ``file_bytes`` gets
    a file of its own.

    Pages are matched by digest without their text, and only those with a digest that occurs
    again are looked up, so a page that very many addresses share burdens no single task.
    """
    checkpoint_root(pages.sparkSession)
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"), F.sha1(html).alias("sha1"))
    size = F.octet_length("html")
    payloads = rows.groupBy("sha1").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"), F.max(size).alias("size")).checkpoint()
    total, largest = payloads.agg(F.sum("n"), F.max("size")).first()
    repeated = payloads.where(F.col("n") > 1).select("sha1", "original", "n")
    joined = rows.join(F.broadcast(repeated), "sha1", "left") if fits(repeated) else join_unevenly(rows, repeated, "sha1", "n", total, "left")
    known = joined.withColumn(
        "original", F.when((size >= min_revisit_bytes) & ~F.col("original").eqNullSafe(F.col("page_id")), F.col("original"))
    )
    file_records = max(1, min(file_records, file_bytes // max(largest or 0, 1)))

    def to_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                record = gzip.compress(_page_record(**row).encode("utf-8") + _END, mtime=0)
                yield pa.RecordBatch.from_arrays([pa.array([record], pa.binary())], ["value"])

    records = known.select("page_id", "url", "html", "sha1", "original").mapInArrow(to_records, "value binary")
    # As a string the bytes are written as they are; in Latin-1 so is the separator.
    writer = records.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", file_records).option("compression", "none")
    writer.option("encoding", "ISO-8859-1").option("lineSep", _EMPTY_MEMBER.decode("latin-1")).text(path)


def _page_record(page_id: int | None, url: str | None, html: str, sha1: str, original: int | None) -> str:
    """A record without its closing line breaks."""
    payload = html.encode("utf-8")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http if original is not None else http + html
    raw = block.encode("utf-8")
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "WARC-Block-Digest": "sha1:" + payload_digest(raw),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(raw)),
    }
    if original is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:page:{original}>"
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n" + block


_READ_SCHEMA = (
    "file string, offset long, gap_bytes long, gap_reason string, record_type string, record_id string, refers_to string, "
    "uri string, payload_digest string, payload_bytes long, payload binary"
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archives under ``path``, and one per gap.

    Gaps have ``gap_bytes`` and ``gap_reason`` and nothing else. ``payload_bytes`` is the
    length of the full payload, which a revisit states but does not hold.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("file", pa.string()), ("offset", pa.int64()), ("gap_bytes", pa.int64()), ("gap_reason", pa.string()),
            ("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()), ("uri", pa.string()),
            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for file, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                for item in read_archive(data.as_py()):
                    rows.append({"file": file, "offset": item.offset} | (_gap(item) if isinstance(item, Gap) else _fields(item)))
                    if len(rows) == 100:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.{gz,txt,warc}").load(path)
    return files.select("path", "content").mapInArrow(parse, _READ_SCHEMA)


def _gap(gap: Gap) -> dict[str, object]:
    return {"gap_bytes": gap.length, "gap_reason": gap.reason}


def _fields(record: Record) -> dict[str, object]:
    headers, http = record.headers, record.headers.get("content-type", "").startswith("application/http")
    head, _, payload = record.block.partition(_END) if http else (b"", b"", record.block)
    stated = re.search(rb"(?im)^content-length: *(\d+)", head)
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "uri": headers.get("warc-target-uri"),
        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or payload_digest(payload),
        "payload_bytes": int(stated[1]) if stated else len(payload),
        "payload": payload,
    }


def archive_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to archives in the shared folder, read them back and list the records."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(table_path(root, "pages")), path)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(\d+)>$", 1)
    number = lambda name: F.when(page(name) != "", page(name)).cast("long")
    return read_archives(spark, path).where("record_type IS NOT NULL").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
