"""Web archives packed in ZIP files: write them from pages, read records back.

An archive file is a ZIP with two stored members: ``archive/data.warc.gz``, a
gzip member for each WARC record, and ``indexes/records.txt``, the place of each
record.  The reader finds both by the central directory, ZIP64 entries included,
and then reads single records by their place; nothing is extracted.

Equal payloads are stored once: one record holds the response, others revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.llm.texts import read_table
from gridmart.session import scratch_path

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 8 << 20
DATA, INDEX = "archive/data.warc.gz", "indexes/records.txt"


# Writing

def _record(page_id, url, payload: bytes, refers_to) -> bytes:
    """A WARC record of a page, as a gzip member."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if page_id is not None:
        head.append(f"WARC-Record-ID: <urn:page:{page_id}>")
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
    return gzip.compress("\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n") + gzip.flush()


def _archive(records: list[bytes]) -> bytes:
    out, index, at = io.BytesIO(), [], 0
    for record in records:
        index.append(f"{at} {len(record)}\n")
        at += len(record)
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr(zipfile.ZipInfo(DATA), b"".join(records))
        archive.writestr(zipfile.ZipInfo(INDEX), "".join(index))
        archive.comment = b"\n"  # Spark's text writer adds it
    return out.getvalue()[:-1]


def _archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, size = [], 0
    for batch in batches:
        columns = (batch.column(c) for c in ("page_id", "url", "html", "refers_to"))
        for page_id, url, html, refers_to in zip(*columns):
            records.append(_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py()))
            size += len(records[-1])
            if size >= ARCHIVE_BYTES:
                yield pa.record_batch({"archive": pa.array([_archive(records)], pa.binary())})
                records, size = [], 0
    if records:
        yield pa.record_batch({"archive": pa.array([_archive(records)], pa.binary())})


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archive files below
    ``path``, in any storage that Spark can write.

    Of equal payloads of at least 1,000 bytes the page with the largest
    ``page_id`` is the response.  Null pages have an empty payload; a page
    without an id is written, but nothing refers to it.
    """
    pages = pages.select("page_id", "url", "html")
    large = pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES).select("page_id", F.sha1("html").alias("digest"))
    shared = large.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    digest = F.when(F.octet_length("html") >= MIN_REVISIT_BYTES, F.sha1("html"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to")
    (pages.withColumn("digest", digest).join(shared, "digest", "left").select("page_id", "url", "html", refers_to)
     .mapInArrow(_archives, "archive binary").select(F.col("archive").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path))


# Reading

def zip_members(read: Callable[[int, int], bytes], size: int) -> dict[str, tuple[int, int]]:
    """First byte and length of each stored member of a ZIP file of ``size``
    bytes, of which ``read(first, length)`` gives a part."""
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    entries, length, first = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == entries or 0xFFFFFFFF in (length, first):
        where = struct.unpack("<Q", read(tail_at + end - 12, 8))[0]
        entries, length, first = struct.unpack("<QQQ", read(where + 32, 24))
    directory, at, members = read(first, length), 0, {}
    for _ in range(entries):
        method, packed, full, n_name, n_extra, n_comment = struct.unpack_from("<10xH8xIIHHH", directory, at)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: only the values that don't fit above, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        if method == 0:
            n_name_, n_extra_ = struct.unpack("<HH", read(header + 26, 4))
            members[name] = (header + 30 + n_name_ + n_extra_, packed)
        at += 46 + n_name + n_extra + n_comment
    return members


def _headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:] if ": " in line)


def read_record(data: bytes) -> dict:
    """The fields of one record from its gzip member."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = _headers(head)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    if not revisit and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"payload of {fields.get('WARC-Record-ID')} is damaged")
    return {"record_id": fields.get("WARC-Record-ID", "").strip("<>") or None, "record_type": fields["WARC-Type"],
            "target_uri": fields.get("WARC-Target-URI"), "payload": None if revisit else payload,
            "payload_bytes": int(_headers(http)["Content-Length"]), "payload_digest": digest.hex(),
            "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None}


_RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                     ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("refers_to", pa.string())])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            data = content.as_buffer()
            read = lambda first, length: data[first:first + length].to_pybytes()
            members = zip_members(read, data.size)
            begin, out = members[DATA][0], []
            for line in read(*members[INDEX]).decode().splitlines():
                at, length = map(int, line.split())
                out.append(read_record(read(begin + at, length)))
                if len(out) == 500:
                    yield pa.RecordBatch.from_pylist(out, _RECORD)
                    out = []
            if out:
                yield pa.RecordBatch.from_pylist(out, _RECORD)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archive files below ``path``.  A revisit has no
    payload, but the size and digest of the one it refers to."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_records, "record_id string, record_type string, target_uri string, payload binary, "
                                      "payload_bytes long, payload_digest string, refers_to string")


def archive_pages_job(spark, root: str) -> DataFrame:
    """Archive the ``pages`` table and report each record as read back."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path)
    number = lambda name: F.regexp_extract(name, "^urn:page:(.*)$", 1).cast("long").alias(name)
    return read_archives(spark, path).select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                             "record_type", number("refers_to"))
