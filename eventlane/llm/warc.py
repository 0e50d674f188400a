"""Web archives: write pages as WARC records, and read archives back.

Every record is a gzip member of its own, so an archive can be read from any
record on. Pages with equal payloads are stored once, as the response with the
smallest id; the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane import storage
from eventlane.llm.tables import staged

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"
_READ = 1 << 20
_BATCH_BYTES = 8 << 20


def payload_digest(payload: bytes) -> str:
    """The payload's SHA-1 in upper-case base32, as archives label it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(page: str, url: str | None, date: str, payload: bytes, refers_to: str | None, level: int) -> bytes:
    """One record as a gzip member. A revisit holds the HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    quote = lambda x: urllib.parse.quote(x, safe="")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_ID}{quote(page)}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"WARC-Block-Digest: sha1:{payload_digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.insert(3, "WARC-Target-URI: " + urllib.parse.quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if refers_to is not None:
        head += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <{_ID}{quote(refers_to)}>"]
    pack = zlib.compressobj(level, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes
    #: what is wrong with the record, or None
    fault: str | None


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order, holding one at a time. A record
    that is cut short or whose block doesn't match its digest has a fault;
    after broken compression nothing more can be read."""
    data = stream.read(_READ)
    while data:
        member, plain, broken = zlib.decompressobj(31), bytearray(), None
        try:
            while not member.eof and data:
                plain += member.decompress(data)
                data = member.unused_data if member.eof else stream.read(_READ)
        except zlib.error as e:
            broken, data = str(e), b""
        if member.eof and not data:
            data = stream.read(_READ)
        head, _, rest = bytes(plain).partition(b"\r\n\r\n")
        lines = head.decode("utf-8", "replace").split("\r\n")
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        size = headers.get("content-length", "")
        block = rest[: int(size)] if size.isdigit() else b""
        fault = broken
        if not fault and not lines[0].startswith("WARC/"):
            fault = "no WARC header"
        if not fault and (not member.eof or not size.isdigit() or rest[int(size) :] != b"\r\n\r\n"):
            fault = "cut short"
        if not fault and headers.get("warc-block-digest", "").removeprefix("sha1:") not in ("", payload_digest(block)):
            fault = "digest differs"
        yield Record(headers, block, fault)


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    archive_bytes: int = 1 << 28,
    level: int = 4,
) -> DataFrame:
    """Write a record for each row of ``pages`` and return the archives
    written: ``path``, ``records`` and ``bytes``.

    ``folder`` must be one that every executor can write to. An archive is
    closed once it has ``archive_bytes``. Each attempt at a task writes files
    of new names, and only those in the returned table count, so a task that
    is run again leaves no record twice. A null payload is written as an empty
    one. Rows that repeat an id along with its payload are alike responses or
    alike revisits; a row without an id is a response.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    # Only payloads that occur twice need a lookup; one with very many copies
    # is a large partition that Spark splits, since both sides are plain scans.
    copied = rows.groupBy("digest").agg(F.min("id").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copied = staged(copied.select("digest", "response"), "warc-copies")
    refers = F.when(F.col("response") != F.col("id"), F.col("response")).cast("string")
    rows = rows.join(copied, "digest", "left").select(F.col("id").cast("string"), "url", "payload", refers.alias("refers"))
    target = storage.file_uri(folder).rstrip("/")

    def write(batches):
        store, root = fs.FileSystem.from_uri(target)
        store.create_dir(root, recursive=True)
        out, name, records, written = None, "", 0, []
        for batch in batches:
            for page, url, data, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
                    out, records = store.open_output_stream(f"{root}/{name}", compression=None), 0
                out.write(encode_record("" if page is None else page, url, date, data, refers_to, level))
                records += 1
                if (size := out.tell()) >= archive_bytes:
                    out.close()
                    written.append((name, records, size))
                    out = None
        if out is not None:
            size = out.tell()
            out.close()
            written.append((name, records, size))
        names, counts, sizes = zip(*written) if written else ((), (), ())
        paths = pa.array([f"{target}/{x}" for x in names], pa.string())
        yield pa.RecordBatch.from_arrays(
            [paths, pa.array(counts, pa.int64()), pa.array(sizes, pa.int64())], names=["path", "records", "bytes"]
        )

    return staged(rows.mapInArrow(write, "path string, records long, bytes long"), "warc-archives")


def read_archives(spark: SparkSession, archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row for each record of the archives in column ``path``: its
    ``record_id``, ``record_type``, ``url``, ``refers_to``, the payload's
    ``payload_digest`` and ``payload_bytes`` (of the full payload, also for a
    revisit), the ``payload`` (null for a revisit, or unless asked for) and a
    ``fault``, null for a sound record. Archives are spread evenly over tasks
    and each is read from start to end in bounded memory."""
    names = ["record_id", "record_type", "url", "refers_to", "payload_digest", "payload_bytes", "payload", "fault"]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary(), pa.string()]
    plain = lambda x: urllib.parse.unquote(x.strip("<>").removeprefix(_ID)) if x else None

    def row(r: Record) -> tuple:
        http, _, payload = r.block.partition(b"\r\n\r\n")
        fields = dict(x.lower().split(b":", 1) for x in http.split(b"\r\n")[1:] if b":" in x)
        digest, revisit = r.headers.get("warc-payload-digest", "").removeprefix("sha1:"), r.headers.get("warc-type") == "revisit"
        size = int(fields[b"content-length"]) if revisit and b"content-length" in fields else len(payload)
        fault = r.fault or (None if revisit or digest in ("", payload_digest(payload)) else "payload digest differs")
        return (
            plain(r.headers.get("warc-record-id")), r.headers.get("warc-type"), r.headers.get("warc-target-uri"),
            plain(r.headers.get("warc-refers-to")), digest or None, size,
            payload if with_payload and not revisit else None, fault,
        )

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    def read(batches):
        rows, held = [], 0
        for b in batches:
            for path in b.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as stream:
                    for r in read_records(stream):
                        rows.append(row(r))
                        held += 200 + (len(r.block) if with_payload else 0)
                        if held >= _BATCH_BYTES:
                            yield batch(rows)
                            rows, held = [], 0
        if rows:
            yield batch(rows)

    paths = archives.select("path")
    schema = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary, fault string"
    return paths.repartition(max(1, paths.count())).mapInArrow(read, schema)
