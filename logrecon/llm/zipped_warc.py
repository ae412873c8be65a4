"""Web archives in ZIP packages, written and read in parallel.

A package holds WARC records, each compressed on its own, and an index.  Both are
stored in the package as they are, so a record can be read by its place alone.  The reader takes the package's
directory (ZIP64 ones too) from its end, finds the stored members, reads the
index and deals out ranges of records; nothing is unpacked.  Packages may lie
in any store that Arrow's file systems reach.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_SHARED = 1000
RANGE_BYTES = 4 << 20
DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
RECORDS = "record_type string, page_id bigint, refers_to bigint, uri string, payload_digest string, payload_bytes bigint, payload binary"


def warc_record(kind: str, page_id: int | None, refers_to: int | None, uri: str, digest: str, size: int, payload: bytes) -> bytes:
    """One record; a revisit has the headers of its payload but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": "1970-01-01T00:00:00Z"}
    if uri:
        head["WARC-Target-URI"] = "".join(uri.split())
    head["WARC-Payload-Digest"] = f"sha1:{digest}"
    if kind == "revisit":
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(http) + len(payload))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", http, payload, b"\r\n\r\n"])


class Part(io.RawIOBase):
    """``size`` bytes of an open file from ``start`` on, read as they are needed."""

    def __init__(self, source: io.IOBase, start: int, size: int):
        source.seek(start)
        self.source, self.left = source, size

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        got = self.source.read(min(len(buffer), self.left))
        buffer[: len(got)] = got
        self.left -= len(got)
        return len(got)


def read_records(source: io.BufferedIOBase) -> Iterator[dict]:
    """All WARC records up to the source's end."""
    while line := source.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError("no WARC record begins here")
        head = _headers(source)
        block = source.read(int(head["content-length"]))
        source.read(4)
        http = io.BytesIO(block)
        http.readline()
        inner = _headers(http)
        number = lambda name: int(x) if (x := head.get(name, "").rpartition(":")[2].rstrip(">")) else None
        yield {
            "record_type": head["warc-type"], "page_id": number("warc-record-id"), "refers_to": number("warc-refers-to"), "uri": head.get("warc-target-uri"),
            "payload_digest": head["warc-payload-digest"].removeprefix("sha1:"), "payload_bytes": int(inner["content-length"]), "payload": block[http.tell() :]}


def _headers(source: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while line := source.readline().strip():
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


@dataclass
class Member:
    name: str
    start: int
    size: int
    #: Its place in the directory if the package compresses it; ``start`` is that of its header then.
    packed: int | None = None


def stored_members(package: io.BufferedIOBase, size: int) -> list[Member]:
    """Members of a ZIP file that are stored as they are, from its directory alone."""
    return [m for m in all_members(package, size) if m.packed is None]


def all_members(package: io.BufferedIOBase, size: int) -> list[Member]:
    """Members of a ZIP file, compressed ones too, from its directory alone."""

    def read(at: int, n: int) -> bytes:
        package.seek(at)
        return package.read(n)

    tail_at = max(0, size - 65_557 - 20)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    length, start = struct.unpack("<II", tail[end + 12 : end + 20])
    if tail[end - 20 : end - 16] == b"PK\x06\x07":
        (at,) = struct.unpack("<Q", tail[end - 12 : end - 4])
        length, start = struct.unpack("<QQ", read(at, 56)[40:56])
    directory, at, found = read(start, length), 0, []
    while directory[at : at + 4] == b"PK\x01\x02":
        method, packed, full, names, extras, notes, local = struct.unpack("<10xH8xIIHHH8xI", directory[at : at + 46])
        name = directory[at + 46 : at + 46 + names].decode("utf-8", "replace")
        extra = directory[at + 46 + names : at + 46 + names + extras]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:
                # Only the numbers too large for the entry itself follow, in this order.
                large = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                full = next(large) if full == 0xFFFFFFFF else full
                packed = next(large) if packed == 0xFFFFFFFF else packed
                local = next(large) if local == 0xFFFFFFFF else local
            extra = extra[4 + n :]
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", read(local + 26, 4))
            found.append(Member(name, local + 30 + own_name + own_extra, full))
        else:
            found.append(Member(name, local, full, len(found)))
        at += 46 + names + extras + notes
    return found


def arrow_address(uri: str) -> str:
    """The same place under the name that Arrow gives its kind of store: Hadoop has several for S3."""
    return re.sub("^s3[an]://", "s3://", uri)


def arrow_store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(arrow_address(uri))


def write_packages(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``page_id, url, html`` rows as packages under ``folder`` and lists them.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes the one with
    the largest id is written in full (each of its rows, if repeated), the
    others as revisits of it.  A null payload is empty.  The list is written
    last and names only packages of tasks that succeeded.
    """
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"))
    shared = (
        hashed.where((F.col("size") >= LEAST_SHARED) & F.col("page_id").isNotNull())
        .groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1").select("digest", "latest")
    )
    again = F.col("latest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("latest"))
    records = hashed.join(shared, "digest", "left").select(
        "page_id", "url", "digest", "size", F.when(again, F.col("latest")).alias("refers_to"), F.when(~again, F.col("html")).alias("html"))

    def write(batches):
        store, base = arrow_store(folder)
        store.create_dir(base, recursive=True)
        name, count, index, at = f"{uuid.uuid4().hex}.wacz", 0, [], 0
        with store.open_output_stream(f"{base}/{name}") as raw, zipfile.ZipFile(raw, "w", zipfile.ZIP_STORED) as package:
            with package.open(DATA, "w", force_zip64=True) as data:
                for batch in batches:
                    for r in batch.to_pylist():
                        kind = "response" if r["refers_to"] is None else "revisit"
                        record = warc_record(kind, r["page_id"], r["refers_to"], r["url"] or "", r["digest"], r["size"], (r["html"] or "").encode())
                        record = gzip.compress(record, 4, mtime=0)
                        data.write(record)
                        index.append(json.dumps({"offset": at, "length": len(record)}))
                        at += len(record)
                        count += 1
            with package.open(INDEX, "w", force_zip64=True) as lines:
                lines.write("".join(f"{x}\n" for x in index).encode())
        yield pa.RecordBatch.from_pydict({"package": [f"{folder}/{name}"], "records": pa.array([count], pa.int64())})

    records.mapInArrow(write, "package string, records bigint").write.parquet(f"{folder}/_packages")
    return spark.read.parquet(f"{folder}/_packages")


def read_packages(packages: DataFrame) -> DataFrame:
    """All WARC records of the files named in ``package``, payloads included.

    A member without an index, or one that its package compresses, is read from
    end to end by one task.
    """

    def ranges(batches):
        for batch in batches:
            rows = []
            for path in batch.column("package").to_pylist():
                store, name = arrow_store(path)
                with store.open_input_file(name) as source:
                    members = all_members(source, source.size())
                    index = next((m for m in members if m.name == INDEX and m.packed is None), None)
                    for m in members:
                        if not m.name.endswith((".warc", ".warc.gz")):
                            continue
                        if not index or m.name != DATA or m.packed is not None:
                            rows.append((path, m.start, m.size, m.name, m.packed))
                            continue
                        source.seek(index.start)
                        first = 0
                        for line in source.read(index.size).splitlines():
                            entry = json.loads(line)
                            end = entry["offset"] + entry["length"]
                            if end - first >= RANGE_BYTES:
                                rows.append((path, m.start + first, end - first, m.name, None))
                                first = end
                        if first < m.size:
                            rows.append((path, m.start + first, m.size - first, m.name, None))
            kinds = {"package": pa.string(), "start": pa.int64(), "size": pa.int64(), "member": pa.string(), "packed": pa.int64()}
            yield pa.RecordBatch.from_pydict({c: pa.array([r[i] for r in rows], kind) for i, (c, kind) in enumerate(kinds.items())})

    schema = pa.schema([
        ("record_type", pa.string()), ("page_id", pa.int64()), ("refers_to", pa.int64()), ("uri", pa.string()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def records(batches):
        for batch in batches:
            for r in batch.to_pylist():
                store, name = arrow_store(r["package"])
                with store.open_input_file(name) as source:
                    if r["packed"] is None:
                        part = Part(source, r["start"], r["size"])
                    else:
                        package = zipfile.ZipFile(source)
                        part = package.open(package.infolist()[r["packed"]])
                    part = io.BufferedReader(part, 1 << 20)
                    rows, held = [], 0
                    for record in read_records(io.BufferedReader(gzip.GzipFile(fileobj=part)) if r["member"].endswith(".gz") else part):
                        rows.append(record)
                        held += len(record["payload"]) + 200
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    found = packages.select("package").mapInArrow(ranges, "package string, start bigint, size bigint, member string, packed bigint")
    # A fixed number of partitions: these rows are small, but what they stand for is not.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return found.repartition(tasks, "package", "start").mapInArrow(records, RECORDS)
