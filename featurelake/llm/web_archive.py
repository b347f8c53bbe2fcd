"""Web archives in ZIP packages: written from crawled pages and read in place.

A package holds WARC files as stored (uncompressed) members under ``archive/`` and an index of
their records under ``indexes/``.  A reader fetches the package's directory from its end, finds
where those members lie, cuts them along the index into spans of whole records, and reads each
span by range: nothing is unpacked, and one large package keeps many tasks busy.
"""

from __future__ import annotations

import gzip
import io
import json
import struct
import uuid
import zipfile
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from hashlib import sha1

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.session import ship_package
from featurelake.sinks.tables import materialize

#: A package is closed once its archive has grown to this many bytes.
PACKAGE_BYTES = 1 << 30
#: Least bytes of neighbouring records that are read together.
SPAN_BYTES = 4 << 20
#: Archive bytes that one task reads, where there is enough for all cores.
TASK_BYTES = 128 << 20
#: Payload bytes that a reader hands on at a time.
BATCH_BYTES = 8 << 20


def open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of an address as Spark writes it."""
    if "://" not in uri and uri.startswith("file:"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


# ---- writing ------------------------------------------------------------------------------


def _header(value: object) -> str:
    """A header value on one line: control characters and spaces are percent-encoded."""
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in str(value))


def warc_record(name: object, url: str | None, payload: bytes, digest: str, first: object, repeats: bool, date: str) -> bytes:
    """One page as a WARC response, or as a revisit of the record that has the same payload.

    A revisit keeps the HTTP header, whose Content-Length still tells the payload's size.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if repeats else http + payload
    fields = [("WARC-Type", "revisit" if repeats else "response"), ("WARC-Record-ID", f"<urn:page:{_header('' if name is None else name)}>"),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response")]
    if url is not None:
        fields.append(("WARC-Target-URI", _header(url)))
    if repeats:
        fields += [("WARC-Refers-To", f"<urn:page:{_header(first)}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields.append(("Content-Length", str(len(block))))
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n").encode() + block + b"\r\n\r\n"


class PackageWriter:
    """One package under construction; ``close`` adds the index and returns its address."""

    def __init__(self, folder: str):
        self.uri = f"{folder}/pages-{uuid.uuid4().hex}.zip"
        system, path = open_storage(self.uri)
        self.file = system.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open("archive/data.warc.gz", "w", force_zip64=True)
        self.size, self.index = 0, []

    def add(self, url: str | None, date: str, record: bytes) -> None:
        packed = gzip.compress(record, 4, mtime=0)
        self.member.write(packed)
        place = json.dumps({"filename": "data.warc.gz", "offset": str(self.size), "length": str(len(packed))})
        self.index.append(f"{_header(url or '-')} {''.join(filter(str.isdigit, date))} {place}\n")
        self.size += len(packed)

    def close(self) -> str:
        self.member.close()
        self.zip.writestr("indexes/index.cdxj", "".join(sorted(self.index)))
        self.zip.close()
        self.file.close()
        return self.uri


def _packages(folder: str, date: str, package_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, written, n = None, [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                name, url, payload, digest, first, repeats = (column[row].as_py() for column in batch.columns)
                package = package or PackageWriter(folder)
                package.add(url, date, warc_record(name, url, payload, b32encode(digest).decode(), first, repeats, date))
                n += 1
                if package.size >= package_bytes:
                    written.append((package.close(), n))
                    package, n = None, 0
        if package:
            written.append((package.close(), n))
        yield pa.RecordBatch.from_pylist([{"path": path, "n_records": k} for path, k in written],
                                         pa.schema([("path", pa.string()), ("n_records", pa.int64())]))

    return write


def write_packages(pages: DataFrame, folder: str, at: datetime | None = None, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write one WARC record per row of ``pages(page_id, url, html)``; returns ``(path, n_records)`` per package.

    The payload is the HTML in UTF-8, empty for NULL.  Of the rows with equal payloads, the one
    with the smallest ``page_id`` is stored as a response and the others as revisits of it; rows
    that repeat that ``page_id`` are responses too, and so are equal payloads without any id.
    ``folder`` must be reachable from all executors.  A task that is run again writes packages
    of its own, so read the returned ones rather than whatever the folder holds.  An empty
    table gives no packages.
    """
    ship_package(pages.sparkSession)
    date = (at or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    shared = materialize(rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    repeats = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    records = rows.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", "first", repeats.alias("repeats"))
    return materialize(records.mapInArrow(_packages(folder, date, package_bytes), "path string, n_records long"))


# ---- reading: the package's directory ---------------------------------------------------------


@dataclass(frozen=True)
class Member:
    """A member of a package: its name, ZIP compression method, packed size and local header."""

    name: str
    method: int
    size: int
    header: int


def _directory_place(file: pa.NativeFile) -> tuple[int, int, int]:
    """``(offset, size, entries)`` of the central directory, from the records at the end of the file."""
    length = file.size()
    tail_at = max(0, length - 22 - 0xFFFF)
    tail = file.read_at(length - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20:end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\x05\x06", 0, end)  # those bytes stood in the archive's comment
    if end < 0:
        raise ValueError("no ZIP directory at the end of the file")
    entries, size, offset = struct.unpack("<HII", tail[end + 10:end + 20])
    if entries == 0xFFFF or 0xFFFFFFFF in (size, offset):
        mark, _, large_at, _ = struct.unpack("<4sIQI", file.read_at(20, tail_at + end - 20))
        if mark != b"PK\x06\x07":
            raise ValueError("the ZIP64 directory is missing")
        entries, size, offset = struct.unpack("<QQQ", file.read_at(56, large_at)[32:56])
    return offset, size, entries


def read_directory(file: pa.NativeFile) -> list[Member]:
    """Members of a ZIP file, plain or ZIP64, from its central directory alone."""
    offset, size, entries = _directory_place(file)
    listing, at, members = file.read_at(size, offset), 0, []
    for _ in range(entries):
        if listing[at:at + 4] != b"PK\x01\x02":
            raise ValueError("the ZIP directory is damaged")
        flags, method = struct.unpack("<HH", listing[at + 8:at + 12])
        packed, plain, named, extra, comment = struct.unpack("<IIHHH", listing[at + 20:at + 34])
        header = int.from_bytes(listing[at + 42:at + 46], "little")
        name = listing[at + 46:at + 46 + named].decode("utf-8" if flags & 0x800 else "cp437")
        field, after = at + 46 + named, at + 46 + named + extra
        while field + 4 <= after:
            kind, width = struct.unpack("<HH", listing[field:field + 4])
            if kind == 1:  # 64-bit values, only for those that did not fit above, in this order
                large = iter(struct.unpack(f"<{width // 8}Q", listing[field + 4:field + 4 + width // 8 * 8]))
                plain = next(large) if plain == 0xFFFFFFFF else plain
                packed = next(large) if packed == 0xFFFFFFFF else packed
                header = next(large) if header == 0xFFFFFFFF else header
            field += 4 + width
        members.append(Member(name, method, packed, header))
        at = after + comment
    return members


def content_start(file: pa.NativeFile, member: Member) -> int:
    """Where a member's bytes begin: its local header may be longer than the directory says."""
    header = file.read_at(30, member.header)
    if header[:4] != b"PK\x03\x04":
        raise ValueError(f"no member {member.name} where the ZIP directory puts it")
    return member.header + 30 + sum(struct.unpack("<HH", header[26:30]))


class ByteRange(io.RawIOBase):
    """Part of a file as a stream of its own."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self.file, self.at, self.end = file, start, end

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.file.read_at(min(len(buffer), self.end - self.at), self.at)
        buffer[:len(data)] = data
        self.at += len(data)
        return len(data)


def _inflated(source: io.BufferedIOBase) -> Iterator[bytes]:
    unpack = zlib.decompressobj(-15)
    while data := source.read(1 << 16):
        yield unpack.decompress(data)
    yield unpack.flush()


def _index_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    start = content_start(file, member)
    source = io.BufferedReader(ByteRange(file, start, start + member.size), 1 << 16)
    if member.method == zipfile.ZIP_DEFLATED:
        source = io.BytesIO(b"".join(_inflated(source)))
    yield from gzip.GzipFile(fileobj=source) if member.name.endswith(".gz") else source


def record_spans(file: pa.NativeFile, span_bytes: int) -> Iterator[tuple[str, int, int]]:
    """``(member, start, end)``: stretches of whole records, at least ``span_bytes`` long where the index allows."""
    members = read_directory(file)
    archives = {m.name.rsplit("/", 1)[-1]: m for m in members if m.name.endswith((".warc", ".warc.gz"))}
    offsets: dict[str, list[int]] = {name: [] for name in archives}
    for member in members:
        if member.name.startswith("indexes/") and member.name.removesuffix(".gz").endswith((".cdx", ".cdxj")):
            for line in _index_lines(file, member):
                if (brace := line.find(b"{")) >= 0:
                    place = json.loads(line[brace:])
                    if place.get("filename") in offsets:
                        offsets[place["filename"]].append(int(place["offset"]))
    for name, member in archives.items():
        if member.method != zipfile.ZIP_STORED:
            raise ValueError(f"{member.name} is compressed inside its package and cannot be read by range")
        start, last = content_start(file, member), 0
        for offset in sorted(offsets[name]):
            if last + span_bytes <= offset < member.size:
                yield member.name, start + last, start + offset
                last = offset
        if last < member.size:
            yield member.name, start + last, start + member.size


# ---- reading: records -------------------------------------------------------------------------


def warc_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(fields, block)`` of each record; field names in lower case."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("no WARC record where one should begin")
        fields: dict[str, str] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError("the WARC file ends within a record")
        yield fields, block


def http_payload(block: bytes) -> tuple[bytes, int | None]:
    """Body of an HTTP response and the length that its header gives."""
    head, _, body = block.partition(b"\r\n\r\n")
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        if name.strip().lower() == b"content-length" and value.strip().isdigit():
            return body, int(value)
    return body, None


_RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("date", pa.string()),
                     ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _read_record(fields: dict[str, str], block: bytes) -> dict:
    payload, stated = http_payload(block) if fields.get("content-type", "").startswith("application/http") else (block, None)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    revisit = fields.get("warc-type") == "revisit"
    if not revisit:
        found = b32encode(sha1(payload).digest()).decode()
        if digest and len(digest) == len(found) and digest != found:
            raise ValueError(f"the payload of {fields.get('warc-record-id')} does not match its digest")
        digest = found
    return {"record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": fields.get("warc-type"), "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"), "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload_digest": digest, "payload_bytes": stated if revisit else len(payload), "payload": None if revisit else payload}


def _spans(span_bytes: int):
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("path").to_pylist():
                system, path = open_storage(uri)
                with system.open_input_file(path) as file:
                    rows = [{"path": uri, "member": name, "start": a, "end": b} for name, a, b in record_spans(file, span_bytes)]
                yield pa.RecordBatch.from_pylist(rows, pa.schema(
                    [("path", pa.string()), ("member", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    return locate


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for span in batch.to_pylist():
            system, path = open_storage(span["path"])
            with system.open_input_file(path) as file:
                stream = io.BufferedReader(ByteRange(file, span["start"], span["end"]), 1 << 20)
                rows, held = [], 0
                for fields, block in warc_records(gzip.GzipFile(fileobj=stream) if span["member"].endswith(".gz") else stream):
                    rows.append(_read_record(fields, block))
                    held += len(block)
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD)


def read_packages(packages: DataFrame, span_bytes: int = SPAN_BYTES) -> DataFrame:
    """Every WARC record in the ZIP files of ``packages(path)``.

    Returns ``record_id, record_type, url, date, refers_to, payload_digest, payload_bytes, payload``.  A
    response's digest and size are those of the payload as read; a damaged one ends the job.  A
    revisit has no payload, and its digest and size are those it states.  Archives without an
    index are read from end to end by one task each.  Compressed WARC members cannot be read
    by range and end the job.  Paths that repeat are read again, and no paths give no rows.
    """
    spark = packages.sparkSession
    ship_package(spark)
    spans = materialize(packages.where("path IS NOT NULL").select("path").mapInArrow(
        _spans(span_bytes), "path string, member string, start long, end long"))
    n, size = spans.agg(F.count("*"), F.coalesce(F.sum(F.col("end") - F.col("start")), F.lit(0))).first()
    # The rows say little about the work behind them, so the number of tasks follows the bytes to read.
    tasks = max(1, min(n, spark.sparkContext.defaultParallelism), size // TASK_BYTES)
    return spans.repartition(tasks).mapInArrow(
        _records, "record_id string, record_type string, url string, date string, refers_to string, payload_digest string, payload_bytes long, payload binary")
