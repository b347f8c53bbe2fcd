"""Packaged web archives: exact round trips, foreign ZIP files and damaged ones."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import zipfile

import pyarrow as pa
import pytest

from featurelake.llm import web_archive
from featurelake.llm.web_archive import read_directory, read_packages, warc_record, write_packages
from featurelake.sinks.tables import scratch_folder

SCHEMA = "page_id long, url string, html string, path string, payload string"


def pages(spark):
    """Made-up pages: NULL, empty, long, repeated and non-ASCII bodies, and addresses with line breaks."""
    rng = random.Random(3)
    bodies = [None, "", "<p>one</p>", "<p>one</p>", "<p>één 漢字 😀</p>\r\n\r\nWARC/1.1\r\n", "x" * 300_000, "<p>one</p>", " "]
    bodies += ["".join(rng.choices("abc<>\r\n", k=rng.randrange(3000))) for _ in range(60)]
    rows = [(i * 7 % 68, f"http://h/{i}\r\nX: y" if i % 3 else None, body, "p", "q") for i, body in enumerate(bodies)]
    return rows + [(None, "http://h/none", "<p>one</p>", "p", "q"), (None, None, "only here", "p", "q"), rows[9]]


def expected(rows):
    first = {}
    for name, _, body, *_ in rows:
        if name is not None:
            first[body or ""] = min(name, first.get(body or "", name))
    out = []
    for name, _, body, *_ in rows:
        data, origin = (body or "").encode(), first.get(body or "")
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        revisit = origin is not None and origin != name
        out.append(("" if name is None else str(name), "revisit" if revisit else "response", str(origin) if revisit else None, digest, len(data),
                    None if revisit else data))
    return sorted(out, key=repr)


def found(records):
    def last(name):
        return None if name is None else name.rsplit(":", 1)[1]

    return sorted(((last(r.record_id), r.record_type, last(r.refers_to), r.payload_digest, r.payload_bytes,
                    None if r.payload is None else bytes(r.payload)) for r in records.collect()), key=repr)


@pytest.mark.parametrize(("package_bytes", "span_bytes"), [(1 << 30, 1 << 22), (2000, 500), (1 << 30, 1)])
def test_pages_come_back_as_written(spark, package_bytes, span_bytes):
    rows = pages(spark)
    packages = write_packages(spark.createDataFrame(rows, SCHEMA), scratch_folder(spark, "packages"), package_bytes=package_bytes)
    assert found(read_packages(packages, span_bytes)) == expected(rows)


def test_no_pages_and_no_packages(spark):
    packages = write_packages(spark.createDataFrame([], SCHEMA), scratch_folder(spark, "packages"))
    assert packages.count() == 0
    assert read_packages(packages).count() == 0


def foreign(path, name, data, method=zipfile.ZIP_STORED, index=None, comment=b""):
    with zipfile.ZipFile(path, "w") as package:
        package.comment = comment
        package.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
        package.writestr(name, data, method)
        if index is not None:
            package.writestr("indexes/index.cdx.gz", gzip.compress(index), zipfile.ZIP_DEFLATED)


def test_other_writers_packages(spark, tmp_path):
    """Plain and packed archives without an index, a compressed index, and a comment that looks like a directory."""
    records = [warc_record(i, "http://h", b"body %d" % i, base64.b32encode(hashlib.sha1(b"body %d" % i).digest()).decode(), None, False, "2020-01-01T00:00:00Z")
               for i in range(20)]
    packed = [gzip.compress(record) for record in records]
    places = [sum(map(len, packed[:i])) for i in range(20)]
    index = "".join(f'h)/ 2020 {{"filename": "a.warc.gz", "offset": "{at}"}}\n' for at in places).encode()
    foreign(tmp_path / "1.zip", "archive/a.warc", b"".join(records), comment=b"PK\x05\x06 is not the end " * 3)
    foreign(tmp_path / "2.zip", "archive/a.warc.gz", b"".join(packed))
    foreign(tmp_path / "3.zip", "archive/a.warc.gz", b"".join(packed), index=index)
    packages = spark.createDataFrame([(str(tmp_path / f"{i}.zip"),) for i in (1, 2, 3)] + [(None,)], "path string")
    bodies = sorted(bytes(r.payload) for r in read_packages(packages, 100).collect())
    assert bodies == sorted(b"body %d" % i for i in range(20) for _ in range(3))


def test_directory_of_large_archives(monkeypatch):
    """ZIP64 fields appear once a value passes the limit, which is lowered here instead of writing gigabytes."""
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 3)
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as package:
        for i in range(6):
            package.writestr(f"archive/{i}é.warc", b"y" * (40 + 10 * i))
    file = pa.PythonFile(raw, "r")
    members = read_directory(file)
    assert [m.name for m in members] == [f"archive/{i}é.warc" for i in range(6)]
    assert [file.read_at(m.size, web_archive.content_start(file, m)) for m in members] == [b"y" * (40 + 10 * i) for i in range(6)]


@pytest.mark.parametrize("damage", ["no directory", "compressed member", "cut off", "other bytes"])
def test_damaged_packages_end_the_job(spark, tmp_path, damage):
    record = warc_record(1, "http://h", b"body", base64.b32encode(hashlib.sha1(b"body").digest()).decode(), None, False, "2020-01-01T00:00:00Z")
    path = tmp_path / "a.zip"
    if damage == "no directory":
        path.write_bytes(b"nothing")
    else:
        data = record[:-8] if damage == "cut off" else record.replace(b"body", b"BODY") if damage == "other bytes" else record
        foreign(path, "archive/a.warc", data, zipfile.ZIP_DEFLATED if damage == "compressed member" else zipfile.ZIP_STORED)
    with pytest.raises(Exception, match="ValueError"):
        read_packages(spark.createDataFrame([(str(path),)], "path string")).collect()
