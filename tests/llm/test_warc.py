import base64
import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest

from tallygrid.llm.warc import read_archives, resolve_revisits, write_archives
from tallygrid.llm.warc_format import (
    Record,
    format_record,
    parse_record,
    payload_digest,
)
from tallygrid.llm.zip_directory import ArchiveError, ZipPackage
from tests.llm.samples import row_multiset

# Synthetic pages, including a payload that mimics WARC framing and a URL that attempts header injection.
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (9, "https://www.b.example/é?q=1#top", "<p>same</p>"),
    (9, "https://www.b.example/é?q=1#top", "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (4, "http://d.example/\r\nWARC-Page-ID: 77", "\r\n\r\nWARC/1.1\r\n\x00😀\r\n\r\n"),
    (5, "http://e.example/", "long " * 400_000),
    (5, "http://e.example/", "another text under the same id"),
    *(
        (n, f"http://hot.example/{n}", "<p>served everywhere</p>")
        for n in range(100, 300)
    ),
]


def make_pages_df(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    return pages.selectExpr(
        "*", "0 AS payload", "0 AS page", "0 AS original", "0 AS sha256"
    )


def make_zip_bytes(members, comment=b""):
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.comment = comment
        for name, (data, compression) in members.items():
            package.writestr(name, data, compression)
    return file.getvalue()


@pytest.mark.parametrize("min_bytes", [0, 12])
def test_pages_round_trip_through_archives(spark, tmp_path, min_bytes):
    expected_records = Counter()
    expected_payloads = Counter()
    for payload in {(html or "").encode() for _, _, html in PAGES}:
        ids = [i for i, _, html in PAGES if (html or "").encode() == payload]
        original_id = max(i for i in ids if i is not None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for n, i in enumerate(ids):
            is_revisit = len(payload) >= min_bytes and n != ids.index(original_id)
            type_and_ref = (
                ("revisit", original_id) if is_revisit else ("response", None)
            )
            expected_records[i, len(payload), digest, *type_and_ref] += 1
            expected_payloads[i, None if is_revisit else payload] += 1

    packages = write_archives(
        make_pages_df(spark), str(tmp_path), min_bytes, package_records=50
    )
    records = read_archives(packages.union(packages), task_bytes=4000)
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert row_multiset(resolve_revisits(records), *columns) == expected_records
    assert row_multiset(records, "page_id", "payload") == expected_payloads
    assert records.select("record_id").distinct().count() == len(PAGES)
    references = records.select(
        "record_id", "url", "refers_to_record", "refers_to_url"
    ).collect()
    urls = {row.record_id: row.url for row in references}
    assert all(
        row.refers_to_url == urls.get(row.refers_to_record) for row in references
    )
    for path, n_records in packages.collect():
        with zipfile.ZipFile(path.removeprefix("file:")) as package:
            decompressed = gzip.decompress(package.read("archive/data.warc.gz"))
        assert decompressed.count(b"\r\nWARC-Record-ID: ") == n_records <= 50


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_zip_members_in_place(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    members = {
        "large": (bytes(range(200)), zipfile.ZIP_STORED),
        "späte/kleine": (b"tiny", zipfile.ZIP_STORED),
        "packed": (b"line\n" * 500, zipfile.ZIP_DEFLATED),
    }
    data = make_zip_bytes(members, comment=b"a decoy PK\x05\x06" + bytes(30))
    assert (b"PK\x06\x06" in data) == zip64
    package = ZipPackage(pa.BufferReader(data))
    assert package.read_range("large", 10, 5) == bytes(range(10, 15))
    assert {n: b"".join(package.chunks(n)) for n in package.members} == {
        name: content for name, (content, _) in members.items()
    }
    for name, offset, length in [("packed", 0, 1), ("large", 199, 2), ("absent", 0, 0)]:
        with pytest.raises(ArchiveError):
            package.read_range(name, offset, length)


def test_reads_third_party_wacz_package(spark, tmp_path):
    block = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\nhello"
    record = (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:x:1>\r\n"
        b"WARC-Target-URI: http://x.example/\r\nContent-Type: application/http;msgtype=response\r\n"
        b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
    )
    entry = json.dumps(
        {"filename": "plain.warc", "offset": "7", "length": str(len(record))}
    )
    index = gzip.compress(b"!meta 0 {}\nexample,x)/ 2020 ") + gzip.compress(
        entry.encode()
    )
    members = {
        "indexes/index.cdx.gz": (index, zipfile.ZIP_DEFLATED),
        "archive/plain.warc": (b"padding" + record, zipfile.ZIP_STORED),
    }
    (tmp_path / "other.wacz").write_bytes(make_zip_bytes(members))
    paths = spark.createDataFrame(
        [(f"file://{tmp_path}/other.wacz",), (None,)], "path string"
    )
    assert row_multiset(read_archives(paths), "url", "payload") == Counter(
        [("http://x.example/", b"hello")]
    )


def test_corrupt_data_raises_archive_error():
    data = make_zip_bytes({"member": (b"content", zipfile.ZIP_STORED)})
    record = Record("urn:x", "response", 1, "u", None, payload_digest(b"xy"), b"xy")
    record_bytes = format_record(record, "2020-01-01T00:00:00Z")
    for corrupted in (b"", data[:-3], data[10:], data.replace(b"content", b"contest")):
        with pytest.raises(ArchiveError):
            list(ZipPackage(pa.BufferReader(corrupted)).chunks("member"))
    for corrupted in (
        record_bytes[:-10],
        record_bytes[1:],
        record_bytes.replace(b"xy", b"yx"),
    ):
        with pytest.raises(ArchiveError):
            parse_record(corrupted)
