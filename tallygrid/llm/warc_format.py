"""Serialise and parse WARC 1.1 records, CDXJ indexes and their ZIP packages (WACZ layout)."""

import base64
import gzip
import hashlib
import json
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from tallygrid.llm.zip_directory import ArchiveError, ZipPackage

WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"

_INDEX_NAME_PATTERN = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_URL_PARTS_PATTERN = re.compile(r"(?:\w+://)?(?:www\.)?([^/?#]*)([^#]*)")
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Record(NamedTuple):
    """A page capture. A revisit has no payload and references the original record and URL."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    refers_to_record: str | None
    payload_digest: str | None
    payload: bytes | None
    refers_to_url: str | None = None


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record: Record, captured_at: str) -> bytes:
    """Serialise a record. Its content block is an HTTP response, with no body for a revisit."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
        + _HEADER_TERMINATOR
    )
    block += record.payload or b""
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": sanitise_target_uri(record.url),
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record.page_id is not None:
        fields["WARC-Page-ID"] = record.page_id
    if record.refers_to_record:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = f"<{record.refers_to_record}>"
        # Indexes are keyed by URL and date, so replay tools need both to look up the payload.
        fields["WARC-Refers-To-Target-URI"] = sanitise_target_uri(record.refers_to_url)
        fields["WARC-Refers-To-Date"] = captured_at
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR


def parse_record(data: bytes) -> Record:
    """Parse a plain or gzipped record, validating its payload against any declared SHA-1."""
    if data.startswith(b"\x1f\x8b"):
        data = gzip.decompress(data)
    header, _, body = data.partition(_HEADER_TERMINATOR)
    version, *lines = header.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ArchiveError("not a WARC record, or one that was cut short")

    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    digest = (
        expected_digest.upper()
        if algorithm == "sha1" and len(expected_digest) == 32
        else None
    )
    payload = None
    if fields["warc-type"] != "revisit":
        payload = body[:length]
        if fields.get("content-type", "").startswith("application/http"):
            payload = payload.partition(_HEADER_TERMINATOR)[2]
        expected_digest = digest
        digest = payload_digest(payload)
        if expected_digest not in (None, digest):
            raise ArchiveError(
                f"the payload of {fields['warc-record-id']} fails its digest"
            )
    page_id_match = re.fullmatch(r"-?[0-9]+", fields.get("warc-page-id", ""))
    return Record(
        record_id=fields["warc-record-id"].strip("<>"),
        record_type=fields["warc-type"],
        page_id=int(page_id_match[0]) if page_id_match else None,
        url=fields.get("warc-target-uri"),
        refers_to_record=fields.get("warc-refers-to", "").strip("<>") or None,
        payload_digest=digest,
        payload=payload,
        refers_to_url=fields.get("warc-refers-to-target-uri"),
    )


def sanitise_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters in a URL, defaulting to ``about:blank``."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def write_package(
    file: BinaryIO, records: Iterable[Record], captured_at: datetime
) -> int:
    """Stream individually gzipped records into a package and return the record count."""
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    cdx_timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines = []

    def iter_compressed_records() -> Iterator[bytes]:
        offset = 0
        for record in records:
            data = zlib.compress(format_record(record, warc_date), 1, _GZIP_WBITS)
            index_lines.append(
                _format_index_line(record, cdx_timestamp, offset, len(data))
            )
            offset += len(data)
            yield data

    with zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as package:
        resources = [_write_member(package, WARC_MEMBER, iter_compressed_records())]
        resources.append(_write_member(package, INDEX_MEMBER, sorted(index_lines)))
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _write_member(package, "datapackage.json", [json.dumps(manifest).encode()])
    return len(index_lines)


def iter_index_entries(package: ZipPackage) -> Iterator[tuple[str, int, int]]:
    """Yield the member name, offset and length of every record in the package's indexes."""
    index_names = sorted(filter(_INDEX_NAME_PATTERN.fullmatch, package.members))
    if not index_names:
        raise ArchiveError("the package has no index")
    for name in index_names:
        chunks = package.chunks(name)
        for line in _iter_lines(
            _gunzip_chunks(chunks) if name.endswith(".gz") else chunks
        ):
            if line.strip() and not line.startswith(b"!"):
                entry = json.loads(line.split(b" ", 2)[2])
                yield f"archive/{entry['filename']}", int(entry["offset"]), int(
                    entry["length"]
                )


def _format_index_line(
    record: Record, timestamp: str, offset: int, length: int
) -> bytes:
    url = sanitise_target_uri(record.url)
    host, path = _URL_PARTS_PATTERN.match(url.lower()).groups()
    entry = {
        "url": url,
        "mime": "warc/revisit" if record.refers_to_record else "text/html",
        "status": 200,
        "digest": f"sha1:{record.payload_digest}",
        "length": length,
        "offset": offset,
        "filename": WARC_MEMBER.removeprefix("archive/"),
    }
    surt_key = (
        ",".join(reversed(quote(host, safe=":").split("."))) + ")" + (path or "/")
    )
    return f"{surt_key} {timestamp} {json.dumps(entry)}\n".encode()


def _write_member(package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]) -> dict:
    digest, size = hashlib.sha256(), 0
    with package.open(name, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    resource = {"path": name, "hash": f"sha256:{digest.hexdigest()}", "bytes": size}
    return {"name": name.rpartition("/")[2], **resource}


def _gunzip_chunks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WBITS)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line
