"""Parse the central directory of a ZIP file and read its members with range reads.

Only byte ranges are fetched, so a package on an object store is never downloaded or extracted.
Record layouts follow the ZIP specification (PKWARE's APPNOTE), including the ZIP64 extensions for
files and members larger than 4 GiB.
"""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Each record type's signature and the struct format of the fields after it; "x" skips bytes.
_END_RECORD = b"PK\x05\x06", "<H6xIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<4xQ4x"
_ZIP64_END_RECORD = b"PK\x06\x06", "<12xI20xQQ"
_CENTRAL_HEADER = b"PK\x01\x02", "<4xHH4xIIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<22xHH"

_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_READ_BYTES = 1 << 20

RecordLayout = tuple[bytes, str]


class ArchiveError(ValueError):
    """The archive is corrupt or uses a feature that prevents reading it in place."""


@dataclass(frozen=True)
class ZipMember:
    """A central directory entry; ``stored_size`` is the member's compressed size."""

    name: str
    method: int
    crc32: int
    stored_size: int
    header_offset: int


class ZipPackage:
    """Reader for an open ZIP file, with its ``members`` keyed by name."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._data_offsets: dict[str, int] = {}
        directory = self._read(*self._locate_directory())
        self.members = {member.name: member for member in _iter_members(directory)}

    def read_range(self, name: str, offset: int, length: int) -> bytes:
        """Read a byte range of a member, which must be stored without ZIP compression."""
        member = self.members.get(name)
        if member is None or member.method != STORED:
            raise ArchiveError(
                f"{name} is missing or compressed, so it cannot be read by range"
            )
        if not 0 <= offset <= offset + length <= member.stored_size:
            raise ArchiveError(
                f"bytes {offset} to {offset + length} lie outside {name}"
            )
        return self._read(self._data_offset(member) + offset, length)

    def chunks(self, name: str) -> Iterator[bytes]:
        """Stream a stored or deflated member in chunks, verifying its CRC after the last one."""
        member = self.members[name]
        if member.method not in (STORED, DEFLATED):
            raise ArchiveError(f"{name} uses compression method {member.method}")
        decompress = (
            zlib.decompressobj(-zlib.MAX_WBITS).decompress if member.method else bytes
        )
        start, checksum = self._data_offset(member), 0
        for offset in range(0, member.stored_size, _READ_BYTES):
            chunk = decompress(
                self._read(
                    start + offset, min(_READ_BYTES, member.stored_size - offset)
                )
            )
            checksum = zlib.crc32(chunk, checksum)
            yield chunk
        if checksum != member.crc32:
            raise ArchiveError(f"{name} fails its checksum")

    def _locate_directory(self) -> tuple[int, int]:
        """Return the offset and size of the central directory."""
        tail_offset = max(
            0,
            self._file.size()
            - _layout_size(_ZIP64_LOCATOR)
            - _layout_size(_END_RECORD)
            - _MAX_COMMENT_BYTES,
        )
        tail = self._read(tail_offset, self._file.size() - tail_offset)
        eocd_offset = _find_end_record(tail)
        disk_number, size, offset, _ = _unpack(_END_RECORD, tail, eocd_offset)
        locator_offset = eocd_offset - _layout_size(_ZIP64_LOCATOR)
        if locator_offset >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_offset):
            (zip64_offset,) = _unpack(_ZIP64_LOCATOR, tail, locator_offset)
            disk_number, size, offset = _unpack(
                _ZIP64_END_RECORD,
                self._read(zip64_offset, _layout_size(_ZIP64_END_RECORD)),
            )
        if disk_number:
            raise ArchiveError("the archive is split over several files")
        return offset, size

    def _data_offset(self, member: ZipMember) -> int:
        """Return the offset of a member's data.

        This needs the local header, whose extra field may differ from the central directory's.
        """
        if member.name not in self._data_offsets:
            header = self._read(member.header_offset, _layout_size(_LOCAL_HEADER))
            name_and_extra_size = sum(_unpack(_LOCAL_HEADER, header))
            self._data_offsets[member.name] = (
                member.header_offset + len(header) + name_and_extra_size
            )
        return self._data_offsets[member.name]

    def _read(self, offset: int, length: int) -> bytes:
        if offset + length > self._file.size():
            raise ArchiveError("the archive is cut short")
        return self._file.read_at(length, offset)


def _find_end_record(tail: bytes) -> int:
    """Return the offset of the end of central directory (EOCD) record within ``tail``.

    The archive comment may contain the signature too, so a match only counts if its comment ends
    exactly at the end of the file.
    """
    offset = max(0, len(tail) - _layout_size(_END_RECORD) + len(_END_RECORD[0]))
    while (offset := tail.rfind(_END_RECORD[0], 0, offset)) >= 0:
        if offset + _layout_size(_END_RECORD) + _unpack(_END_RECORD, tail, offset)[
            -1
        ] == len(tail):
            return offset
    raise ArchiveError("not a ZIP file, or one that was cut short")


def _iter_members(directory: bytes) -> Iterator[ZipMember]:
    entry_offset = 0
    while entry_offset < len(directory):
        flags, method, crc32, stored_size, size, *field_lengths, header_offset = (
            _unpack(_CENTRAL_HEADER, directory, entry_offset)
        )
        name_offset = entry_offset + _layout_size(_CENTRAL_HEADER)
        extra_offset = name_offset + field_lengths[0]
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & 0x800 else "cp437"
        )
        if flags & 1:
            raise ArchiveError(f"{name} is encrypted")
        extra = directory[extra_offset : extra_offset + field_lengths[1]]
        _, stored_size, header_offset = _apply_zip64_extra(
            [size, stored_size, header_offset], extra
        )
        yield ZipMember(name, method, crc32, stored_size, header_offset)
        entry_offset = name_offset + sum(field_lengths)


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace overflowed values from the ZIP64 extra field, which stores only those values."""
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values


def _layout_size(layout: RecordLayout) -> int:
    return len(layout[0]) + struct.calcsize(layout[1])


def _unpack(layout: RecordLayout, data: bytes, offset: int = 0) -> tuple[int, ...]:
    signature, struct_format = layout
    if not data.startswith(signature, offset) or offset + _layout_size(layout) > len(
        data
    ):
        raise ArchiveError(f"expected a record that starts with {signature!r}")
    return struct.unpack_from(struct_format, data, offset + len(signature))
