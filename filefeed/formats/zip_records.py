"""Build and parse the three ZIP record types, so that tasks can write an archive in parallel.

A ZIP file consists of its entries, a central directory with one record per entry, and an end
record. The layouts follow the public ZIP specification. ``zipfile`` can only write an archive from
a single process, and loads the whole central directory into memory to read any entry.
"""

from __future__ import annotations

import io
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

_LOCAL_FILE_HEADER = struct.Struct("<4s5H3L2H")
_CENTRAL_DIRECTORY_HEADER = struct.Struct("<4s6H3L5H2L")
_ZIP64_LOCAL_EXTRA = struct.Struct("<2H2Q")
_ZIP64_DIRECTORY_EXTRA = struct.Struct("<2H3Q")
_ZIP64_END_RECORD = struct.Struct("<4sQ2H2L4Q")
_ZIP64_END_LOCATOR = struct.Struct("<4sLQL")
_END_RECORD = struct.Struct("<4s4H2LH")

ENTRY_HEADER_BYTES = _LOCAL_FILE_HEADER.size
DIRECTORY_HEADER_BYTES = _CENTRAL_DIRECTORY_HEADER.size
ZIP64_LOCAL_EXTRA_BYTES = _ZIP64_LOCAL_EXTRA.size
ZIP64_DIRECTORY_EXTRA_BYTES = _ZIP64_DIRECTORY_EXTRA.size

# At or above these limits, a field holds a sentinel and the value is in a ZIP64 ("wide") record.
MAX_OFFSET = 0xFFFFFFFF
_MAX_ENTRY_COUNT = 0xFFFF

_VERSION = 20
_WIDE_VERSION = 45
_MADE_ON_UNIX = 3 << 8
# UTF-8 names, deflate, and a fixed timestamp (1980-01-01 00:00) to keep archives reproducible.
_FLAGS_METHOD_TIME_DATE = (0x800, 8, 0, 0x21)
_REGULAR_FILE_ATTRS = 0o100644 << 16


class Entry(NamedTuple):
    """Entry metadata from a central directory record."""

    name: str
    crc: int
    size: int
    deflated_size: int
    offset: int


def deflate(chunks: Iterable[bytes]) -> Iterator[bytes]:
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    yield from map(compressor.compress, chunks)
    yield compressor.flush()


def build_entry_header(name: bytes, crc: int, size: int, deflated_size: int) -> bytes:
    """Build the local file header that precedes an entry's compressed data."""
    version = _VERSION
    sizes = (deflated_size, size)
    extra = b""
    if max(sizes) >= MAX_OFFSET:
        version = _WIDE_VERSION
        sizes = (MAX_OFFSET, MAX_OFFSET)
        extra = _ZIP64_LOCAL_EXTRA.pack(1, 16, size, deflated_size)
    fields = (*_FLAGS_METHOD_TIME_DATE, crc, *sizes, len(name), len(extra))
    return _LOCAL_FILE_HEADER.pack(b"PK\x03\x04", version, *fields) + name + extra


def build_directory_record(
    name: bytes, crc: int, size: int, deflated_size: int, offset: int, wide: bool
) -> bytes:
    version, extra = _VERSION, b""
    if wide:
        version = _WIDE_VERSION
        extra = _ZIP64_DIRECTORY_EXTRA.pack(1, 24, size, deflated_size, offset)
        size = deflated_size = offset = MAX_OFFSET
    fields = (*_FLAGS_METHOD_TIME_DATE, crc, deflated_size, size, len(name), len(extra))
    directory_fields = (0, 0, 0, _REGULAR_FILE_ATTRS, offset)
    header = _CENTRAL_DIRECTORY_HEADER.pack(
        b"PK\x01\x02", _MADE_ON_UNIX | version, version, *fields, *directory_fields
    )
    return header + name + extra


def build_end_records(count: int, directory_start: int, directory_bytes: int) -> bytes:
    directory_end = directory_start + directory_bytes
    fields = (count, count, directory_bytes, directory_start)
    if count < _MAX_ENTRY_COUNT and directory_end < MAX_OFFSET:
        return _END_RECORD.pack(b"PK\x05\x06", 0, 0, *fields, 0)
    versions = (_WIDE_VERSION, _WIDE_VERSION)
    return (
        _ZIP64_END_RECORD.pack(
            b"PK\x06\x06", _ZIP64_END_RECORD.size - 12, *versions, 0, 0, *fields
        )
        + _ZIP64_END_LOCATOR.pack(b"PK\x06\x07", 0, directory_end, 1)
        + _END_RECORD.pack(
            b"PK\x05\x06",
            0,
            0,
            _MAX_ENTRY_COUNT,
            _MAX_ENTRY_COUNT,
            MAX_OFFSET,
            MAX_OFFSET,
            0,
        )
    )


def parse_directory(records: bytes) -> Iterator[tuple[str, int, int]]:
    """Yield the name, uncompressed size and CRC-32 from each central directory record."""
    return ((entry.name, entry.size, entry.crc) for entry in parse_entries(records))


def parse_entries(records: bytes) -> Iterator[Entry]:
    """Parse entries from consecutive records produced by ``build_directory_record``."""
    position = 0
    while position < len(records):
        fields = _CENTRAL_DIRECTORY_HEADER.unpack_from(records, position)
        if fields[0] != b"PK\x01\x02":
            raise ValueError("not a ZIP directory record")
        crc, deflated_size, size, name_length, extra_length, comment_length = fields[
            7:13
        ]
        position += _CENTRAL_DIRECTORY_HEADER.size
        sizes_and_offset = size, deflated_size, fields[-1]
        if size == MAX_OFFSET:
            sizes_and_offset = _ZIP64_DIRECTORY_EXTRA.unpack_from(
                records, position + name_length
            )[2:]
        yield Entry(
            records[position : position + name_length].decode(), crc, *sizes_and_offset
        )
        position += name_length + extra_length + comment_length


def directory_ranges(archive: BinaryIO, range_bytes: int) -> Iterator[tuple[int, int]]:
    """Split the central directory into ``(start, length)`` byte ranges at record boundaries."""
    start, length = _find_directory(archive)
    position = archive.seek(start)
    end = start + length
    while position < end:
        fields = _CENTRAL_DIRECTORY_HEADER.unpack(
            archive.read(_CENTRAL_DIRECTORY_HEADER.size)
        )
        position = archive.seek(sum(fields[10:13]), io.SEEK_CUR)
        if position - start >= range_bytes or position >= end:
            yield start, position - start
            start = position


def open_entry(archive: BinaryIO, entry: Entry) -> BinaryIO:
    """Open an entry as a decompressed stream. Reading to the end raises on a CRC mismatch."""
    archive.seek(entry.offset)
    signature, *_, name_length, extra_length = _LOCAL_FILE_HEADER.unpack(
        archive.read(_LOCAL_FILE_HEADER.size)
    )
    if signature != b"PK\x03\x04" or archive.read(name_length) != entry.name.encode():
        raise ValueError(
            f"the ZIP entry {entry.name!r} is not where the directory says"
        )
    archive.seek(extra_length, io.SEEK_CUR)
    info = zipfile.ZipInfo(entry.name)
    info.compress_type, info.CRC = zipfile.ZIP_DEFLATED, entry.crc
    info.file_size, info.compress_size = entry.size, entry.deflated_size
    return zipfile.ZipExtFile(archive, "r", info)


def _find_directory(archive: BinaryIO) -> tuple[int, int]:
    """Read the central directory's offset and length, as encoded by ``build_end_records``."""
    max_tail_bytes = _ZIP64_END_RECORD.size + _ZIP64_END_LOCATOR.size + _END_RECORD.size
    archive.seek(max(archive.seek(0, io.SEEK_END) - max_tail_bytes, 0))
    tail = archive.read()
    if len(tail) < _END_RECORD.size or not tail[-_END_RECORD.size :].startswith(
        b"PK\x05\x06"
    ):
        raise ValueError("the ZIP has no end record")
    *_, length, start, _ = _END_RECORD.unpack(tail[-_END_RECORD.size :])
    if start == MAX_OFFSET:
        *_, length, start = _ZIP64_END_RECORD.unpack_from(tail)
    return start, length
