"""List the members of a ZIP or ZIP64 file using range reads, without extracting them."""

from __future__ import annotations

from collections.abc import Iterator
from struct import Struct
from struct import error as StructError
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signatures and layouts from the ZIP specification. Pad bytes skip unused fields.
_EOCD = b"PK\x05\x06", Struct("<10xHIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", Struct("<8xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", Struct("<32xQQQ")
_CENTRAL_HEADER = b"PK\x01\x02", Struct("<8xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", Struct("<26xHH")
_EXTRA_HEADER = Struct("<HH")
_ZIP64_VALUE = Struct("<Q")
_ZIP64_EXTRA, _SEE_ZIP64 = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF


class Member(NamedTuple):
    """A ZIP member stored as ``size`` bytes at offset ``start``, compressed with ``method``."""

    name: str
    method: int
    start: int
    size: int


def read_members(file: pa.NativeFile) -> list[Member]:
    """Return the members in central directory order. Raise ``ValueError`` for an invalid ZIP."""
    try:
        count, size, start = _find_central_directory(file)
        return list(_members(file, _read_range(file, start, size), count))
    except StructError as error:
        raise ValueError("the ZIP directory is cut short") from error


def _find_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    signature, layout = _EOCD
    locator_size = _ZIP64_LOCATOR[1].size
    tail_start = max(file.size() - _MAX_COMMENT_BYTES - layout.size - locator_size, 0)
    tail = _read_range(file, tail_start, file.size() - tail_start)
    # The signature can also appear inside a comment. The real EOCD record's comment ends at EOF.
    offset = len(tail) - layout.size + 1
    while (
        offset > 0
        and (offset := tail.rfind(signature, 0, offset + len(signature) - 1)) >= 0
    ):
        *directory_fields, comment_size = layout.unpack_from(tail, offset)
        if offset + layout.size + comment_size != len(tail):
            continue
        if offset >= locator_size and tail.startswith(
            _ZIP64_LOCATOR[0], offset - locator_size
        ):
            (start,) = _unpack_record(_ZIP64_LOCATOR, tail, offset - locator_size)
            return _unpack_record(
                _ZIP64_EOCD, _read_range(file, start, _ZIP64_EOCD[1].size)
            )
        return tuple(directory_fields)
    raise ValueError("not a ZIP file")


def _members(file: pa.NativeFile, directory: bytes, count: int) -> Iterator[Member]:
    offset = 0
    for _ in range(count):
        fields = _unpack_record(_CENTRAL_HEADER, directory, offset)
        flags, method, size, uncompressed_size, *lengths, header_offset = fields
        if flags & _ENCRYPTED:
            raise ValueError("the ZIP file is encrypted")
        name_start = offset + _CENTRAL_HEADER[1].size
        extra_start = name_start + lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        extra = directory[extra_start : extra_start + lengths[1]]
        _, size, header_offset = _resolve_zip64_values(
            [uncompressed_size, size, header_offset], extra
        )
        # The local header's name and extra field lengths can differ from the central header's.
        local_lengths = _unpack_record(
            _LOCAL_HEADER, _read_range(file, header_offset, _LOCAL_HEADER[1].size)
        )
        yield Member(
            name,
            method,
            header_offset + _LOCAL_HEADER[1].size + sum(local_lengths),
            size,
        )
        offset = name_start + sum(lengths)


def _resolve_zip64_values(values: list[int], extra: bytes) -> Iterator[int]:
    """Yield ``values``, reading any that overflowed 32 bits from the ZIP64 extra field."""
    offset = 0
    while _SEE_ZIP64 in values:
        header_id, size = _EXTRA_HEADER.unpack_from(extra, offset)
        offset += _EXTRA_HEADER.size
        if header_id == _ZIP64_EXTRA:
            break
        offset += size
    for value in values:
        if value == _SEE_ZIP64:
            (value,) = _ZIP64_VALUE.unpack_from(extra, offset)
            offset += _ZIP64_VALUE.size
        yield value


def _read_range(file: pa.NativeFile, start: int, size: int) -> bytes:
    if start + size > file.size():
        raise ValueError("the ZIP directory points outside the file")
    return file.read_at(size, start)


def _unpack_record(
    record_spec: tuple[bytes, Struct], data: bytes, offset: int = 0
) -> tuple:
    signature, layout = record_spec
    if not data.startswith(signature, offset):
        raise ValueError("the ZIP directory is damaged")
    return layout.unpack_from(data, offset)
