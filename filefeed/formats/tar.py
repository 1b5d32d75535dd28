"""Strict reader for uncompressed tar archives."""

from __future__ import annotations

import io
import tarfile
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

from filefeed.formats.errors import InvalidPayloadError

FILE, FOLDER, OTHER = "file", "dir", "other"


class Entry(NamedTuple):
    """A tar member with its stored name. ``open`` streams its content while the archive is open."""

    position: int
    name: str
    kind: str
    open: Callable[[], BinaryIO]


def read_entries(source: BinaryIO) -> list[Entry]:
    """Return the entries in archive order after validating headers and rejecting path traversal.

    An archive may end anywhere after an entry's data, within its padding or the trailing zeros.
    """
    first_block = source.read(tarfile.BLOCKSIZE)
    if first_block and not any(first_block):
        return []
    archive_size = source.seek(0, io.SEEK_END)
    source.seek(0)
    try:
        archive = tarfile.open(
            fileobj=source, mode="r:", encoding="utf-8", errors="replace"
        )
        entries = list(_iter_validated_entries(archive, archive_size))
    except InvalidPayloadError:
        raise
    except (
        tarfile.TarError,
        ValueError,
        IndexError,
        OverflowError,
        RecursionError,
    ) as exc:
        raise InvalidPayloadError(f"not a valid tar archive: {exc}") from exc
    # After the first entry, tarfile treats a truncated or corrupt header as the end of the archive.
    source.seek(archive.offset)
    if any(source.read(tarfile.BLOCKSIZE)):
        raise InvalidPayloadError(
            "not a valid tar archive: a header is cut short or damaged"
        )
    return entries


def _iter_validated_entries(
    archive: tarfile.TarFile, archive_size: int
) -> Iterator[Entry]:
    for position, member in enumerate(archive):
        name = member.name + "/" if member.isdir() else member.name
        if name.startswith("/") or ".." in name.split("/"):
            raise InvalidPayloadError(f"the entry {name!r} leads out of the archive")
        stored_size = (
            member.size
            if member.sparse is None
            else sum(size for _, size in member.sparse)
        )
        if (
            stored_size < 0
            or min(member.offset_data + stored_size, archive.offset) > archive_size
        ):
            raise InvalidPayloadError(
                f"not a valid tar archive: the entry {name!r} is cut short"
            )
        kind = FILE if member.isreg() else FOLDER if member.isdir() else OTHER
        yield Entry(position, name, kind, partial(archive.extractfile, member))
        if archive.offset > archive_size:
            return
