"""Atomic file writes: a task writes to a hidden temp file and renames it once it is complete.

Temp paths are deterministic, so a retried task reuses the file left by a failed attempt. Temp files
are opened without truncation, so two attempts writing the same bytes cannot corrupt each other.
"""

from __future__ import annotations

import errno
import hashlib
import os
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO

# Errors specific to one file's name or location. Any other, such as a full disk, fails the task.
_ROW_LEVEL_ERRNOS = {
    errno.EACCES,
    errno.EEXIST,
    errno.EILSEQ,
    errno.EINVAL,
    errno.EISDIR,
    errno.ELOOP,
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
    errno.ENOTEMPTY,
    errno.EPERM,
}

# A network share rejects a rename while a reader has the target open.
_BUSY_ERRNOS = {errno.EBUSY, errno.ETXTBSY}
_MAX_RENAME_ATTEMPTS = 10
_RENAME_RETRY_DELAY_SECONDS = 0.1

_BUFFER_BYTES = 4 << 20


def safe_join(root: str, target: str) -> str:
    """Join a relative path to ``root``, guarding against path traversal."""
    if (
        not target
        or "\0" in target
        or not {"", ".", ".."}.isdisjoint(target.split("/"))
    ):
        raise OSError(errno.EINVAL, "Not a plain path below the root folder")
    return f"{root}/{target}"


def format_row_error_or_raise(error: OSError) -> str:
    """Return the message of a row-level error, and re-raise any other error."""
    if error.errno not in _ROW_LEVEL_ERRNOS:
        raise error
    return error.strerror


def get_temp_path(final: str, version: int = 0) -> str:
    """Return the temp path for a version of a file, using a short, hidden filename."""
    directory, _, name = final.rpartition("/")
    return f"{directory}/.{hashlib.sha256(name.encode()).hexdigest()[:32]}{version:08x}.part"


@contextmanager
def whole_file(final: str, version: int, pieces: Iterable[bytes]) -> Iterator[int]:
    """Write ``pieces`` to a temp file, yield its descriptor, and rename it to ``final`` on success.

    Most files are so small that system calls dominate their cost. Writes are therefore unbuffered,
    and the temp file is truncated only if a longer one was left at the same path.
    """
    temp_path = get_temp_path(final, version)
    fd, size = _open_temp_file(temp_path), 0
    try:
        for chunk in pieces:
            size += len(chunk)
            while chunk:
                chunk = chunk[os.write(fd, chunk) :]
        if os.lseek(fd, 0, os.SEEK_END) > size:
            os.ftruncate(fd, size)
        yield fd
    finally:
        os.close(fd)
    _rename_temp_file(temp_path, final)


class PartWriter:
    """Lets multiple tasks write byte ranges of a single file of known size.

    Writing takes three Spark steps: ``begin``, ``write`` and ``publish``. Only ``begin`` creates
    the temp file, so a late ``write`` attempt finds none and cannot corrupt the published file.
    Range writes are idempotent, and contiguous ranges are coalesced into large writes.
    """

    def __init__(self, root: str):
        self._root = root
        self._target: str | None = None
        self._file: BinaryIO | None = None
        self._runs_by_end: dict[int, bytearray] = {}
        self._buffered = 0

    def __enter__(self) -> PartWriter:
        return self

    def __exit__(self, *_) -> None:
        self._close()

    def begin(self, target: str, size: int) -> str | None:
        """Create the temp file. Return a row-level error message, or ``None`` on success."""
        try:
            os.close(_open_temp_file(self._draft(target, size)))
        except OSError as error:
            return format_row_error_or_raise(error)
        return None

    def write(self, target: str, size: int, offset: int, data: bytes) -> None:
        """Write one byte range. Raise ``FileNotFoundError`` if the temp file does not exist."""
        if target != self._target:
            self._close()
            self._file = open(
                os.open(self._draft(target, size), os.O_WRONLY | os.O_NOFOLLOW), "wb"
            )
            self._target = target
        end = offset + len(data)
        if self._buffered >= _BUFFER_BYTES or end in self._runs_by_end:
            self._flush()
        self._runs_by_end[end] = self._runs_by_end.pop(offset, None) or bytearray()
        self._runs_by_end[end] += data
        self._buffered += len(data)

    def publish(self, target: str, size: int, footer: bytes = b"") -> str | None:
        """Append ``footer`` to a complete ``size``-byte temp file and rename it to ``target``."""
        final = safe_join(self._root, target)
        temp_path = self._draft(target, size)
        if _length(temp_path) < size:
            if _length(final) != size + len(footer):
                raise OSError(
                    errno.EIO, "The draft is missing or incomplete", temp_path
                )
            # Another attempt of this task already published the file.
            _remove_temp_file(temp_path)
            return None
        with suppress(FileNotFoundError), open(temp_path, "r+b") as file:
            file.seek(size)
            file.write(footer)
            file.truncate()
            os.fsync(file)
        try:
            _rename_temp_file(temp_path, final)
        except OSError as error:
            return format_row_error_or_raise(error)
        return None

    def _draft(self, target: str, size: int) -> str:
        return get_temp_path(safe_join(self._root, target), size)

    def _flush(self) -> None:
        for end, buffer in self._runs_by_end.items():
            self._file.seek(end - len(buffer))
            self._file.write(buffer)
        self._runs_by_end, self._buffered = {}, 0

    def _close(self) -> None:
        if self._file:
            with self._file:
                self._flush()
        self._target = self._file = None


def _length(path: str) -> int:
    return os.path.getsize(path) if os.path.isfile(path) else -1


def _open_temp_file(temp_path: str) -> int:
    flags = os.O_WRONLY | os.O_CREAT | os.O_NOFOLLOW
    try:
        return os.open(temp_path, flags, 0o666)
    except FileNotFoundError:
        os.makedirs(os.path.dirname(temp_path), exist_ok=True)
        return os.open(temp_path, flags, 0o666)


def _rename_temp_file(temp_path: str, final: str) -> None:
    for attempts_left in reversed(range(_MAX_RENAME_ATTEMPTS)):
        try:
            os.replace(temp_path, final)
            return
        except OSError as error:
            if error.errno == errno.ENOENT and os.path.isfile(final):
                return  # Another attempt of this task already renamed the file.
            if error.errno in _ROW_LEVEL_ERRNOS:
                _remove_temp_file(temp_path)
            if error.errno not in _BUSY_ERRNOS or not attempts_left:
                raise
        time.sleep(_RENAME_RETRY_DELAY_SECONDS)


def _remove_temp_file(temp_path: str) -> None:
    """Delete a temp file that this run wrote and that no retry will reuse."""
    with suppress(OSError):
        os.unlink(temp_path)
