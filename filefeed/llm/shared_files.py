"""Shared file writes and range reads for tasks, on a mounted path or any PyArrow filesystem."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from filefeed.storage import get_mounted_path


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random access. Files on a mounted path are memory-mapped."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically by writing to a temporary path and moving it into place."""
    file_system, path = _resolve_filesystem(location)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    if location.startswith("file:") or ":/" not in location:
        return LocalFileSystem(use_mmap=True), get_mounted_path(location)
    return FileSystem.from_uri(location)
