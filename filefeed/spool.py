"""Read and write payloads within a task using bounded memory. See ``payloads`` for the format."""

from __future__ import annotations

import hashlib
import io
import os
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO, NamedTuple

from pyspark.sql import SparkSession

from filefeed.scratch import make_scratch_path
from filefeed.storage import get_mounted_path

INLINE_BYTES_CONF = "spark.filefeed.inlineBytes"
INLINE_BYTES = 4 << 20
_READ_CHUNK_BYTES = 1 << 20


def iter_chunks(stream: BinaryIO) -> Iterator[bytes]:
    return iter(partial(stream.read, _READ_CHUNK_BYTES), b"")


class ChecksumCalculator:
    """Incrementally computes the size, CRC-32 and MD5 of a byte stream."""

    def __init__(self, chunks: Iterable[bytes] = ()):
        self.size = 0
        self.crc32 = 0
        self._md5 = hashlib.md5(usedforsecurity=False)
        for chunk in chunks:
            self.add(chunk)

    @classmethod
    def of_file(cls, path: str) -> ChecksumCalculator:
        with open(path, "rb", buffering=0) as file:
            return cls(iter_chunks(file))

    @property
    def md5(self) -> str:
        return self._md5.hexdigest()

    def add(self, chunk: bytes) -> bytes:
        """Update the size and checksums with ``chunk`` and return it unchanged."""
        self.size, self.crc32 = self.size + len(chunk), zlib.crc32(chunk, self.crc32)
        self._md5.update(chunk)
        return chunk


class Payload(NamedTuple):
    content: bytes | None = None
    spilled: dict | None = None

    @property
    def size(self) -> int:
        return self.spilled["size"] if self.spilled else len(self.content)

    @property
    def crc32(self) -> int:
        return self.spilled["crc32"] if self.spilled else zlib.crc32(self.content)

    def open(self) -> BinaryIO:
        return (
            open(self.spilled["location"], "rb")
            if self.spilled
            else io.BytesIO(self.content)
        )

    def pieces(self) -> Iterator[bytes]:
        with self.open() as stream:
            yield from iter_chunks(stream)


@dataclass(frozen=True)
class Spool:
    """Spills payloads larger than ``inline_bytes`` to a ``folder`` mounted on all executors.

    Files are named by their SHA-256, so task retries do not create duplicates.
    """

    folder: str
    inline_bytes: int = INLINE_BYTES

    @classmethod
    def of(cls, spark: SparkSession, folder: str | None = None) -> Spool:
        """Create a spool with the session's inline limit, by default in persistent shared storage."""
        inline_bytes = int(spark.conf.get(INLINE_BYTES_CONF, str(INLINE_BYTES)))
        return cls(
            folder or make_scratch_path(spark, "payloads", lasting=True), inline_bytes
        )

    def keep(self, chunks: Iterable[bytes]) -> Payload:
        def write_chunks(write: Callable[[bytes], None]) -> None:
            for chunk in chunks:
                write(chunk)

        return self.fill(write_chunks)

    def fill(self, producer: Callable[[Callable[[bytes], None]], object]) -> Payload:
        """Build a payload by passing ``producer`` a write callback. Discard the output on error."""
        buffer = _SpillBuffer(self)
        try:
            producer(buffer.write)
            return buffer.finish()
        except BaseException:
            buffer.discard()
            raise


class _SpillBuffer:
    """Buffers chunks in memory and spills to disk once they exceed the inline size limit."""

    def __init__(self, spool: Spool):
        self._spool = spool
        self._held = io.BytesIO()
        self._file = None

    def write(self, chunk: bytes) -> None:
        if self._file is None:
            self._held.write(chunk)
            if self._held.tell() <= self._spool.inline_bytes:
                return
            folder = get_mounted_path(self._spool.folder)
            os.makedirs(folder, exist_ok=True)
            self._file = open(f"{folder}/.{uuid.uuid4().hex}.part", "xb")
            self._measure, self._name, chunk = (
                ChecksumCalculator(),
                hashlib.sha256(),
                self._held.getvalue(),
            )
        self._name.update(chunk)
        self._file.write(self._measure.add(chunk))

    def finish(self) -> Payload:
        if self._file is None:
            return Payload(self._held.getvalue())
        with self._file:
            self._file.flush()
            os.fsync(self._file)
        location = f"{os.path.dirname(self._file.name)}/{self._name.hexdigest()}"
        os.replace(self._file.name, location)
        metadata = {
            name: getattr(self._measure, name) for name in ("size", "md5", "crc32")
        }
        return Payload(spilled={"location": location, **metadata})

    def discard(self) -> None:
        if self._file is not None:
            os.unlink(self._file.name)
            self._file.close()
