"""Naive per-file reference implementations of the payload rules, used to verify the Spark jobs.

Snappy and LZ4 are decoded by the Java libraries bundled with Spark, not by the code under test.
"""

from __future__ import annotations

import bz2
import lzma
import re
import zlib
from datetime import UTC, datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

EXTENSIONS = {
    "gzip": ".gz",
    "deflate": ".zlib",
    "bzip2": ".bz2",
    "xz-lzma2": ".xz",
    "lzma": ".lzma",
    "snappy": ".snappy",
    "snappy-hadoop": ".snappy",
    "snappy framed": ".sz",
    "lz4-framed": ".lz4",
}
# Maps MIME types to codecs. Output is labelled with the last MIME type listed for its codec.
MIME_TO_CODEC = {
    "application/x-gzip": "gzip",
    "application/gzip": "gzip",
    "application/x-deflate": "deflate",
    "application/deflate": "deflate",
    "application/bzip2": "bzip2",
    "application/x-bzip2": "bzip2",
    "application/x-xz": "xz-lzma2",
    "application/x-lzma": "lzma",
    "application/x-snappy": "snappy",
    "application/x-snappy-hadoop": "snappy-hadoop",
    "application/x-snappy-framed": "snappy framed",
    "application/x-lz4-framed": "lz4-framed",
}
CODEC_TO_MIME = {codec: mime for mime, codec in MIME_TO_CODEC.items()}

_PYTHON_READERS = {
    "gzip": lambda: zlib.decompressobj(31),
    "deflate": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz-lzma2": lambda: lzma.LZMADecompressor(lzma.FORMAT_XZ),
    "lzma": lambda: lzma.LZMADecompressor(lzma.FORMAT_ALONE),
}
_JAVA_READERS = {
    "snappy": (b"\x82SNAPPY", "org.xerial.snappy.SnappyInputStream"),
    "snappy framed": (b"\xff", "org.xerial.snappy.SnappyFramedInputStream"),
    "lz4-framed": (b"\x04", "net.jpountz.lz4.LZ4FrameInputStream"),
}
# The default LZ4 reader rejects frames with linked (dependent) blocks.
_LINKED_LZ4_READER = (
    "org.apache.commons.compress.compressors.lz4.FramedLZ4CompressorInputStream"
)


def decode(spark: SparkSession, codec: str, data: bytes) -> bytes | None:
    """Decompress one layer, or return None unless all of ``data`` is a valid ``codec`` stream."""
    if codec in _PYTHON_READERS:
        decompressor = _PYTHON_READERS[codec]()
        try:
            decompressed = decompressor.decompress(data)
        except (OSError, zlib.error, lzma.LZMAError):
            return None
        if decompressor.unused_data and codec in ("gzip", "bzip2", "xz-lzma2"):
            remainder = decode(spark, codec, decompressor.unused_data)
            return None if remainder is None else decompressed + remainder
        return (
            decompressed if decompressor.eof and not decompressor.unused_data else None
        )
    input_stream = getattr(spark._jvm, "java.io.ByteArrayInputStream")(data)
    if codec == "snappy-hadoop":
        hadoop_codec = getattr(
            spark._jvm, "org.apache.hadoop.io.compress.SnappyCodec"
        )()
        hadoop_codec.setConf(spark._jsc.hadoopConfiguration())
        return bytes(hadoop_codec.createInputStream(input_stream).readAllBytes())
    magic, reader_class = _JAVA_READERS[codec]
    if not data.startswith(magic):
        return None
    if codec == "lz4-framed" and data[4:5] == b"\x40":
        reader_class = _LINKED_LZ4_READER
    try:
        return bytes(getattr(spark._jvm, reader_class)(input_stream).readAllBytes())
    except (Py4JJavaError, PySparkException):
        return None


def decoded(
    spark: SparkSession, row: dict, codec: str, strip_extension: bool = True
) -> dict:
    decompressed = (
        None if codec == "snappy-hadoop" else decode(spark, codec, row["content"])
    )
    if decompressed is None:
        return row | {"route": "failure", "decoded": False}
    filename = row["filename"]
    if strip_extension and filename.lower().endswith(EXTENSIONS[codec]):
        filename = filename[: -len(EXTENSIONS[codec])]
    updates = {"filename": filename, "mime_type": None, "content": decompressed}
    return row | updates | {"route": "success", "decoded": True}


def reference_decode_by_mime(spark: SparkSession, row: dict) -> dict:
    if row["mime_type"] in MIME_TO_CODEC:
        return decoded(spark, row, MIME_TO_CODEC[row["mime_type"]])
    return row | {
        "route": "failure" if row["mime_type"] is None else "success",
        "decoded": False,
    }


def parse_tar_entries(data: bytes) -> list[tuple[str, str, bytes | None]] | None:
    """Parse tar blocks into (name, type, content) entries, or return None for an invalid archive."""
    entries, offset, long_name = [], 0, None
    while any(header := data[offset : offset + 512]):
        checksum = f"{sum(header[:148]) + 8 * 32 + sum(header[156:]):06o}".encode()
        if len(header) < 512 or header[148:154] != checksum:
            return None
        size = int(header[124:135], 8)
        type_flag = header[156:157]
        body = data[offset + 512 : offset + 512 + size]
        if len(body) < size:
            return None
        offset += 512 + -(-size // 512) * 512
        if type_flag == b"L":
            long_name = body.rstrip(b"\0")
        elif type_flag == b"x":
            long_name = re.search(rb"(?s) path=(.*?)\n(?:\d+ \w+=|\Z)", body)[1]
        else:
            parts = (header[345:500].rstrip(b"\0"), header[:100].rstrip(b"\0"))
            name = (long_name or b"/".join(filter(None, parts))).decode()
            long_name = None
            if name.startswith("/") or ".." in name.split("/"):
                return None
            entry_type = {b"0": "file", b"5": "dir"}.get(type_flag, "other")
            entries.append((name, entry_type, body if entry_type == "file" else None))
    return entries if data else None


def tar_files_in_order(archive_rows: list[dict]):
    """Yield (archive row, name, content) for each regular file, oldest archive first."""
    for row in sorted(archive_rows, key=lambda row: (row["mtime"], row["pack_id"])):
        if row["filename"].lower().endswith(".tar"):
            for name, entry_type, content in parse_tar_entries(row["content"]) or []:
                if entry_type == "file":
                    yield row, name, content


def member_path(name: str) -> str:
    return "/".join(part for part in name.split("/") if part not in ("", "."))


def apply_tar_entry(
    files_by_path: dict, name: str, entry_type: str, file: object
) -> None:
    """Apply one tar entry to ``files_by_path`` in place, removing any conflicting paths."""
    path = member_path(name)
    if path and entry_type != "other":
        for existing_path in list(files_by_path):
            if f"{path}/".startswith(f"{existing_path}/") or (
                entry_type == "file" and existing_path.startswith(f"{path}/")
            ):
                del files_by_path[existing_path]
        if entry_type == "file":
            files_by_path[path] = file


def is_sidecar(name: str) -> bool:
    return "/" not in member_path(name) and "._" in member_path(name)


def name_time(filename: str) -> str | None:
    digits = next(iter(re.findall("[0-9]{10,}", filename)), "")
    if len(digits) in (0, 11) or len(digits) > 21 or digits < "1600":
        return None
    year, month = divmod(int(digits[:4]) * 12 + int(digits[4:6]) - 1, 12)
    offset = timedelta(
        days=int(digits[6:8]) - 1,
        hours=int(digits[8:10]),
        minutes=int(digits[10:12] or 0),
        milliseconds=int(digits[12:] or 0) * (1 if len(digits) == 17 else 1000),
    )
    # The Gregorian calendar repeats every 400 years; shift back one cycle to avoid datetime overflow.
    shifted_time = datetime(year - 400, month + 1, 1) + offset
    formatted = f"{shifted_time.year + 400}-{shifted_time:%m-%d %H:%M:%S:%f}"
    output_length = {10: 13, 12: 16, 17: 23}.get(len(digits), 19)
    return (
        formatted[:output_length] if 1600 <= shifted_time.year + 400 <= 9999 else None
    )


def cycle_hour(filename: str) -> datetime | None:
    digits = next(iter(re.findall("[0-9]{14}", filename)), "")
    try:
        hour = datetime(
            int(digits[:4]), *(int(digits[i : i + 2]) for i in (4, 6, 8)), tzinfo=UTC
        )
    except ValueError:
        return None
    return hour if digits.endswith("0000") else None


def bundle_hour(file: dict, time_type: str) -> datetime | None:
    if time_type == "times":
        return file["mtime"].replace(minute=0, second=0, microsecond=0)
    return cycle_hour(file["filename"])
