"""Write individually named files to a directory that is mounted on every executor.

Writes are atomic and safe to retry. These functions are lazy: materialize the result to trigger
the writes before using it.
"""

from __future__ import annotations

import os
import shutil
import stat
from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, unix_micros

from filefeed import payloads
from filefeed.functions.permissions import format_symbolic_mode
from filefeed.operators.rowwise import map_rows, spread
from filefeed.sinks.drafts import safe_join, format_row_error_or_raise, whole_file
from filefeed.spool import Payload
from filefeed.storage import get_mounted_path


def write_files(files: DataFrame, root: str, **metadata: Column) -> DataFrame:
    """Write each row's payload to its ``target`` under ``root``, overwriting any existing file.

    Targets must be unique. ``metadata`` (see ``set_metadata``) is applied before the file is
    renamed into place. The payload columns are replaced by the columns that ``set_metadata`` adds.
    """
    write = partial(_write_file, get_mounted_path(root))
    return _write_with_metadata(
        payloads.with_spilled(files), write, payloads.COLUMNS, **metadata
    )


def set_metadata(files: DataFrame, root: str, **metadata: Column) -> DataFrame:
    """Set any of ``mtime``, ``mode``, ``owner`` and ``group`` on each ``target`` under ``root``.

    Values that are null or cannot be applied are skipped. Adds ``error`` and the file's resulting
    metadata as ``written_mtime`` and ``written_permissions``.
    """
    return _write_with_metadata(
        files, partial(_update_file_metadata, get_mounted_path(root)), [], **metadata
    )


def make_folders(directories: DataFrame, root: str) -> DataFrame:
    """Create each row's ``target`` directory under ``root`` and add an ``error`` column."""
    root = get_mounted_path(root)

    def create_directory(target: str) -> tuple[str | None]:
        try:
            os.makedirs(safe_join(root, target), exist_ok=True)
        except OSError as error:
            return (format_row_error_or_raise(error),)
        return (None,)

    return map_rows(
        spread(directories, "target"), create_directory, ["target"], "error string"
    )


def _write_with_metadata(
    files: DataFrame,
    action: Callable[..., tuple],
    payload_cols: list[str],
    *,
    mtime: Column | None = None,
    mode: Column | None = None,
    owner: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    metadata_cols = {
        "_mtime": unix_micros(lit(mtime).cast("timestamp")),
        "_mode": lit(mode).cast("int"),
        "_owner": lit(owner).cast("string"),
        "_group": lit(group).cast("string"),
    }
    result_df = map_rows(
        files.withColumns(metadata_cols),
        action,
        ["target", *payload_cols, *metadata_cols],
        "error string, written_mtime timestamp, written_permissions int",
        drop=[*payload_cols, *metadata_cols],
    )
    return result_df.withColumn(
        "written_permissions", format_symbolic_mode("written_permissions")
    )


def _write_file(
    root: str, target: str, content: bytes | None, spilled: dict | None, *wishes
) -> tuple:
    payload = Payload(content, spilled)
    chunks = payload.pieces() if spilled else [content]
    try:
        with whole_file(safe_join(root, target), payload.crc32, chunks) as fd:
            return None, *_apply_metadata(fd, *wishes)
    except OSError as error:
        return format_row_error_or_raise(error), None, None


def _update_file_metadata(root: str, target: str, *wishes) -> tuple:
    try:
        return None, *_apply_metadata(safe_join(root, target), *wishes)
    except FileNotFoundError as error:
        return error.strerror, None, None
    except OSError as error:
        return format_row_error_or_raise(error), None, None


def _apply_metadata(
    file: int | str,
    mtime_us: int | None,
    mode: int | None,
    owner: str | None,
    group: str | None,
) -> tuple[int, int]:
    """Apply metadata on a best-effort basis and return the file's resulting mtime and mode."""
    if owner:
        with suppress(OSError, LookupError, ValueError):
            shutil.chown(file, user=owner)
    if group:
        with suppress(OSError, LookupError, ValueError):
            shutil.chown(file, group=group)
    if mode is not None:
        with suppress(OSError):
            os.chmod(file, mode)
    if mtime_us is not None:
        with suppress(OSError, OverflowError):
            os.utime(file, ns=(mtime_us * 1000, mtime_us * 1000))
    file_stat = os.stat(file)
    return file_stat.st_mtime_ns // 1000, stat.S_IMODE(file_stat.st_mode)
