"""Compress, decompress and untar files directly from a source path to a target path.

Data is streamed in small chunks, so file size is not a constraint. All outputs for one input are
written to a staging directory, which is renamed once it is complete.
"""

from __future__ import annotations

import errno
import os
import shutil
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, when

from filefeed.formats import codecs, tar
from filefeed.formats.errors import InvalidPayloadError
from filefeed.operators.compression import codec_extension, without_codec_extension
from filefeed.operators.rowwise import expand_rows, spread
from filefeed.sinks.drafts import safe_join, format_row_error_or_raise
from filefeed.spool import ChecksumCalculator, iter_chunks
from filefeed.storage import get_mounted_path

COMPRESS, DECOMPRESS, UNTAR = ACTIONS = "compress", "decompress", "untar"

_OUTPUT_SCHEMA = "size_in bigint, name string, size_out bigint, size bigint, md5 string, error string"


def convert_paths(files: DataFrame, root: str) -> DataFrame:
    """Convert each file per its ``action`` and ``codec`` into its ``target`` directory in ``root``.

    Input files are identified by ``absolute_path`` and ``filename``. Returns one row per output
    file, with its relative ``name``, its ``size_out``, and the ``size`` and ``md5`` of its
    uncompressed data. An input with no outputs gets one row with a null ``name``, and an ``error``
    if it failed. This operator is lazy: materialize the result to trigger the writes.
    """
    with_ext = concat("filename", codec_extension("codec"))
    stem = without_codec_extension("filename", "codec")
    named_df = files.withColumn(
        "name", when(col("action") == COMPRESS, with_ext).otherwise(stem)
    )
    input_cols = ["absolute_path", "filename", "target", "action", "codec", "name"]
    convert = partial(_convert_file, get_mounted_path(root))
    return expand_rows(spread(named_df, "target"), convert, input_cols, _OUTPUT_SCHEMA)


def _convert_file(
    root: str, folder: str, filename: str, target: str, *job: str
) -> list[tuple]:
    staging_dir = f"{root}/.{uuid.uuid4().hex}.part"
    size_in = None
    output_rows = []
    os.makedirs(staging_dir)
    try:
        with open(folder + filename, "rb") as source:
            size_in = os.fstat(source.fileno()).st_size
            for name, chunks, checksum in _iter_outputs(source, *job):
                size_out = _write_chunks(safe_join(staging_dir, name), chunks)
                output_rows.append(
                    (size_in, name, size_out, checksum.size, checksum.md5, None)
                )
        _commit_directory(staging_dir, safe_join(root, target))
        return output_rows or [(size_in, None, None, None, None, None)]
    except (InvalidPayloadError, FileNotFoundError) as input_error:
        return [(size_in, None, None, None, None, str(input_error))]
    except OSError as error:
        return [(size_in, None, None, None, None, format_row_error_or_raise(error))]
    finally:
        shutil.rmtree(staging_dir, ignore_errors=True)


def _iter_outputs(
    source: BinaryIO, action: str, codec: str | None, name: str
) -> Iterator[tuple[str, Iterable[bytes], ChecksumCalculator]]:
    """Yield ``(name, chunks, checksum)`` for each output file.

    The checksum covers the uncompressed data and is final once the chunks have been consumed.
    """
    if action == UNTAR:
        for path, entry in _standing(tar.read_entries(source)).items():
            checksum = ChecksumCalculator()
            yield path, map(checksum.add, iter_chunks(entry.open())), checksum
    elif action == COMPRESS and codec in codecs.CODECS:
        checksum = ChecksumCalculator(iter_chunks(source))
        source.seek(0)
        yield name, codecs.encoded_pieces(codec, source), checksum
    elif action == DECOMPRESS and codec in codecs.READABLE:
        checksum = ChecksumCalculator()
        yield name, map(checksum.add, codecs.decoded_pieces(codec, source)), checksum
    else:
        raise InvalidPayloadError(f"cannot {action} with the codec {codec}")


def _standing(entries: list[tar.Entry]) -> dict[str, tar.Entry]:
    """Return the file entries to extract, keyed by path.

    Later entries take precedence for duplicate paths and file/directory conflicts.
    """
    entries_by_path = {}
    later_files = set()
    later_dirs = set()
    for entry in reversed(entries):
        parts = [part for part in entry.name.split("/") if part not in ("", ".")]
        if not parts or entry.kind == tar.OTHER:
            continue
        *parents, path = ("/".join(parts[:depth]) for depth in range(1, len(parts) + 1))
        is_available = path not in later_dirs and later_files.isdisjoint(
            [*parents, path]
        )
        if entry.kind == tar.FILE and is_available:
            entries_by_path[path] = entry
        (later_files if entry.kind == tar.FILE else later_dirs).add(path)
        later_dirs.update(parents)
    return entries_by_path


def _write_chunks(path: str, chunks: Iterable[bytes]) -> int:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "xb") as file:
        file.writelines(chunks)
        return file.tell()


def _commit_directory(staging_path: str, final_path: str) -> None:
    """Rename the directory into place, file by file if an earlier attempt populated the target."""
    os.makedirs(os.path.dirname(final_path), exist_ok=True)
    try:
        os.rename(staging_path, final_path)
    except OSError as error:
        if error.errno not in (errno.ENOTEMPTY, errno.EEXIST):
            raise
        for name in os.listdir(staging_path):
            _commit_directory(f"{staging_path}/{name}", f"{final_path}/{name}")
