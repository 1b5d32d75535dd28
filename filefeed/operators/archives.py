"""Extract tar archives into one row per entry. Each archive is opened in the task that reads it."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when

from filefeed import payloads
from filefeed.formats import codecs, tar
from filefeed.formats.errors import InvalidPayloadError
from filefeed.functions.columns import ColumnOrName, column, total
from filefeed.functions.paths import normalize_path
from filefeed.operators.rowwise import expand_rows
from filefeed.routes import route_from_error
from filefeed.spool import Payload, Spool, iter_chunks

PLAIN = "plain"
TOO_DEEP = "too_deep"
FAILED = "failed"

_TAR_ENDING = ".tar"
_LAYER_CODECS = {
    codecs.CODECS[name].extension: name
    for name in ("gzip", "deflate", "bzip2", "xz-lzma2", "lzma")
}


def is_tar(filename: ColumnOrName = "filename") -> Column:
    return column(filename).rlike(r"(?i)\.tar\z")


def untar_files(archives: DataFrame, spool: Spool | None = None) -> DataFrame:
    """Return one row per entry, with its ``entry_no``, ``name``, ``kind``, payload and ``size``.

    Every archive produces at least one row. An empty archive produces a single row with a null
    ``entry_no``. So does a corrupt archive or one with a path traversal entry, in which case the
    row keeps the original payload and its ``route`` is failure.
    """
    entries = expand_rows(
        payloads.with_spilled(archives),
        partial(_iter_tar_rows, spool or Spool.of(archives.sparkSession)),
        payloads.COLUMNS,
        f"entry_no int, name string, kind string, {payloads.SCHEMA}, error string",
    )
    return entries.withColumns(
        {"size": payloads.size(entries), "route": route_from_error()}
    )


def filter_regular_files(entries: DataFrame) -> DataFrame:
    return entries.filter(col("kind") == tar.FILE)


def is_sidecar() -> Column:
    """Return whether an entry is a top-level ``._`` file, which macOS adds to store metadata."""
    path = normalize_path("name")
    return (col("kind") == tar.FILE) & path.contains("._") & ~path.contains("/")


def drop_sidecars(entries: DataFrame) -> DataFrame:
    return entries.filter(~is_sidecar().eqNullSafe(True))


def summarize_archives(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate ``untar_files`` rows by archive. ``root_dir`` is the first entry, if a folder."""
    is_file = col("kind") == tar.FILE
    is_folder = col("kind") == tar.FOLDER
    is_root = is_folder & (col("entry_no") == 0)
    aggregates = {
        "root_dir": coalesce(F.max(when(is_root, col("name"))), lit("")),
        "folders": count_if(is_folder),
        "files": count_if(is_file),
        "file_bytes": total(when(is_file, col("size"))),
    }
    return entries.groupBy(*keys, "route", "error").agg(
        *(when(isnull("error"), expr).alias(name) for name, expr in aggregates.items())
    )


def unpack_layers(
    files: DataFrame, max_depth: int = 16, spool: Spool | None = None
) -> DataFrame:
    """Recursively decompress and untar files based on their extensions.

    Each output row has a ``trail`` (its entry positions in the enclosing archives), a ``name``, a
    ``depth`` (layers removed) and a ``status``: ``plain``, ``failed`` or ``too_deep``. A failed
    entry does not affect its siblings. All layers are unpacked in one pass, so no intermediate
    payloads are shuffled.
    """
    spool = spool or Spool.of(files.sparkSession)
    return expand_rows(
        payloads.with_spilled(files),
        lambda name, *payload: _unpack_recursively(
            spool, max_depth, "", 0, name, Payload(*payload)
        ),
        ["filename", *payloads.COLUMNS],
        f"trail string, name string, depth int, status string, {payloads.SCHEMA}, error string",
    )


def _read_entry_payload(entry: tar.Entry, spool: Spool) -> Payload:
    return (
        spool.keep(iter_chunks(entry.open())) if entry.kind == tar.FILE else Payload()
    )


def _iter_tar_rows(spool: Spool, *payload) -> Iterator[tuple]:
    with Payload(*payload).open() as source:
        try:
            entries = tar.read_entries(source)
        except InvalidPayloadError as exc:
            yield None, None, None, *payload, str(exc)
            return
        for entry in entries:
            yield entry.position, entry.name, entry.kind, *_read_entry_payload(
                entry, spool
            ), None
    if not entries:
        yield None, None, None, *Payload(), None


def _unpack_recursively(
    spool: Spool,
    max_depth: int,
    index_path: str,
    depth: int,
    name: str,
    payload: Payload,
) -> Iterator[tuple]:
    stem, dot, suffix = name.rpartition(".")
    extension = dot + suffix.lower()
    if extension != _TAR_ENDING and extension not in _LAYER_CODECS:
        yield index_path, name, depth, PLAIN, *payload, None
        return
    if depth >= max_depth:
        yield index_path, name, depth, TOO_DEEP, *payload, f"more than {max_depth} layers"
        return
    with payload.open() as source:
        try:
            if extension == _TAR_ENDING:
                children = (
                    (
                        f"{index_path}/{entry.position}",
                        entry.name,
                        _read_entry_payload(entry, spool),
                    )
                    for entry in tar.read_entries(source)
                    if entry.kind == tar.FILE
                )
            else:
                decompressed = spool.keep(
                    codecs.decoded_pieces(_LAYER_CODECS[extension], source)
                )
                children = [(index_path, stem, decompressed)]
        except InvalidPayloadError as exc:
            yield index_path, name, depth, FAILED, *payload, str(exc)
            return
        for child_index_path, *child in children:
            yield from _unpack_recursively(
                spool, max_depth, child_index_path, depth + 1, *child
            )
