"""Compress or decompress the payload of every file record, without a shuffle.

The codec is a name or a Column of names; by default it is inferred from each row's ``mime_type``.
Rows that fail keep their input and get ``route`` and ``error``; rows that failed upstream pass
through. Both operators also add ``codec``, ``size_in``, ``size`` and ``duration_ms``. Results too
large to store inline spill to the ``spool``.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    try_element_at,
    when,
)

from filefeed import payloads
from filefeed.formats import codecs
from filefeed.formats.codecs import CODECS, READABLE
from filefeed.formats.errors import InvalidPayloadError
from filefeed.functions.columns import (
    ColumnOrName,
    column,
    first_matching_label,
    first_matching_value,
    optional_string_column,
)
from filefeed.operators.rowwise import map_rows
from filefeed.routes import SUCCESS, route_from_error
from filefeed.spool import Payload, Spool

_Converter = Callable[[str, BinaryIO], Iterator[bytes]]


def codec_by_mime(mime_type: ColumnOrName = "mime_type") -> Column:
    """Return the codec for a MIME type, or null if there is no exact match."""
    mime_to_codec = {
        mime: name for name, codec in CODECS.items() for mime in codec.mime_types
    }
    return _look_up(mime_type, mime_to_codec)


def codec_mime_type(codec: ColumnOrName) -> Column:
    return _look_up(
        codec, {name: codec.mime_types[0] for name, codec in CODECS.items()}
    )


def codec_extension(codec: ColumnOrName) -> Column:
    return _look_up(codec, {name: codec.extension for name, codec in CODECS.items()})


def without_codec_extension(filename: ColumnOrName, codec: ColumnOrName) -> Column:
    """Strip the codec's extension from ``filename`` if present (case-insensitive)."""
    patterns = {name: rf"(?i)\Q{spec.extension}\E\z" for name, spec in CODECS.items()}
    cases = [
        (column(codec) == name, regexp_replace(filename, pattern, ""))
        for name, pattern in patterns.items()
    ]
    return first_matching_value(cases, column(filename))


def was_converted() -> Column:
    """Return whether an output row was successfully compressed or decompressed."""
    return isnotnull("codec") & isnull("error")


def compress_files(
    files: DataFrame,
    codec: Column | str | None = None,
    update_filename: Column | bool = False,
    spool: Spool | None = None,
) -> DataFrame:
    """Compress each file, set its ``mime_type``, and optionally append the codec's extension."""
    converted = _convert_files(
        files, codec, tuple(CODECS), codecs.encoded_pieces, spool
    )
    compressed_name = concat("filename", codec_extension("codec"))
    return _update_file_metadata(
        converted, codec_mime_type("codec"), compressed_name, update_filename
    )


def decompress_files(
    files: DataFrame,
    codec: Column | str | None = None,
    update_filename: Column | bool = False,
    spool: Spool | None = None,
) -> DataFrame:
    """Decompress one layer per file, clear its ``mime_type``, and optionally drop the extension.

    Concatenated streams decode to their concatenated content in every format that supports them.
    Content fails if it is empty, truncated, has trailing garbage or is in another format.
    """
    converted = _convert_files(files, codec, READABLE, codecs.decoded_pieces, spool)
    decompressed_name = without_codec_extension("filename", "codec")
    return _update_file_metadata(
        converted, lit(None), decompressed_name, update_filename
    )


def _look_up(key: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    map_col = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return try_element_at(map_col, key)


def _convert_files(
    files: DataFrame,
    codec: Column | str | None,
    supported_codecs: tuple[str, ...],
    convert: _Converter,
    spool: Spool | None,
) -> DataFrame:
    if isinstance(codec, str) and codec not in supported_codecs:
        raise ValueError(
            f"codec must be one of {', '.join(supported_codecs)}; got {codec!r}"
        )
    optional_cols = {
        name: optional_string_column(files, name)
        for name in ("mime_type", "route", "error")
    }
    validation_error = first_matching_label(
        {
            "the file has no content": ~payloads.is_present(files),
            "the file has no MIME type": isnull("mime_type") & lit(codec is None),
            "the codec is unknown or cannot be read back": ~col("codec").isin(
                *supported_codecs
            ),
        }
    )
    with_codec = files.withColumns(optional_cols).withColumn(
        "codec", codec_by_mime() if codec is None else lit(codec)
    )
    validated = with_codec.withColumns(
        {"error": coalesce("error", validation_error), "size_in": payloads.size(files)}
    )
    converted = map_rows(
        payloads.with_spilled(validated),
        partial(_convert_row, convert, spool or Spool.of(files.sparkSession)),
        ["codec", "error", *payloads.COLUMNS],
        f"{payloads.SCHEMA}, error string, duration_ms bigint",
    )
    route = when(col("route") != SUCCESS, col("route")).otherwise(route_from_error())
    return converted.withColumns({"route": route, "size": payloads.size(converted)})


def _convert_row(
    convert: _Converter, spool: Spool, codec: str | None, error: str | None, *payload
) -> tuple:
    if codec is None or error is not None:
        return *payload, error, None
    start_time = time.monotonic()
    try:
        with Payload(*payload).open() as source:
            payload = spool.keep(convert(codec, source))
    except InvalidPayloadError as exc:
        error = str(exc)
    return *payload, error, int((time.monotonic() - start_time) * 1000)


def _update_file_metadata(
    files: DataFrame,
    mime_type: Column,
    filename: Column,
    update_filename: Column | bool,
) -> DataFrame:
    should_rename = was_converted() & lit(update_filename)
    return files.withColumns(
        {
            "mime_type": when(was_converted(), mime_type).otherwise(col("mime_type")),
            "filename": when(should_rename, filename).otherwise(col("filename")),
        }
    )
