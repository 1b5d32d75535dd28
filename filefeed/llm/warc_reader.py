"""Read WARC records from ZIP packages (WACZ) by byte range, without extracting them.

The ZIP directory locates the archives and indexes in a package, and the indexes locate the records
in the archives. The index is a DataFrame, so filtering it avoids unnecessary reads. Both the index
and the records of a single large package are read in parallel.

Corrupt input never fails a job. Anything unreadable becomes a row with an ``error`` and nulls.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, nullcontext
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    from_json,
    lit,
    regexp_extract,
    sequence,
    struct,
    substring_index,
    try_add,
    try_subtract,
    when,
)

from filefeed.llm.shared_files import open_file
from filefeed.llm.warc_records import REVISIT, parse_record
from filefeed.llm.zip_directory import DEFLATED, STORED, read_members
from filefeed.operators.joins import join_summary
from filefeed.operators.rowwise import expand_rows, map_rows, spread
from filefeed.scratch import materialize

_INDEX_NAME_PATTERN = r"\.cdxj?(\.gz)?$"
_INDEX_FIELDS_SCHEMA = """
    url string, mime string, status string, filename string, offset string, length string
"""
_READ_ERRORS = (OSError, ValueError, EOFError, zlib.error)
_BUFFER_BYTES = 1 << 16
# Records that start in the same package block of this size are read in order by one task.
_LOCALITY_BYTES = 1 << 20


def find_packages(
    spark: SparkSession, folder: str, pattern: str = "*.wacz"
) -> DataFrame:
    """Recursively list the ``package`` paths under a directory."""
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files.select(col("path").alias("package"))


def list_members(packages: DataFrame) -> DataFrame:
    """List each ``package``'s ZIP members: ``name``, ``method``, ``start`` offset and ``size``."""

    def read_member_rows(package: str) -> list[tuple]:
        try:
            with open_file(package) as file:
                return [(*member, None) for member in read_members(file)]
        except _READ_ERRORS as error:
            return [(None, None, None, None, str(error))]

    package_paths = spread(packages.select("package").dropna(), "package").distinct()
    output_schema = "name string, method int, start bigint, size bigint, error string"
    return expand_rows(package_paths, read_member_rows, ["package"], output_schema)


def read_index(packages: DataFrame, split_bytes: int = 16 << 20) -> DataFrame:
    """Return one row per indexed record: ``package, url, mime, status, start, length, error``.

    ``start`` is the record's byte offset in the package. An uncompressed index is read in splits of
    ``split_bytes``; a compressed one is not splittable and is streamed.
    """
    members = materialize(list_members(packages))
    is_index = col("name").rlike(_INDEX_NAME_PATTERN)
    is_splittable = (col("method") == STORED) & ~col("name").endswith(".gz")
    step = when(is_splittable, split_bytes).otherwise(col("size") + 1)
    splits = (
        members.filter(is_index)
        .select(
            "*", explode(sequence(lit(0).cast("bigint"), "size", step)).alias("first")
        )
        .withColumn("limit", when(is_splittable, split_bytes))
    )
    inputs = ["package", "name", "method", "start", "size", "first", "limit"]
    lines = expand_rows(
        spread(splits),
        _read_index_lines,
        inputs,
        "line string, error string",
        drop=inputs[1:],
    )
    fields = from_json(
        regexp_extract("line", r"^\S+ \S+ (.*)", 1), _INDEX_FIELDS_SCHEMA
    ).alias("facts")
    archives = members.filter(~is_index).select(
        "package",
        substring_index("name", "/", -1).alias("filename"),
        "method",
        "start",
        "size",
    )
    offset = col("offset").try_cast("bigint")
    length = col("length").try_cast("bigint")
    in_bounds = (offset >= 0) & (length > 0) & (length <= try_subtract("size", offset))
    error = coalesce(
        "error",
        when(col("filename").isNull(), "unreadable index line")
        .when(col("method").isNull(), "the archive is not in the package")
        .when(col("method") != STORED, "a compressed member cannot be read by range")
        .when(~in_bounds.eqNullSafe(True), "the record is not within its archive"),
    )
    entries = (
        lines.select("package", "error", fields)
        .select("package", "error", "facts.*")
        .withColumn("filename", substring_index("filename", "/", -1))
        .join(archives, ["package", "filename"], "left")
        .withColumns(
            {"error": error, "start": try_add("start", offset), "length": length}
        )
        .select("package", "url", "mime", "status", "start", "length", "error")
    )
    unindexed = (
        members.groupBy("package")
        .agg(F.max("error").alias("error"), count_if(is_index).alias("indexes"))
        .filter("indexes = 0")
        .select(
            "package", coalesce("error", lit("the package has no index")).alias("error")
        )
    )
    return entries.unionByName(unindexed, allowMissingColumns=True)


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by ``read_index`` rows, with their ``headers`` and ``payload``.

    Revisit records have an empty payload; see ``with_originals``.
    """
    locations = index.select("package", "start", "length", "error")
    ordered = spread(
        locations.withColumn("near", floor(col("start") / _LOCALITY_BYTES)),
        "package",
        "near",
    ).sortWithinPartitions("package", "start")
    output_schema = "headers map<string, string>, payload binary, error string"
    records = map_rows(
        ordered,
        _read_record,
        locations.columns,
        output_schema,
        resource=_cached_file_opener,
    )
    headers = col("headers")
    return records.select(
        "package",
        headers["warc-record-id"].alias("record_id"),
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-refers-to"].alias("refers_to"),
        "headers",
        "payload",
        "error",
    )


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given columns of the record each revisit refers to.

    ``records`` is scanned more than once, so materialize it first.
    """
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    revisits = records.filter(is_revisit)
    non_revisits = records.filter(~is_revisit)
    originals = (
        non_revisits.select(
            col("record_id").alias("refers_to"), struct(*columns).alias("original")
        )
        .join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
        .dropDuplicates(["refers_to"])
    )
    resolved = join_summary(revisits, originals, ["refers_to"], "left")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _read_index_lines(
    package: str,
    name: str,
    method: int,
    start: int,
    size: int,
    first: int,
    limit: int | None,
) -> Iterator[tuple]:
    """Yield ``(line, error)`` for the index split of ``limit`` bytes starting at byte ``first``."""
    try:
        with open_file(package) as file:
            stream = io.BufferedReader(
                file.get_stream(start + first, size - first), _BUFFER_BYTES
            )
            if method == DEFLATED:
                stream = io.BufferedReader(_Inflater(stream), _BUFFER_BYTES)
            elif method != STORED:
                raise ValueError(
                    f"the index has the unknown compression method {method}"
                )
            if name.endswith(".gz"):
                stream = gzip.GzipFile(fileobj=stream, mode="rb")
            bytes_read = len(stream.readline()) if first else 0
            while (limit is None or bytes_read <= limit) and (
                line := stream.readline()
            ):
                bytes_read += len(line)
                if line.strip() and not line.startswith(b"!"):
                    yield line.decode(errors="replace").strip(), None
    except _READ_ERRORS as error:
        yield None, str(error)


class _Inflater(io.RawIOBase):
    """A file-like reader that decompresses a raw deflate stream."""

    def __init__(self, source: io.BufferedReader):
        self._source = source
        self._decoder = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._decoder.eof:
            compressed = self._decoder.unconsumed_tail or self._source.read(
                _BUFFER_BYTES
            )
            if data := self._decoder.decompress(compressed, len(buffer)):
                buffer[: len(data)] = data
                return len(data)
            if not compressed and not self._decoder.eof:
                raise EOFError("the index is cut short")
        return 0


def _read_record(
    opened: Callable, package: str, start: int, length: int, error: str | None
) -> tuple:
    if error:
        return None, None, error
    try:
        return *parse_record(opened(package).read_at(length, start)), None
    except _READ_ERRORS as read_error:
        return None, None, str(read_error)


def _cached_file_opener() -> AbstractContextManager[Callable]:
    return nullcontext(lru_cache(maxsize=1)(open_file))
