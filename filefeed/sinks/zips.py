"""Write ZIP archives of any size in parallel, with the number of tasks scaling with data volume.

Entries are deflated by the tasks that read them. Cumulative sums of their lengths, computed on
metadata only, give each entry's offset in the archive and in its central directory, and tasks write
to those offsets concurrently. A skewed bundle holding a third of all files is therefore no slower
than many small ones, and its data is shuffled at most once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    greatest,
    octet_length,
)

from filefeed import payloads
from filefeed.formats import zip_records
from filefeed.functions.columns import byte_length, first_matching_label
from filefeed.operators.joins import counted_side
from filefeed.operators.ordering import with_preceding_aggregates
from filefeed.operators.rowwise import expand_rows, map_rows, spread
from filefeed.routes import route_from_error, succeeded
from filefeed.scratch import materialize, make_scratch_path
from filefeed.sinks.drafts import PartWriter, safe_join
from filefeed.spool import Payload, Spool
from filefeed.storage import get_mounted_path

_RANGE_BYTES = 1 << 20
_MAX_NAME_BYTES = 0xFFFF


@dataclass(frozen=True)
class ZipWriteResult:
    """The result of ``write_zips``.

    ``receipts`` has one row per archive: its keys, ``target``, ``files``, ``content_bytes``,
    ``crc_sum``, ``zip_bytes``, ``route`` and ``error``. ``members`` has the input rows of the
    attempted archives, with ``size`` and ``crc32`` replacing the payload columns.
    """

    root: str
    keys: Sequence[str]
    receipts: DataFrame
    members: DataFrame
    directory_ranges: DataFrame

    def archived(self) -> DataFrame:
        """Return the members of successfully written archives."""
        return self.members.join(succeeded(self.receipts), list(self.keys), "left_semi")

    def read_index(self) -> DataFrame:
        """Read ``entry_name``, ``size`` and ``crc32`` from central directory ranges in parallel."""
        archives = succeeded(self.receipts).select(*self.keys, "target")
        entries = expand_rows(
            spread(self.directory_ranges.join(archives, "target"), "target", "start"),
            partial(_read_directory, self.root),
            ["target", "start", "length"],
            "entry_name string, size bigint, crc32 bigint",
            drop=self.directory_ranges.columns,
        )
        return entries.select(*self.keys, "entry_name", "size", "crc32")


def write_zips(members: DataFrame, root: str, keys: Sequence[str]) -> ZipWriteResult:
    """Write one ZIP per ``keys`` group from each row's ``entry_name`` and payload.

    The key values form the archive's path. An archive with duplicate entry names is reported, but
    not deflated or written. Entries are sorted by name, so the output bytes are deterministic.
    """
    root, keys = get_mounted_path(root), list(keys)
    writer = partial(PartWriter, root)
    archives, _ = counted_side(_summarize_archives(members, keys))
    valid_members = members.join(archives.filter("error IS NULL"), keys, "left_semi")
    entries = materialize(_deflate_members(valid_members))
    lengths = entries.select(*keys, "entry_name", "size", _entry_length(entries))
    initialized_df = map_rows(
        spread(_compute_layouts(lengths, keys), "target"),
        lambda part_writer, *args: (part_writer.begin(*args),),
        ["target", "draft_bytes"],
        "write_error string",
        resource=writer,
    )
    layouts, _ = counted_side(initialized_df)
    offsets, _ = counted_side(
        _compute_entry_offsets(lengths, layouts.filter("write_error IS NULL"), keys)
    )
    ranges = materialize(
        _write_entries(entries.join(offsets, [*keys, "entry_name"]), writer)
    )
    finalized_df = map_rows(
        spread(archives.join(layouts.drop("target", "wide"), keys, "left"), "target"),
        _finish_archive,
        ["target", "files", "entry_bytes", "draft_bytes", "error", "write_error"],
        "zip_bytes bigint, error string",
        drop=["entry_bytes", "draft_bytes", "write_error"],
        resource=writer,
    )
    receipts = materialize(finalized_df.withColumn("route", route_from_error()))
    return ZipWriteResult(root, keys, receipts, entries.drop(*payloads.COLUMNS), ranges)


def _summarize_archives(members: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per archive with its summary statistics and any validation error."""
    error = first_matching_label(
        {
            "two entries have the same name": count_distinct("entry_name") < count("*"),
            "an entry name is too long": F.max(octet_length("entry_name"))
            > _MAX_NAME_BYTES,
        }
    )
    return members.groupBy(*keys).agg(
        concat_ws("/", *keys).alias("target"),
        count("*").alias("files"),
        F.sum(payloads.size(members)).alias("content_bytes"),
        F.sum(payloads.crc32(members)).alias("crc_sum"),
        error.alias("error"),
    )


def _deflate_members(members: DataFrame) -> DataFrame:
    spark = members.sparkSession
    spool = Spool.of(spark, make_scratch_path(spark, "deflated"))
    checksummed_df = members.withColumns(
        {"size": payloads.size(members), "crc32": payloads.crc32(members)}
    )
    return map_rows(
        payloads.with_spilled(checksummed_df),
        lambda *payload: spool.keep(zip_records.deflate(Payload(*payload).pieces())),
        payloads.COLUMNS,
        payloads.SCHEMA,
    )


def _entry_length(deflated_df: DataFrame) -> Column:
    compressed_size = payloads.size(deflated_df)
    is_zip64 = greatest("size", compressed_size) >= zip_records.MAX_OFFSET
    header_size = (
        zip_records.ENTRY_HEADER_BYTES
        + is_zip64.cast("int") * zip_records.ZIP64_LOCAL_EXTRA_BYTES
    )
    return (header_size + byte_length("entry_name") + compressed_size).alias(
        "entry_length"
    )


def _is_wide() -> Column:
    return greatest(F.sum("entry_length"), F.max("size")) >= zip_records.MAX_OFFSET


def _record_header_bytes(wide: Column) -> Column:
    return (
        zip_records.DIRECTORY_HEADER_BYTES
        + wide.cast("int") * zip_records.ZIP64_DIRECTORY_EXTRA_BYTES
    )


def _compute_layouts(lengths: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per archive with the end offsets of its entries and its central directory."""
    directory_size = F.sum(byte_length("entry_name")) + count(
        "*"
    ) * _record_header_bytes(_is_wide())
    return lengths.groupBy(*keys).agg(
        concat_ws("/", *keys).alias("target"),
        F.sum("entry_length").alias("entry_bytes"),
        (F.sum("entry_length") + directory_size).alias("draft_bytes"),
        _is_wide().alias("wide"),
    )


def _compute_entry_offsets(
    lengths: DataFrame, layouts: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute the byte offsets of each entry and its central directory record."""
    record_length = _record_header_bytes(col("wide")) + byte_length("entry_name")
    offsets = with_preceding_aggregates(
        lengths.drop("size")
        .join(layouts, keys)
        .withColumn("record_length", record_length),
        ["target"],
        ["entry_name"],
        sums={"entry_offset": "entry_length", "record_offset": "record_length"},
    )
    return offsets.withColumn(
        "record_offset", col("entry_bytes") + col("record_offset")
    )


def _write_entries(entries: DataFrame, writer: Callable[[], PartWriter]) -> DataFrame:
    """Write all entries and return central directory byte ranges aligned to record boundaries."""
    entry_cols = [
        "draft_bytes",
        "entry_offset",
        "wide",
        "entry_name",
        "crc32",
        "size",
        *payloads.COLUMNS,
    ]
    input_df = entries.select("target", "record_offset", "record_length", *entry_cols)
    written_df = map_rows(
        input_df.sortWithinPartitions("target", "entry_offset"),
        _write_entry,
        ["target", "record_offset", *entry_cols],
        "range_no bigint",
        drop=entry_cols,
        resource=writer,
    )
    return written_df.groupBy("target", "range_no").agg(
        F.min("record_offset").alias("start"), F.sum("record_length").alias("length")
    )


def _write_entry(
    writer: PartWriter,
    target: str,
    record_offset: int,
    draft_bytes: int,
    offset: int,
    wide: bool,
    entry_name: str,
    crc: int,
    size: int,
    *payload,
) -> tuple[int]:
    deflated = Payload(*payload)
    header_fields = entry_name.encode(), crc, size, deflated.size
    record = zip_records.build_directory_record(*header_fields, offset, wide)
    writer.write(target, draft_bytes, record_offset, record)
    for chunk in chain(
        [zip_records.build_entry_header(*header_fields)], deflated.pieces()
    ):
        writer.write(target, draft_bytes, offset, chunk)
        offset += len(chunk)
    return (record_offset // _RANGE_BYTES,)


def _finish_archive(
    writer: PartWriter,
    target: str,
    files: int,
    entry_bytes: int | None,
    draft_bytes: int | None,
    layout_error: str | None,
    write_error: str | None,
) -> tuple[int | None, str | None]:
    if error := layout_error or write_error:
        return None, error
    footer = zip_records.build_end_records(
        files, entry_bytes, draft_bytes - entry_bytes
    )
    error = writer.publish(target, draft_bytes, footer)
    return (None, error) if error else (draft_bytes + len(footer), None)


def _read_directory(root: str, target: str, start: int, length: int) -> Iterator[tuple]:
    with open(safe_join(root, target), "rb") as archive:
        archive.seek(start)
        return zip_records.parse_directory(archive.read(length))
