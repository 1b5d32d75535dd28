"""Read ZIP bundles in parallel, splitting each archive's entries across tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame

from filefeed.formats import zip_records
from filefeed.operators.rowwise import expand_rows, spread
from filefeed.spool import ChecksumCalculator, iter_chunks

_RANGE_BYTES = 256 << 10


def measure_entries(zips: DataFrame, range_bytes: int = _RANGE_BYTES) -> DataFrame:
    """Read the ZIP written by ``write_zips`` at each ``location`` and return one row per entry.

    Adds ``entry_name`` and the uncompressed ``size`` and ``crc32``. A task loads only about
    ``range_bytes`` of the central directory at a time. A corrupt archive fails the job.
    """
    ranges = expand_rows(
        spread(zips, "location"),
        partial(_split_central_directory, range_bytes),
        ["location"],
        "_start bigint, _length bigint",
    )
    return expand_rows(
        spread(ranges, "location", "_start"),
        _measure_range,
        ["location", "_start", "_length"],
        "entry_name string, size bigint, crc32 bigint",
        drop=["_start", "_length"],
    )


def _split_central_directory(
    range_bytes: int, location: str
) -> Iterator[tuple[int, int]]:
    with open(location, "rb") as archive:
        yield from zip_records.directory_ranges(archive, range_bytes)


def _measure_range(
    location: str, start: int, length: int
) -> Iterator[tuple[str, int, int]]:
    with open(location, "rb") as archive:
        archive.seek(start)
        for entry in zip_records.parse_entries(archive.read(length)):
            checksums = ChecksumCalculator(
                iter_chunks(zip_records.open_entry(archive, entry))
            )
            yield entry.name, checksums.size, checksums.crc32
