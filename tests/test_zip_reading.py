import tracemalloc
import zipfile
import zlib
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from filefeed.formats import zip_records
from filefeed.sources import zips
from tests.helpers import assert_same_rows, frame, tuples


def write_zip(path: Path, files: dict[str, bytes], force_zip64: bool = False) -> str:
    entries, directory = bytearray(), bytearray()
    compressed = {
        data: b"".join(zip_records.deflate([data])) for data in set(files.values())
    }
    for name, data in files.items():
        metadata = name.encode(), zlib.crc32(data), len(data), len(compressed[data])
        directory += zip_records.build_directory_record(
            *metadata, len(entries), force_zip64
        )
        entries += zip_records.build_entry_header(*metadata) + compressed[data]
    end_records = zip_records.build_end_records(
        len(files), len(entries), len(directory)
    )
    path.write_bytes(entries + directory + end_records)
    return str(path)


def count_entries(zip_path: str) -> int:
    ranges = zips._split_central_directory(1 << 16, zip_path)
    return sum(
        1 for byte_range in ranges for _ in zips._measure_range(zip_path, *byte_range)
    )


@pytest.mark.parametrize("wide", [False, True])
def test_single_zip_is_read_across_multiple_partitions(spark, tmp_path, wide):
    files = {f"é{number}": b"ab" * number for number in range(200)} | {
        "long": b"x" * (3 << 20)
    }
    zip_path = write_zip(tmp_path / "a.zip", files, wide)
    entries_df = zips.measure_entries(
        frame(spark, "location string", [(zip_path,)]), range_bytes=300
    )
    rows = tuples(entries_df, "entry_name", "size", "crc32", spark_partition_id())
    expected = [(name, len(data), zlib.crc32(data)) for name, data in files.items()]
    assert_same_rows([row[:3] for row in rows], expected)
    assert len({row[3] for row in rows}) > 1


def test_large_central_directory_is_read_with_bounded_memory(tmp_path):
    zip_path = write_zip(
        tmp_path / "a.zip", {str(number): b"x" for number in range(66_000)}
    )
    tracemalloc.start()
    try:
        assert count_entries(zip_path) == 66_000
        assert tracemalloc.get_traced_memory()[1] < 2 << 20
    finally:
        tracemalloc.stop()


def test_rejects_entry_with_checksum_mismatch(tmp_path):
    path = Path(write_zip(tmp_path / "a.zip", {"a": b"report"}))
    # Simulate corruption by zeroing the stored CRC-32.
    checksum = zlib.crc32(b"report").to_bytes(4, "little")
    path.write_bytes(path.read_bytes().replace(checksum, bytes(4)))
    with pytest.raises(zipfile.BadZipFile):
        count_entries(str(path))
