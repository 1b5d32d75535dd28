"""Tests for the byte-level format helpers. All corrupt payloads are synthetic."""

import io
import random
import tarfile
import zipfile
import zlib

import pytest
from hypothesis import settings

from filefeed.formats import tar, zip_records
from filefeed.formats.errors import InvalidPayloadError
from tests.helpers import make_tar

PAYLOADS = [
    b"",
    b"x",
    random.Random(0).randbytes(600_000),
    bytes(3 * 256 * 1024),
    b"abc" * 400_000,
]
hypothesis_settings = settings(deadline=None, database=None)


def read_tar_entries(data: bytes) -> list[tuple]:
    return [
        (
            entry.position,
            entry.name,
            entry.kind,
            entry.open().read() if entry.kind == "file" else None,
        )
        for entry in tar.read_entries(io.BytesIO(data))
    ]


@pytest.mark.parametrize("layout", [tarfile.GNU_FORMAT, tarfile.PAX_FORMAT])
def test_tar_entry_names_are_preserved(layout):
    long_name = "./" + "存档/" * 40 + "f"
    data = make_tar(("d", None), (long_name, b"x"), ("l", "d"), layout=layout)
    assert read_tar_entries(data) == [
        (0, "d/", "dir", None),
        (1, long_name, "file", b"x"),
        (2, "l", "other", None),
    ]


def test_rejects_tars_with_corruption_or_path_traversal():
    valid_tar = make_tar(("a", b"x" * 600), ("b", b"y"))
    second_header_offset = 3 * 512
    corrupt_tar = (
        valid_tar[:second_header_offset]
        + b"junk"
        + valid_tar[second_header_offset + 4 :]
    )
    traversal_tars = [
        make_tar(("a", b""), (name, b"")) for name in ("../x", "a/../../x", "/x")
    ]
    for data in [
        b"",
        b"text" * 300,
        valid_tar[:700],
        valid_tar[: second_header_offset + 9],
        corrupt_tar,
        *traversal_tars,
    ]:
        with pytest.raises(InvalidPayloadError):
            read_tar_entries(data)


def test_accepts_tars_without_entries_or_end_marker():
    assert read_tar_entries(bytes(1024)) == []
    assert read_tar_entries(make_tar(("a", b"x"))[:1024]) == [(0, "a", "file", b"x")]


def test_tar_accepts_truncated_padding_but_rejects_truncated_data():
    valid_tar = make_tar(("a", b"xy"), ("b", b"z"))
    assert (
        read_tar_entries(valid_tar[:514])
        == read_tar_entries(valid_tar[:900])
        == [(0, "a", "file", b"xy")]
    )
    with pytest.raises(InvalidPayloadError):
        read_tar_entries(valid_tar[:513])


def test_zip_records_support_offsets_over_4_gib(tmp_path):
    name = "é.txt".encode()
    content = b"report"
    offset = 5 << 30
    crc = zlib.crc32(content)
    deflated = b"".join(zip_records.deflate([content]))
    entry = (
        zip_records.build_entry_header(name, crc, len(content), len(deflated))
        + deflated
    )
    record = zip_records.build_directory_record(
        name, crc, len(content), len(deflated), offset, wide=True
    )
    with open(tmp_path / "sparse.zip", "w+b") as file:
        file.seek(offset)
        file.write(
            entry
            + record
            + zip_records.build_end_records(1, offset + len(entry), len(record))
        )
        assert zipfile.ZipFile(file).read("é.txt") == content
        file.truncate(0)
    assert list(zip_records.parse_directory(record * 2)) == [("é.txt", 6, crc)] * 2


def test_zip_records_support_uncompressed_sizes_over_4_gib():
    metadata = (b"a", 7, 5 << 30, 0)
    entry = zip_records.build_entry_header(*metadata)
    record = zip_records.build_directory_record(*metadata, 0, True)
    data = entry + record + zip_records.build_end_records(1, len(entry), len(record))
    assert (
        len(entry)
        == zip_records.ENTRY_HEADER_BYTES + 1 + zip_records.ZIP64_LOCAL_EXTRA_BYTES
    )
    assert zipfile.ZipFile(io.BytesIO(data)).getinfo("a").file_size == 5 << 30
    assert list(zip_records.parse_directory(record)) == [("a", 5 << 30, 7)]


def test_zip_records_support_more_than_65535_entries():
    entry = zip_records.build_entry_header(b"a", 0, 0, 2) + b"".join(
        zip_records.deflate([])
    )
    directory = (
        zip_records.build_directory_record(b"a", 0, 0, 2, 0, wide=False) * 70_000
    )
    data = (
        entry
        + directory
        + zip_records.build_end_records(70_000, len(entry), len(directory))
    )
    assert len(zipfile.ZipFile(io.BytesIO(data)).infolist()) == 70_000
