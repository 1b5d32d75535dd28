"""Tests for WARC archives in ZIP (WACZ) packages. All pages and corrupt inputs are synthetic."""

import gzip
import hashlib
import json
import zipfile
from pathlib import Path

import pytest
from pyspark.sql.functions import coalesce, col, isnull, lit, right

from filefeed.llm import queries, warc_reader
from filefeed.llm.shared_files import open_file
from filefeed.llm.warc_writer import write_packages
from filefeed.llm.zip_directory import read_members
from filefeed.scratch import materialize
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    at,
    frame,
    sample_dir,
    read_sample_rows,
    tuples,
)
from tests.llm.corpora import with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
EDGE_CASE_PAGES = [
    (-1, "http://a.test/é x\r\nWARC-Type: forged", "<p>é\r\n\r\nWARC/1.1\r\n\0</p>"),
    (-2, None, None),
    (-3, "", ""),
    (-4, "http://www.a.test/long", "long " * 400_000),
    *((-i, f"http://b.test/{i}", "a copy") for i in range(10, 40)),
]


def write_third_party_package(
    path: Path, index_name: str, method: int, records: list[bytes], **overrides
) -> None:
    """Write a package as a third-party tool would, with a multi-member gzip or plain-text index."""
    lines, offset = [b"!meta 0 {}\n"], 0
    for i, record in enumerate(records):
        index_entry = {
            "url": f"u{i}",
            "offset": offset,
            "length": len(record),
            "filename": "a.warc",
        }
        lines.append(f"test)/ 2024 {json.dumps(index_entry | overrides)}\r\n".encode())
        offset += len(record)
    index = b"".join(map(gzip.compress, lines) if index_name.endswith(".gz") else lines)
    with zipfile.ZipFile(path, "w") as package:
        package.writestr(f"indexes/{index_name}", index, method)
        package.writestr("archive/a.warc", b"".join(records))
        package.writestr("archive/packed.warc", b"".join(records), zipfile.ZIP_DEFLATED)


def make_resource_record(payload: bytes, extra_headers: bytes = b"") -> bytes:
    header = b"WARC/1.0\r\nwarc-type:\r\n resource\r\n%bContent-Length: %d" % (
        extra_headers,
        len(payload),
    )
    return b"%b\r\n\r\n%b\r\n\r\n" % (header, payload)


@pytest.mark.parametrize("offset", [0, 5 << 30])
def test_locates_members_below_and_above_4_gib(tmp_path, offset):
    contents = {"é/first": b"one", "empty": b"", "last": b"PK\x05\x06" * 9}
    with open(tmp_path / "sparse.zip", "w+b") as raw_file:
        raw_file.seek(offset)
        with zipfile.ZipFile(raw_file, "w") as package:
            package.comment = b"PK\x05\x06" + bytes(30)
            for name, content in contents.items():
                package.writestr(name, content)
        raw_file.flush()
        with open_file(raw_file.name) as file:
            actual = {
                member.name: file.read_at(member.size, member.start)
                for member in read_members(file)
            }
        raw_file.truncate(0)
    assert actual == contents


def test_reads_zip64_directory_with_more_than_65535_members(tmp_path):
    with zipfile.ZipFile(tmp_path / "many.zip", "w") as package:
        for i in range(66_000):
            package.writestr(str(i), b"")
    assert len(read_members(open_file(str(tmp_path / "many.zip")))) == 66_000


def test_edge_case_pages_round_trip_through_valid_packages(spark, tmp_path):
    rows = [*EDGE_CASE_PAGES, EDGE_CASE_PAGES[0], EDGE_CASE_PAGES[4]]
    pages_df = with_conflicting_columns(
        frame(spark, PAGES_SCHEMA, [*rows, (None, "u", "no id")])
    )
    packages_df = write_packages(
        pages_df, str(tmp_path), at("2024-03-02"), 1, package_records=4
    )
    assert sorted(tuples(warc_reader.find_packages(spark, str(tmp_path)))) == sorted(
        tuples(packages_df)
    )
    records_df = materialize(
        warc_reader.read_records(warc_reader.read_index(packages_df, split_bytes=97))
    )
    page_id = col("headers")["page-id"].cast("int")
    resolved_df = warc_reader.with_originals(records_df, "payload")
    assert_same_rows(
        tuples(
            resolved_df,
            page_id,
            "record_type",
            coalesce("original.payload", "payload"),
            "error",
        ),
        [
            (n, "revisit" if n < -10 else "response", (html or "").encode(), None)
            for n, _, html in rows
        ],
    )
    urls = dict(tuples(records_df, page_id, "url"))
    assert (urls[-1], urls[-2]) == (
        "http://a.test/%C3%A9%20x%0D%0AWARC-Type:%20forged",
        "urn:page:-2",
    )
    for path in tmp_path.glob("packages/*"):
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"][7:]
                    == hashlib.sha256(package.read(resource["path"])).hexdigest()
                )


def test_reads_third_party_packages_and_isolates_corruption_to_affected_rows(
    spark, tmp_path
):
    valid_records = [
        make_resource_record(b"plain"),
        gzip.compress(make_resource_record(b"zipped")),
    ]
    bad_digest_record = make_resource_record(
        b"x", b"WARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\n"
    )
    corrupt_records = [
        b"junk",
        gzip.compress(valid_records[0])[:-5],
        valid_records[0][:-7],
        bad_digest_record,
    ]
    write_third_party_package(
        tmp_path / "1.wacz",
        "index.cdx.gz",
        zipfile.ZIP_STORED,
        valid_records + corrupt_records,
    )
    write_third_party_package(
        tmp_path / "2.wacz", "index.cdx", zipfile.ZIP_DEFLATED, valid_records * 2000
    )
    for package_id, overrides in enumerate(
        [{"offset": 2**62}, {"filename": "gone"}, {"filename": "packed.warc"}], 3
    ):
        write_third_party_package(
            tmp_path / f"{package_id}.wacz",
            "i.cdxj",
            zipfile.ZIP_STORED,
            valid_records[:1],
            **overrides,
        )
    write_third_party_package(
        tmp_path / "6.wacz", "notes.txt", zipfile.ZIP_STORED, valid_records
    )
    (tmp_path / "7.wacz").write_bytes((tmp_path / "1.wacz").read_bytes()[:-9])
    (tmp_path / "8.wacz").write_bytes((tmp_path / "1.wacz").read_bytes()[9:])

    index_df = warc_reader.read_index(warc_reader.find_packages(spark, str(tmp_path)))
    actual = tuples(
        warc_reader.read_records(index_df),
        right("package", lit(6)),
        "payload",
        isnull("error"),
    )
    expected = [
        (f"{package_id}.wacz", None, False)
        for package_id in (1, 1, 1, 1, 3, 4, 5, 6, 7, 8)
    ]
    for payload in (b"plain", b"zipped"):
        expected += [("1.wacz", payload, True)] + [("2.wacz", payload, True)] * 2000
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("is_empty", [False, True])
def test_query_matches_reference_sql(spark, tmp_path, is_empty):
    rows = (
        []
        if is_empty
        else [*read_sample_rows(sample_dir("sf0.001"), "pages"), *EDGE_CASE_PAGES]
    )
    frame(spark, PAGES_SCHEMA, rows).write.parquet(str(tmp_path / "pages.parquet"))
    result_df = queries.warc_round_trip(spark, str(tmp_path))
    assert_matches_sql(result_df, queries.WARC_ROUND_TRIP_SQL, str(tmp_path))
