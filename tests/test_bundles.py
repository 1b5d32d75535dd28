import io
import random
import zipfile
import zlib
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from filefeed.operators import bundles as selection
from filefeed.plans.bundles import bundle_hour
from filefeed.queries import bundles, streams
from filefeed.sinks import zips
from filefeed.sinks.zips import write_zips
from tests import models
from tests.helpers import (
    assert_same_rows,
    at,
    read_tree,
    frame,
    read_sample_rows,
    tuples,
)

THIS_HOUR = at("2024-03-02 01:00")
LAST_ZIP = "20240302000000.zip"
FILES_SCHEMA = (
    "feed string, path string, filename string, mtime timestamp, content binary"
)


@pytest.fixture(scope="module")
def files(data_dir) -> list[dict]:
    """Return the readable files, each with its feed's ``time_type`` and its bundle ``hour``."""
    time_types = {
        row["feed"]: row["time_type"] for row in read_sample_rows(data_dir, "feeds")
    }
    readable = [
        row
        for row in read_sample_rows(data_dir, "feed_files")
        if row["content"] is not None
    ]
    for row in readable:
        row["time_type"] = time_types.get(row["feed"])
        row["hour"] = row["time_type"] and models.bundle_hour(row, row["time_type"])
    return readable


def group_by_bundle(files, get_zip_name) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for file in files:
        groups[file["feed"], get_zip_name(file)].append(file)
    return groups


def group_by_closed_hour(files) -> dict[tuple, list[dict]]:
    eligible = [file for file in files if file["hour"] and file["hour"] < THIS_HOUR]
    return group_by_bundle(eligible, lambda file: f"{file['hour']:%Y%m%d%H%M%S}.zip")


def expected_bundle_stats(members: list[dict]) -> tuple:
    contents = [member["content"] for member in members]
    route = (
        "success"
        if len({m["filename"] for m in members}) == len(members)
        else "failure"
    )
    return len(members), sum(map(len, contents)), sum(map(zlib.crc32, contents)), route


def receipts(groups) -> list[tuple]:
    return [(*key, *expected_bundle_stats(members)) for key, members in groups.items()]


def read_zip_contents(folder) -> dict[str, dict[str, bytes]]:
    archives = {
        name: zipfile.ZipFile(io.BytesIO(data))
        for name, data in read_tree(folder).items()
    }
    return {
        name: {entry: archive.read(entry) for entry in archive.namelist()}
        for name, archive in archives.items()
    }


def test_bundle_closed_hours(spark, data_dir, files):
    eligible = [
        file
        for file in files
        if file["time_type"] == "times" and file["mtime"] < THIS_HOUR
    ]
    expected = receipts(group_by_bundle(eligible, lambda _: LAST_ZIP))
    assert_same_rows(tuples(bundles.bundle_closed_hours(spark, data_dir)), expected)


def test_bundle_cycle_hour(spark, data_dir, files):
    eligible = [
        f for f in files if f["time_type"] != "times" and f["hour"] == at("2024-03-02")
    ]
    expected = receipts(group_by_bundle(eligible, lambda _: LAST_ZIP))
    assert_same_rows(tuples(bundles.bundle_cycle_hour(spark, data_dir)), expected)


def test_bundle_backfill(spark, data_dir, files):
    expected = receipts(group_by_closed_hour(files))
    assert_same_rows(tuples(bundles.bundle_backfill(spark, data_dir)), expected)


def test_stream_bundle_hourly(spark, data_dir, files):
    expected = []
    for key, group in group_by_closed_hour(files).items():
        members = [
            f for f in group if f["arrived_at"] < f["hour"] + timedelta(minutes=70)
        ]
        count, _, crc_sum, route = expected_bundle_stats(members)
        expected.append(
            (*key, count, crc_sum, len(group) - count, route if count else "empty")
        )
    assert_same_rows(tuples(streams.stream_bundle_hourly(spark, data_dir)), expected)


def test_bundle_keep_folders(spark, data_dir, files):
    expected = [
        (
            file["feed"],
            f"{file['mtime']:%Y%m%d%H}0000.zip",
            f"{file['feed']}/{file['path'].lstrip('/')}{file['filename']}",
            len(file["content"]),
            zlib.crc32(file["content"]),
        )
        for file in files
        if file["mtime"] < THIS_HOUR
    ]
    assert_same_rows(tuples(bundles.bundle_keep_folders(spark, data_dir)), expected)


def test_rebundle_archives(spark, data_dir):
    latest = {}
    for row, name, content in models.tar_files_in_order(
        read_sample_rows(data_dir, "packed_files")
    ):
        basename = name.rpartition("/")[2]
        if "._" not in basename and (hour := models.cycle_hour(basename)):
            latest[row["feed"], basename] = row | {
                "filename": basename,
                "content": content,
                "hour": hour,
            }
    expected = []
    for key, members in group_by_bundle(
        latest.values(), lambda m: f"{m['hour']:%Y%m%d%H%M%S}.zip"
    ).items():
        count, size, crc_sum, _ = expected_bundle_stats(members)
        expected.append(
            (*key, count, len({m["pack_id"] for m in members}), size, crc_sum)
        )
    assert_same_rows(tuples(bundles.rebundle_archives(spark, data_dir)), expected)


def test_parallel_zip_write_is_valid_and_deterministic(spark, tmp_path):
    rng = random.Random(4)
    hot_entries = {
        f"é {i}": rng.randbytes(rng.choice([0, 5, 900])) for i in range(2000)
    }
    rows = [("hot.zip", *entry) for entry in hot_entries.items()]
    rows += [
        ("small.zip", ".a", b"x"),
        ("twice.zip", "a", b"1"),
        ("twice.zip", "a", b"2"),
    ]
    for folder in ("first", "again"):
        rng.shuffle(rows)
        members = frame(spark, "name string, entry_name string, content binary", rows)
        result = write_zips(members, str(tmp_path / folder), ["name"])
    assert read_zip_contents(tmp_path / "first") == {
        "hot.zip": hot_entries,
        "small.zip": {".a": b"x"},
    }
    assert read_tree(tmp_path / "first") == read_tree(tmp_path / "again")
    assert zipfile.ZipFile(tmp_path / "first" / "hot.zip").namelist() == sorted(
        hot_entries
    )
    sizes = {name: len(data) for name, data in read_tree(tmp_path / "again").items()}
    assert dict(tuples(result.receipts, "name", "zip_bytes")) == sizes | {
        "twice.zip": None
    }
    java_reader = spark._jvm.java.util.zip.ZipFile(str(tmp_path / "first" / "hot.zip"))
    assert java_reader.size() == len(hot_entries)
    java_reader.close()


def test_zip64_layout_is_valid(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zips, "_is_wide", lambda: lit(True))
    entries = {f"n{size}": bytes(size) for size in range(50)}
    rows = [("wide.zip", *entry) for entry in entries.items()]
    members = frame(spark, "name string, entry_name string, content binary", rows)
    result = write_zips(members, str(tmp_path), ["name"])
    assert read_zip_contents(tmp_path) == {"wide.zip": entries}
    assert result.read_index().count() == len(entries)


def test_hour_boundaries(spark):
    now = at("2024-01-01 07:45")
    rows = [
        ("f", "/", "r20240101060000123", at("2024-01-01 06:59:59.999"), b""),
        ("f", "/", "r20240101061700", at("2024-01-01 07:00"), b""),
        ("f", "/", "r20240101070000", at("1970-01-01"), b""),
    ]
    actual = tuples(
        frame(spark, FILES_SCHEMA, rows),
        selection.is_before_current_hour(now),
        selection.is_in_last_cycle(now),
    )
    assert actual == [(True, True), (False, False), (True, False)]


def test_hourly_reruns_bundle_each_file_exactly_once(spark, run, tmp_path):
    feeds = frame(
        spark, "feed string, time_type string", [("f", "times"), ("g", "times")]
    )
    old_mtime = at("2024-01-01 05:00")

    def run_bundle(now: str, *sources: tuple) -> list[tuple]:
        files = frame(
            spark, FILES_SCHEMA, [(*source, old_mtime, b"x") for source in sources]
        )
        result = bundle_hour(run, files, feeds, at(now), str(tmp_path / "zips"))
        return sorted(tuples(result, "feed", "files", "route"))

    a = ("f", "/", "a")
    late = ("f", "/", "late")
    b = ("g", "/", "b")
    duplicate = ("g", "x/", "b")
    assert run_bundle("2024-01-01 07:05", a, b, duplicate) == [
        ("f", 1, "success"),
        ("g", 2, "failure"),
    ]
    assert tuples(run.table("released").read(), "filename") == [("a",)]
    assert run_bundle("2024-01-01 07:30", a, late, b) == [
        ("f", 1, "success"),
        ("g", 1, "success"),
    ]
    assert run_bundle("2024-01-01 08:05", a, late, b) == [("f", 1, "success")]
    assert read_zip_contents(tmp_path / "zips") == {
        "f/20240101060000.zip": {"a": b"x"},
        "g/20240101060000.zip": {"b": b"x"},
        "f/20240101070000.zip": {"late": b"x"},
    }
    records = tuples(run.table("zip_records").read(), "feed", "filename", "size")
    on_disk = [
        (*name.split("/"), len(data))
        for name, data in read_tree(tmp_path / "zips").items()
    ]
    assert_same_rows(records, on_disk)
