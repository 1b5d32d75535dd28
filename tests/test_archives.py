import gzip
from collections import Counter, defaultdict

import pytest

from filefeed.operators.archives import unpack_layers
from filefeed.plans import archives as jobs
from filefeed.plans.relay import unpack_and_deliver
from filefeed.queries import archives, delivery
from filefeed.routes import failed
from tests import models
from tests.helpers import (
    assert_same_rows,
    at,
    read_tree,
    frame,
    make_tar,
    md5,
    read_sample_rows,
    tuples,
)

PACKED_SCHEMA = """
    pack_id bigint, filename string, mime_type string, content binary, feed string, mtime timestamp
"""


@pytest.fixture(scope="module")
def packed(data_dir) -> list[dict]:
    return read_sample_rows(data_dir, "packed_files")


@pytest.fixture(scope="module")
def tars(packed) -> dict[int, list | None]:
    tar_rows = [row for row in packed if row["filename"].lower().endswith(".tar")]
    return {
        row["pack_id"]: models.parse_tar_entries(row["content"]) for row in tar_rows
    }


def make_packed_df(spark, *rows):
    """Build a single-feed DataFrame in which a higher ``pack_id`` has an earlier ``mtime``."""
    return frame(
        spark,
        PACKED_SCHEMA,
        [(*row, "f", at(f"2024-01-{30 - row[0]}")) for row in rows],
    )


def test_untar_members(spark, data_dir, tars):
    expected = []
    for pack_id, entries in tars.items():
        for index, (name, kind, content) in enumerate(entries or []):
            metadata = (None, None, False)
            if kind == "file":
                metadata = (len(content), md5(content), models.is_sidecar(name))
            expected.append((pack_id, index, name, kind, *metadata))
    assert_same_rows(tuples(archives.untar_members(spark, data_dir)), expected)


def test_extract_archives(spark, data_dir, tars):
    expected = []
    for pack_id, entries in tars.items():
        if entries is None:
            expected.append((pack_id, "failure", None, None, None, None))
            continue
        kinds = [kind for _, kind, _ in entries]
        root = entries[0][0] if kinds[:1] == ["dir"] else ""
        size = sum(len(content or b"") for _, _, content in entries)
        expected.append(
            (pack_id, "success", root, kinds.count("dir"), kinds.count("file"), size)
        )
    assert_same_rows(tuples(archives.extract_archives(spark, data_dir)), expected)


def test_extract_without_sidecars(spark, data_dir, packed, tars):
    trees, versions = defaultdict(dict), Counter()
    for row in sorted(packed, key=lambda row: (row["mtime"], row["pack_id"])):
        for name, kind, content in tars.get(row["pack_id"]) or []:
            if kind != "file" or not models.is_sidecar(name):
                models.apply_tar_entry(
                    trees[row["feed"]], name, kind, (row["pack_id"], content)
                )
                versions[row["feed"], models.member_path(name)] += kind == "file"
    expected = [
        (feed, path, pack_id, len(content), md5(content), versions[feed, path])
        for feed, tree in trees.items()
        for path, (pack_id, content) in tree.items()
    ]
    assert_same_rows(
        tuples(archives.extract_without_sidecars(spark, data_dir)), expected
    )


def test_unpack_nested(spark, data_dir, packed):
    codecs = {
        models.EXTENSIONS[c]: c
        for c in ("gzip", "bzip2", "xz-lzma2", "lzma", "deflate")
    }
    stack = [(row["pack_id"], "", row["filename"], 0, row["content"]) for row in packed]
    expected = []
    while stack:
        pack_id, index_path, name, depth, data = stack.pop()
        suffix = next(
            (ext for ext in [*codecs, ".tar"] if name.lower().endswith(ext)), None
        )
        if suffix == ".tar" and (entries := models.parse_tar_entries(data)) is not None:
            for index, (member_name, kind, content) in enumerate(entries):
                if kind == "file":
                    stack.append(
                        (
                            pack_id,
                            f"{index_path}/{index}",
                            member_name,
                            depth + 1,
                            content,
                        )
                    )
        elif (
            suffix in codecs
            and (decoded := models.decode(spark, codecs[suffix], data)) is not None
        ):
            stack.append(
                (pack_id, index_path, name[: -len(suffix)], depth + 1, decoded)
            )
        else:
            status = "failed" if suffix else "plain"
            expected.append(
                (pack_id, index_path, name, depth, status, len(data), md5(data))
            )
    assert_same_rows(tuples(archives.unpack_nested(spark, data_dir)), expected)


def test_unpack_layers_stops_at_max_depth(spark):
    payloads = [b"core"]
    for _ in range(17):
        payloads.append(gzip.compress(payloads[-1]))
    files = make_packed_df(
        spark, *((n, "a" + ".gz" * n, None, payloads[n]) for n in (16, 17))
    )
    assert tuples(unpack_layers(files), "name", "depth", "status", "content") == [
        ("a", 16, "plain", b"core"),
        ("a.gz", 16, "too_deep", payloads[1]),
    ]


def test_unpack_tag_deliver(spark, data_dir, packed):
    expected, seen_targets = [], set()
    for row in sorted(packed, key=lambda row: (row["mtime"], row["pack_id"])):
        decoded = models.reference_decode_by_mime(spark, row)
        files = (
            [(-1, decoded["filename"], decoded["content"])]
            if decoded["route"] == "success"
            else None
        )
        if files and decoded["filename"].lower().endswith(".tar"):
            entries = models.parse_tar_entries(decoded["content"])
            files = entries and [
                (index, name.rpartition("/")[2], content)
                for index, (name, kind, content) in enumerate(entries)
                if kind == "file"
            ]
        if files is None:
            expected.append((row["pack_id"], -1, None, None, None, None, "unreadable"))
        for index, name, content in files or []:
            timestamp = models.name_time(name)
            folder = f"{row['feed']}/{timestamp[:10] if timestamp else 'undated'}"
            outcome = "conflict" if (folder, name) in seen_targets else "written"
            if name in ("", ".", "..") or "/" in name:
                outcome = "invalid"
            seen_targets.add((folder, name))
            expected.append(
                (row["pack_id"], index, name, timestamp, folder, md5(content), outcome)
            )
    assert_same_rows(tuples(delivery.unpack_tag_deliver(spark, data_dir)), expected)


def test_extraction_writes_latest_entries_and_rejects_path_traversal(
    spark, run, tmp_path
):
    traversal_tar = make_tar(("innocent", b"x"), ("../../outside", b"x"))
    files = make_packed_df(
        spark,
        (
            1,
            "new.tar",
            "application/x-tar",
            make_tar(("./d/a", b"first"), ("d//a", b"last")),
        ),
        (
            2,
            "old.tar",
            None,
            make_tar(("d/a", b"old"), ("empty", None), ("link", "/etc")),
        ),
        (3, "bad.tar", "application/x-tar", traversal_tar),
        (4, "clash.tar", None, make_tar(("d", b"a file where a folder is"))),
    )
    for _ in range(2):
        receipts = jobs.extract_archives(
            run, files, str(tmp_path / "out" / "root")
        ).receipts
        assert read_tree(tmp_path / "out") == {"root/f/d/a": b"last"}
    assert sorted(path.name for path in (tmp_path / "out/root/f").iterdir()) == [
        "d",
        "empty",
    ]
    assert tuples(receipts.filter("mime_type IS NOT NULL"), "pack_id") == [(3,)]
    ((content, error),) = tuples(
        failed(run.table("entries").read()), "content", "error"
    )
    assert content == traversal_tar and "outside" in error
    assert sorted(tuples(run.table("released").read(), "pack_id")) == [(1,), (2,), (4,)]
    assert tuples(run.table("quarantine").read(), "content") == [
        (b"a file where a folder is",)
    ]


def test_later_file_replaces_directory_and_its_contents(spark, run, tmp_path):
    files = make_packed_df(
        spark,
        (
            3,
            "first.tar",
            None,
            make_tar(("d/e/a", b"1"), ("d/empty", None), ("x/a", b"2")),
        ),
        (2, "second.tar", None, make_tar(("d", b"3"), ("x", b"4"))),
        (1, "third.tar", None, make_tar(("x/b", b"5"))),
    )
    result = jobs.extract_archives(run, files, str(tmp_path / "out"))
    assert read_tree(tmp_path / "out") == {"f/d": b"3", "f/x/b": b"5"}
    assert sorted(tuples(result.files, "member_path")) == [("d",), ("x/b",)]
    assert sorted(tuples(run.table("quarantine").read(), "content")) == [
        (b"1",),
        (b"2",),
        (b"4",),
    ]


def test_unpack_and_deliver_partitions_by_day_and_quarantines_corrupt_files(
    spark, run, tmp_path
):
    # The two corrupt inputs are synthetic.
    not_a_tar = gzip.compress(b"not a tar")
    files = make_packed_df(
        spark,
        (
            1,
            "a.tar.gz",
            "application/gzip",
            gzip.compress(make_tar(("x/r2024022906", b"later"))),
        ),
        (2, "r2024022906", "text/plain", b"earlier"),
        (3, "notes", "text/plain", b""),
        (4, "cut.gz", "application/gzip", b"\x1f\x8b"),
        (5, "b.tar.gz", "application/gzip", not_a_tar),
    )
    for _ in range(2):
        receipts = unpack_and_deliver(run, files, str(tmp_path / "out"))
        outcomes = [
            outcome for _, outcome in sorted(tuples(receipts, "pack_id", "outcome"))
        ]
        assert outcomes == [
            "conflict",
            "written",
            "written",
            "unreadable",
            "unreadable",
        ]
    expected = {"f/2024-02-29/r2024022906": b"earlier", "f/undated/notes": b""}
    assert read_tree(tmp_path / "out") == expected
    quarantined = sorted(tuples(run.table("quarantine").read(), "step", "content"))
    assert quarantined == [("decompress", b"\x1f\x8b"), ("untar", not_a_tar)]
