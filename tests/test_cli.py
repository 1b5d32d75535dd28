import gzip
import zipfile

import pytest

from filefeed.cli import main
from filefeed.sources.tables import SCHEMAS
from tests.helpers import at, read_tree, frame, make_tar, md5, sample_dir, write_tree

NOW_ARGS = ["--now", "2024-03-02T09:30:00+08:00"]


def test_source_files_are_ingested_bundled_and_delivered(spark, data_dir, tmp_path):
    sources = {"odd_0/a.txt": b"a", "odd_0/sub/b.txt": b"b"}
    write_tree(tmp_path / "in", sources, at("2024-03-02 00:15"))

    def run_cli(command: str, source: str, *options: str) -> None:
        paths = ["--input", str(tmp_path / source), "--output", str(tmp_path / command)]
        settings = ["--settings", f"{data_dir}/feeds.parquet"]
        assert main([command, *paths, *settings, *NOW_ARGS, *options]) == 0

    run_cli("ingest", "in")
    run_cli("bundle", "ingest/records")
    with zipfile.ZipFile(
        tmp_path / "bundle/destination/odd_0/20240302000000.zip"
    ) as archive:
        assert sorted(archive.namelist()) == ["a.txt", "b.txt"]
    run_cli(
        "run-feeds", "ingest/records", "--target-dir", "date_format(mtime, 'yyyyMMdd')"
    )
    delivered = read_tree(tmp_path / "run-feeds/destination")
    assert delivered == {"odd_0/20240302/a.txt": b"a", "odd_0/20240302/b.txt": b"b"}
    assert spark.read.parquet(str(tmp_path / "run-feeds/brokers/main")).count() == 4
    assert read_tree(tmp_path / "in") == sources

    write_tree(tmp_path / "in", {"odd_0/c.txt": b"c"}, at("2024-03-02 01:15"))
    run_cli("ingest", "in", "--run", "next")
    run_cli("run-feeds", "ingest/records", "--run", "next", "--target-dir", "'later'")
    assert read_tree(tmp_path / "run-feeds/destination") == delivered | {
        "odd_0/later/c.txt": b"c"
    }


def test_watch(spark, data_dir, tmp_path, capsys):
    write_tree(tmp_path / "in", {"odd_0/a": b"a", "unknown/b": b"b"}, at("2024-03-02"))
    paths = ["--input", str(tmp_path / "in"), "--output", str(tmp_path / "job")]
    assert main(["watch", *paths, "--settings", f"{data_dir}/feeds.parquet"]) == 0
    assert "|odd_0|1" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "job/records")).count() == 1


def run_command(command: str, source: object, output: object, *options: str) -> None:
    assert (
        main([command, "--input", str(source), "--output", str(output), *options]) == 0
    )


def test_stream_feeds_delivers_ingested_files_and_removes_sources(
    spark, data_dir, tmp_path
):
    root = write_tree(tmp_path / "in", {"odd_0/a": b"a"}, at("2024-03-02"))
    settings = ["--settings", f"{data_dir}/feeds.parquet"]
    run_command("ingest", root, tmp_path / "ingest", *settings)
    options = ["--target-dir", "'d'", "--batch-size", "5", "--remover", "os:unlink"]
    run_command(
        "stream-feeds",
        tmp_path / "ingest/records",
        tmp_path / "job",
        *settings,
        *options,
    )
    assert read_tree(tmp_path / "job/destination") == {"odd_0/d/a": b"a"}
    assert read_tree(root) == {}


def test_bundles_are_shipped_once_and_received(spark, data_dir, tmp_path):
    options = [
        "--settings",
        f"{data_dir}/feeds.parquet",
        *NOW_ARGS,
        "--remover",
        "os:unlink",
    ]
    for name in ("a", "late"):
        root = write_tree(tmp_path / "in", {f"odd_0/{name}": b"x"}, at("2024-03-02"))
        run_command("ship", root, tmp_path / "here", *options)
    run_command("receive", tmp_path / "here/carrier", tmp_path / "there")
    assert read_tree(tmp_path / "there/destination") == read_tree(
        tmp_path / "here/destination"
    )
    with zipfile.ZipFile(
        tmp_path / "there/destination/odd_0/20240302000000.zip"
    ) as archive:
        assert archive.namelist() == ["a"]
    assert read_tree(root) == {"odd_0/late": b"x"}


def test_verify_reports_missing_files_and_release_skips_files_outside_root(
    spark, data_dir, tmp_path, capsys
):
    day = at("2024-03-02")
    root = write_tree(tmp_path / "in", {"odd_0/d/a": b"a"}, day)
    (root / "odd_0/link").symlink_to(write_tree(tmp_path / "outside", {"a": b"a"}, day))
    rows = [
        (file_id, "odd_0", f"{folder}/", "a", 1, day, md5(b"a"), folder, "written", day)
        for file_id, folder in enumerate(["d", "link", "../../outside"])
    ]
    frame(spark, SCHEMAS["delivery_receipts"], rows).write.parquet(
        str(tmp_path / "receipts")
    )
    options = ["--receipts", str(tmp_path / "receipts")]
    run_command("verify", root, tmp_path / "verify", *options)
    assert "|missing|2" in capsys.readouterr().out
    options += ["--settings", f"{data_dir}/feeds.parquet"]
    run_command("release", root, tmp_path / "dry", *options)
    assert "|removable|1" in capsys.readouterr().out and (root / "odd_0/d/a").exists()
    run_command("release", root, tmp_path / "real", *options, "--remover", "os:unlink")
    assert not (root / "odd_0/d/a").exists() and (tmp_path / "outside/a").exists()


def test_convert(spark, tmp_path):
    root = write_tree(
        tmp_path / "in", {"d/a.tar": make_tar(("x/y", b"y"))}, at("2024-03-02")
    )
    run_command("convert", root, tmp_path / "job", "--action", "untar")
    assert read_tree(tmp_path / "job/destination") == {"d/a.tar/x/y": b"y"}


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("compress --input {}/feed_files.parquet --codec gzip", "records"),
        ("decompress --input {}/packed_files.parquet", "records"),
        ("send --input {}/feed_files.parquet", "carrier"),
        ("list-sites SNAPSHOT", "listing"),
        ("fetch --input {}/fetch_requests.parquet SNAPSHOT", "records"),
        (
            "upload --input {}/feed_files.parquet --settings {}/feeds.parquet SNAPSHOT",
            "receipts",
        ),
        (
            "forward --input {}/fetch_requests.parquet --endpoint http://e.test/ SNAPSHOT",
            "accounts",
        ),
        ("call --input {}/http_requests.parquet SNAPSHOT", "lookups"),
    ],
)
def test_commands_write_output_from_tables_and_site_snapshots(
    spark, tmp_path, line, table
):
    snapshot = "--sites {}/remote_sites.parquet --snapshot {}/remote_entries.parquet"
    args = [
        arg.format(sample_dir("sf0.001"))
        for arg in line.replace("SNAPSHOT", snapshot).split()
    ]
    assert main([*args, "--output", str(tmp_path)]) == 0
    assert not spark.read.parquet(str(tmp_path / table)).isEmpty()


def test_unpack(spark, tmp_path):
    schema = """
        pack_id bigint, feed string, filename string, mime_type string, content binary,
        mtime timestamp
    """
    row = (1, "f", "a.gz", "application/gzip", gzip.compress(b"a"), at("2024-01-01"))
    frame(spark, schema, [row]).write.parquet(str(tmp_path / "packed"))
    paths = ["--input", str(tmp_path / "packed"), "--output", str(tmp_path / "job")]
    assert main(["unpack", *paths, "--destination", str(tmp_path / "out")]) == 0
    assert read_tree(tmp_path / "out") == {"f/undated/a": b"a"}


def test_query_prints_and_writes_result(spark, data_dir, tmp_path, capsys):
    assert (
        main(
            ["query", "message_counts", "--input", data_dir, "--output", str(tmp_path)]
        )
        == 0
    )
    assert "corrections" in capsys.readouterr().out
    assert "retries" in spark.read.parquet(str(tmp_path / "message_counts")).columns


def test_invalid_settings_fail_before_writing_output(spark, data_dir, tmp_path, capsys):
    settings_path = str(tmp_path / "settings")
    frame(spark, "feed string, min_size bigint", [("f", -1)]).write.parquet(
        settings_path
    )
    paths = [
        "--input",
        f"{data_dir}/feed_files.parquet",
        "--output",
        str(tmp_path / "job"),
    ]
    assert main(["run-feeds", *paths, "--settings", settings_path]) == 2
    assert "min_size must be zero or more" in capsys.readouterr().err
    assert not (tmp_path / "job").exists()
