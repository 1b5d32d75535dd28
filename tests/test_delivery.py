import json
import os
import re
import stat
import zlib
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from filefeed.connectors.brokers import FolderBrokers
from filefeed.plans.delivery import deliver_feed_files, put_files
from filefeed.plans.relay import run_feeds
from filefeed.queries import delivery
from filefeed.queries.common import NOW, read_tables
from filefeed.sinks.arrival_log import append_arrivals, read_arrivals
from filefeed.sinks.drafts import PartWriter, get_temp_path
from filefeed.sinks.files import set_metadata, write_files
from tests.helpers import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    at,
    read_tree,
    frame,
    read_sample_rows,
    stop_before_storing,
    tuples,
)

INCOMING_SCHEMA = "turn int, folder string, filename string, content binary"


def simulate_sequential_delivery(data_dir: str) -> tuple[dict, dict]:
    """Return the expected outcome for each file and the final content written to each path."""
    feeds = {row["feed"]: row for row in read_sample_rows(data_dir, "feeds")}
    folders = defaultdict(dict)
    outcomes = {}
    written = {}
    for entry in read_sample_rows(data_dir, "target_entries"):
        folders[entry["feed"], entry["target_dir"]][entry["name"]] = entry["is_dir"]
    files = [
        file
        for file in read_sample_rows(data_dir, "feed_files")
        if file["feed"] in feeds
    ]
    for file in sorted(files, key=lambda file: (file["arrived_at"], file["file_id"])):
        feed = feeds[file["feed"]]
        target = file["target_dir"]
        name = file["filename"]
        entries = folders[file["feed"], target]
        if file["content"] is None or target in (None, "", ".", "..") or "/" in target:
            outcome = "invalid"
        elif not entries and not feed["create_dirs"]:
            outcome = "no_folder"
        elif feed["max_files"] and len(entries) >= feed["max_files"]:
            outcome = "full"
        elif name not in entries or (
            feed["on_conflict"] == "replace" and not entries[name]
        ):
            outcome = "replaced" if name in entries else "written"
            entries[name], written[f"{file['feed']}/{target}/{name}"] = (
                False,
                file["content"],
            )
        else:
            outcome = "ignored" if feed["on_conflict"] == "ignore" else "conflict"
        outcomes[file["file_id"]] = outcome
    return outcomes, written


def test_delivery_matches_sequential_simulation(spark, run, data_dir, tmp_path):
    files, feeds, entries = read_tables(
        spark, data_dir, "feed_files", "feeds", "target_entries"
    )
    receipts = deliver_feed_files(run, files, feeds, str(tmp_path / "out"), entries)
    outcomes, written = simulate_sequential_delivery(data_dir)
    assert len(set(outcomes.values())) == 7
    assert_same_rows(tuples(receipts, "file_id", "outcome"), list(outcomes.items()))
    assert read_tree(tmp_path / "out") == written
    assert sorted(path.name for path in tmp_path.iterdir()) == ["job", "out"]
    events = [
        (file_id, "SEND")
        for file_id, outcome in outcomes.items()
        if outcome in ("written", "replaced")
    ]
    assert_same_rows(tuples(run.table("events").read(), "file_id", "kind"), events)


def test_folder_capacity_estimate_predicts_rejected_files(spark, data_dir):
    capped_feeds = {
        feed["feed"]
        for feed in read_sample_rows(data_dir, "feeds")
        if feed["max_files"]
    }
    outcomes, _ = simulate_sequential_delivery(data_dir)
    rejected_counts = Counter(
        (file["feed"], file["target_dir"], outcomes[file["file_id"]] == "no_folder")
        for file in read_sample_rows(data_dir, "feed_files")
        if file["feed"] in capped_feeds
        and outcomes[file["file_id"]] in ("full", "no_folder")
    )
    flagged = delivery.folder_headroom(spark, data_dir).filter("status != 'ok'")
    actual = tuples(
        flagged, "feed", "target_dir", col("status") == "no_folder", "turned_away"
    )
    assert_same_rows(actual, [(*key, count) for key, count in rejected_counts.items()])


def test_stale_attempts_cannot_corrupt_published_multipart_file(tmp_path):
    with PartWriter(str(tmp_path)) as writer:
        writer.begin("a", 8)
        writer.write("a", 8, 4, b"BBBB")
        writer.write("a", 8, 0, b"AAAA")
    assert writer.publish("a", 8) is None
    with pytest.raises(FileNotFoundError):
        writer.write("a", 8, 4, b"BBBB")
    writer.begin("a", 8)
    assert writer.publish("a", 8) is None
    assert read_tree(tmp_path) == {"a": b"AAAABBBB"}
    with pytest.raises(OSError, match="missing or incomplete"):
        writer.publish("a", 9)


def test_restart_does_not_treat_own_output_as_conflicts(spark, run, tmp_path):
    folder = tmp_path / "out" / "d"
    folder.mkdir(parents=True)
    (folder / "a").write_bytes(b"a longer old version")
    (tmp_path / "out" / "empty").mkdir()
    rows = [(index, "d", name, b"%d" % index) for index, name in enumerate("abca")]
    files = frame(
        spark,
        INCOMING_SCHEMA,
        [*rows, (4, "empty", "a", b""), (5, "missing", "a", b"")],
    )

    def deliver():
        options = {"on_conflict": "replace", "create_dirs": False, "max_files": 2}
        return put_files(run, files, str(tmp_path / "out"), ["turn"], **options)

    with pytest.raises(Stopped), stop_before_storing("write_errors"):
        deliver()
    outcomes = [outcome for _, outcome in sorted(tuples(deliver(), "turn", "outcome"))]
    assert outcomes == ["replaced", "written", "full", "full", "written", "no_folder"]
    assert read_tree(tmp_path / "out") == {"d/a": b"0", "d/b": b"1", "empty/a": b""}


def test_write_failures_are_isolated_per_file(spark, run, tmp_path):
    rows = [(0, "d", "x" * 300, b""), (1, "d", "nul\0", b""), (2, "../up", "a", b"")]
    files = frame(spark, INCOMING_SCHEMA, [*rows, (3, "d", "y" * 255, b"")])
    receipts = put_files(run, files, str(tmp_path / "out" / "root"), ["turn"])
    outcomes = [outcome for _, outcome in sorted(tuples(receipts, "turn", "outcome"))]
    assert outcomes == ["write_failed"] * 3 + ["written"]
    assert list(read_tree(tmp_path / "out")) == ["root/d/" + "y" * 255]


def test_task_retry_recovers_from_partial_output(spark, run, tmp_path):
    root = tmp_path / "out"
    root.mkdir()
    with open(get_temp_path(f"{root}/0", zlib.crc32(b"whole")), "wb") as partial_file:
        partial_file.write(b"wh")

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is lost")

    files = spark.range(40).selectExpr(
        "string(id) AS target", "binary('whole') AS content"
    )
    result = write_files(files, str(root)).select("error")
    receipts = run.store(
        "receipts", result.mapInArrow(fail_first_attempt, result.schema)
    )
    assert tuples(receipts) == [(None,)] * 40
    assert read_tree(root) == {str(i): b"whole" for i in range(40)}


def parse_requested_mtime(text: str | None) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d{4}", text or "", re.ASCII
    ):
        return None
    try:
        mtime = datetime.strptime(text, "%Y-%m-%dT%H:%M:%S%z")
    except ValueError:
        return None
    in_range = 1971 <= mtime.year <= 2100 and abs(mtime.utcoffset()) <= timedelta(
        hours=18
    )
    return mtime if in_range else None


def parse_requested_permissions(text: str | None) -> str | None:
    if re.fullmatch("[0-7]+", text or "") and int(text, 8) < 2**31:
        return stat.filemode(int(text, 8) & 0o777)[1:]
    return text if re.fullmatch("([r-][w-][x-]){3}", text or "") else None


def test_set_file_metadata(spark, data_dir):
    expected = [
        (
            row["file_id"],
            parse_requested_mtime(row["set_mtime"]),
            parse_requested_permissions(row["set_permissions"]),
        )
        for row in read_sample_rows(data_dir, "feed_files")
        if row["content"] is not None
    ]
    assert_same_rows(tuples(delivery.set_file_metadata(spark, data_dir)), expected)


def test_setting_ownership_is_best_effort(spark, tmp_path):
    rows = [("known", b"", "nobody"), ("unknown", b"", "no such account")]
    files = frame(spark, "target string, content binary, account string", rows)
    result = write_files(
        files, str(tmp_path), owner=col("account"), group=col("account")
    )
    assert tuples(result, "error") == [(None,), (None,)]
    assert ((tmp_path / "known").owner() == "nobody") == (os.geteuid() == 0)
    assert (tmp_path / "unknown").stat().st_uid == os.geteuid()


def test_metadata_can_be_set_after_delivery(spark, tmp_path):
    (tmp_path / "there").touch()
    files = frame(spark, "target string", [("there",), ("gone",)])
    result = set_metadata(files, str(tmp_path), mtime=lit(NOW), mode=lit(0o640))
    assert tuples(result) == [
        ("there", None, NOW, "rw-r-----"),
        ("gone", "No such file or directory", None, None),
    ]


def test_run_feeds_resumes_after_interruption_at_each_stage(
    spark, run, data_dir, tmp_path
):
    files, feeds, entries = read_tables(
        spark, data_dir, "feed_files", "feeds", "target_entries"
    )
    brokers = FolderBrokers(spark, str(tmp_path / "brokers"))
    destination = str(tmp_path / "out")
    for table in [
        "write_errors",
        "receipts",
        "main",
        "status_records_counts",
        "released",
    ]:
        with pytest.raises(Stopped), stop_before_storing(table):
            run_feeds(
                run, files, feeds, destination, brokers, NOW, target_entries=entries
            )
        assert not run.has("released")
    summary = run_feeds(
        run, files, feeds, destination, brokers, NOW, target_entries=entries
    )
    assert_matches_sql(summary, delivery.RUN_FEEDS_SQL, data_dir)

    delivered_count, failed_count = summary.agg(
        F.sum("delivered"), F.sum("failed")
    ).first()
    messages = brokers.read("main").unionByName(brokers.read("second"))
    keys = [
        json.loads(key)
        for (key,) in tuples(messages.filter("topic != 'monitoring'"), "key")
    ]
    assert (
        len(keys) == messages.filter("topic = 'monitoring'").count() == delivered_count
    )
    assert all(os.path.isfile(f"{key['NasPath']}/{key['FileName']}") for key in keys)
    dead_letters = run.table("dead_letters").read()
    assert (
        dead_letters.filter("content IS NOT NULL AND error IS NOT NULL").count()
        == failed_count
    )


def test_append_arrivals_preserves_existing_log_entries(spark, tmp_path):
    schema = "absolute_path string, filename string, arrived_at timestamp"
    log = tmp_path / "log"
    for name in ['a,"é"', "b", "not\nlogged"]:
        append_arrivals(
            frame(spark, schema, [("/in/", name, at("1970-01-01 00:00:01"))]), str(log)
        )
    assert sorted(tuples(read_arrivals(spark, str(log)))) == [
        ('/in/a,"é",1000', '/in/a,"é"', 1000),
        ("/in/b,1000", "/in/b", 1000),
    ]
    assert b"/in/b,1000\r\n" in read_tree(log).values()
