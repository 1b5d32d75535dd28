"""Streaming results match batch results regardless of row order, micro-batching or restarts."""

import random
import time
import zipfile
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if

from filefeed.connectors.brokers import FolderBrokers
from filefeed.operators.manifests import FILE_KEY
from filefeed.queries import messages, pickup, streams
from filefeed.queries.common import NOW, read_table, read_tables, stream_table
from filefeed.queries.delivery import RUN_FEEDS_SQL
from filefeed.routes import failed
from filefeed.sinks.tables import KeyedTable
from filefeed.streaming import stateful
from filefeed.streaming.bundles import HourlyBundler
from filefeed.streaming.delivery import ContinuousDelivery, DecompressingNotifier
from filefeed.streaming.relay import FeedRelay
from filefeed.streaming.runner import append_stream, await_all, upsert_stream
from filefeed.streaming.topics import ReportTracker, ThroughputMeter
from filefeed.streaming.uploads import UploadReceiver
from tests import models
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    at,
    read_tree,
    frame,
    md5,
    run_sql,
    read_sample_rows,
    stop_before_storing,
    tuples,
)


class FileStreamSource:
    """A directory-backed streaming source that tests can append rows to."""

    def __init__(self, folder: Path, source_df: DataFrame):
        folder.mkdir()
        self._folder, self._all_rows = folder, source_df
        self.stream = source_df.sparkSession.readStream.schema(
            source_df.schema
        ).parquet(str(folder))

    def add(self, rows: pa.Table) -> None:
        pq.write_table(
            rows, self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        )

    def play(
        self, start_queries: Callable[[DataFrame], list], failing_table: str
    ) -> None:
        """Stream all rows in random order as two batches; fail, retry and replay the second."""
        table = self._all_rows.toArrow()
        shuffled = table.take(random.Random(6).sample(range(len(table)), len(table)))
        self.add(shuffled[: len(table) // 2])
        await_all(*start_queries(self.stream))
        self.add(shuffled[len(table) // 2 :])
        with pytest.raises(
            StreamingQueryException, match="Stopped"
        ), stop_before_storing(failing_table):
            await_all(*start_queries(self.stream))
        await_all(*start_queries(self.stream))
        # Delete the commit marker so Spark replays a fully processed micro-batch.
        for marker in self._folder.parent.glob("job/**/_checkpoint/commits/*1*"):
            marker.unlink()
        self.add(shuffled[:0])
        await_all(*start_queries(self.stream))


@pytest.fixture
def source_of(spark, data_dir, tmp_path) -> Callable[[str], FileStreamSource]:
    return lambda table: FileStreamSource(
        tmp_path / "source", read_table(spark, data_dir, table)
    )


def run_stream_to_table(run, source: FileStreamSource, aggregate, keys) -> DataFrame:
    table = KeyedTable(
        run.spark, run.path("result"), keys, aggregate(source.stream).schema
    )
    source.play(lambda stream: [upsert_stream(aggregate(stream), table)], "result")
    return table.read()


def test_deduplicates_file_versions(spark, run, data_dir, source_of):
    sink = run.table("work")
    source = source_of("poll_listings")
    source.play(
        lambda stream: [
            append_stream(stateful.deduplicate_file_versions(stream), sink)
        ],
        "work",
    )
    listings_df = read_table(spark, data_dir, "poll_listings").filter(
        "mtime IS NOT NULL"
    )
    input_rows = set(tuples(listings_df, *FILE_KEY, "mtime", "polled_at"))
    single_batch_dfs = [
        streams.stream_dedup_listings(spark, data_dir),
        stateful.deduplicate_file_versions(listings_df),
    ]
    for output_rows in map(tuples, [sink.read(), *single_batch_dfs]):
        assert set(output_rows) <= input_rows
        assert_same_rows(
            [row[:4] for row in output_rows], list({row[:4] for row in input_rows})
        )


def test_watermark_expires_deduplication_state(spark, run, tmp_path):
    schema = "feed string, path string, filename string, mtime timestamp, polled_at timestamp"
    source = FileStreamSource(tmp_path / "source", frame(spark, schema, []))
    sink = run.table("work")
    for name, hours in [("a", 0), ("a", 0.5), ("b", 9), ("a", 9)]:
        listing = ("f", "/", name, NOW, NOW + timedelta(hours=hours))
        source.add(frame(spark, schema, [listing]).toArrow())
        await_all(
            append_stream(
                stateful.deduplicate_file_versions(source.stream, timedelta(hours=1)),
                sink,
            )
        )
    assert sorted(tuples(sink.read(), "filename")) == [("a",), ("a",), ("b",)]


def test_file_readiness_matches_batch(spark, run, data_dir, source_of):
    feeds_df = read_table(spark, data_dir, "feeds")
    manifest_df = run_stream_to_table(
        run,
        source_of("poll_listings"),
        lambda df: stateful.track_file_readiness(df, feeds_df),
        FILE_KEY,
    )
    assert_matches_sql(manifest_df, streams.STREAM_SETTLED_FILES_SQL, data_dir)


def test_topic_throughput_matches_batch(spark, run, data_dir, source_of):
    meter = ThroughputMeter(spark, run.folder)
    source_of("topic_messages").play(lambda stream: [meter.start(stream)], "windows")
    assert_matches_sql(
        meter.windows.read(), streams.STREAM_TOPIC_THROUGHPUT_SQL, data_dir
    )


def test_delivery_latency_matches_batch(run, data_dir, source_of):
    matches_df = run_stream_to_table(
        run, source_of("flow_events"), stateful.match_sends, ["record_id"]
    )
    status_df = stateful.compute_delivery_status(matches_df, NOW)
    assert_matches_sql(status_df, streams.STREAM_DELIVERY_LATENCY_SQL, data_dir)


def test_current_reports_match_batch(spark, run, data_dir, source_of):
    tracker = ReportTracker(spark, run.folder)
    source_of("topic_messages").play(tracker.start, "reports")
    assert_matches_sql(
        tracker.reports.read(), streams.STREAM_CURRENT_REPORTS_SQL, data_dir
    )
    invalid_keys_sql = """
        SELECT DISTINCT * FROM topic_messages
        WHERE (CASE WHEN json_valid(msg_key) THEN json_type(msg_key) END) IS DISTINCT FROM 'OBJECT'
    """
    assert_matches_sql(tracker.quarantine.read(), invalid_keys_sql, data_dir)


def test_continuous_delivery_matches_batch(spark, run, data_dir, source_of, tmp_path):
    existing_df = read_table(spark, data_dir, "target_entries")
    delivery = ContinuousDelivery(existing_df, run.folder, str(tmp_path / "out"))
    source_of("feed_files").play(lambda stream: [delivery.start(stream)], "standing")
    assert_matches_sql(delivery.holdings(), streams.STREAM_DELIVER_FILES_SQL, data_dir)
    path = concat_ws("/", "feed", "target_dir", "name")
    expected_checksums = dict(
        tuples(delivery.holdings().filter("file_id IS NOT NULL"), path, "md5")
    )
    assert {
        name: md5(data) for name, data in read_tree(tmp_path / "out").items()
    } == expected_checksums
    dead_letters = tuples(run.table("dead_letters").read(), "file_id", "error")
    assert len(dead_letters) == len(dict(dead_letters))
    assert len({error for _, error in dead_letters}) == 3


def test_relay_results_are_consistent_across_batch_sizes_and_restarts(
    spark, run, data_dir, tmp_path
):
    single_batch_df = streams.stream_run_feeds(spark, data_dir)
    is_delivered = col("outcome").isin("written", "replaced")
    outcome = col("outcome")
    counts_df = single_batch_df.groupBy("feed").agg(
        count("*"),
        count(outcome),
        *map(count_if, [is_delivered, outcome == "ignored", "released"]),
    )
    feed_columns = "feed, files, picked, delivered, ignored, sources_released"
    expected = run_sql(
        f"SELECT {feed_columns} FROM ({RUN_FEEDS_SQL}) WHERE files > 0", data_dir
    )
    assert_same_rows(tuples(counts_df), tuples(expected))
    file_columns = [
        "file_id",
        "verdict",
        "cluster_name",
        "topic",
        "value_md5",
        "data_time",
    ]
    all_files_sql = f"""
        SELECT {", ".join(file_columns)} FROM ({pickup.PICKUP_VERDICTS_SQL})
        JOIN ({messages.PUBLISH_MESSAGES_SQL}) USING (file_id)
        JOIN ({messages.PUBLISH_MONITOR_RECORDS_SQL}) USING (file_id)
    """
    assert set(tuples(single_batch_df.filter(is_delivered), *file_columns)) <= set(
        tuples(run_sql(all_files_sql, data_dir))
    )

    feeds_df, existing_df = read_tables(spark, data_dir, "feeds", "target_entries")
    brokers = FolderBrokers(spark, run.path("brokers"))
    batch_size = single_batch_df.count() // 3 + 1
    relay = FeedRelay(
        feeds_df,
        run.folder,
        str(tmp_path / "out"),
        brokers,
        batch_size,
        NOW,
        existing_df,
    )
    with pytest.raises(StreamingQueryException), stop_before_storing("released"):
        await_all(relay.start(stream_table(spark, data_dir, "feed_files")))
    await_all(relay.start(stream_table(spark, data_dir, "feed_files")))
    assert len(run.table("accounts").loads()) == 3
    assert_same_rows(tuples(relay.accounts()), tuples(single_batch_df))
    sent_count = brokers.read("main").count() + brokers.read("second").count()
    assert sent_count == 2 * single_batch_df.filter(is_delivered).count()


def test_decompresses_files_and_publishes_notifications(
    spark, run, data_dir, source_of
):
    feeds = {row["feed"]: row for row in read_sample_rows(data_dir, "feeds")}
    expected, expected_failures = [], []
    for row in read_sample_rows(data_dir, "packed_files"):
        decoded = models.reference_decode_by_mime(spark, row)
        feed = feeds.get(row["feed"])
        if feed and decoded["route"] == "failure":
            expected_failures.append((row["pack_id"], row["content"]))
        elif feed:
            is_structured = feed["structured"] == "1"
            is_correction = "-cc" in decoded["filename"].lower()
            cluster = "second" if is_correction and not is_structured else "main"
            topic = "corrections" if is_correction else feed["topic"]
            digest = md5(decoded["content"]) if is_structured or is_correction else None
            fields = (
                decoded["filename"],
                cluster,
                topic,
                len(decoded["content"]),
                digest,
            )
            expected.append((row["pack_id"], *fields))
    assert_same_rows(tuples(streams.stream_unpack_announce(spark, data_dir)), expected)

    brokers = FolderBrokers(spark, run.path("brokers"))
    notifier = DecompressingNotifier(
        read_table(spark, data_dir, "feeds"), run.folder, brokers, "/in"
    )
    source_of("packed_files").play(lambda stream: [notifier.start(stream)], "main")
    for cluster in ("main", "second"):
        expected_messages = [(row[3], row[5]) for row in expected if row[2] == cluster]
        assert_same_rows(
            tuples(brokers.read(cluster), "topic", F.md5("value")), expected_messages
        )
    assert_same_rows(
        tuples(failed(run.table("records").read()), "pack_id", "content"),
        expected_failures,
    )


def test_uploads_are_assembled_and_retracted_across_batches(
    spark, run, data_dir, source_of
):
    receiver = UploadReceiver(spark, run.folder)
    source_of("upload_chunks").play(lambda stream: [receiver.start(stream)], "progress")
    progress_df = receiver.progress(NOW)
    assert_matches_sql(progress_df, streams.STREAM_RECEIVE_UPLOADS_SQL, data_dir)
    completed = tuples(receiver.complete_files(), "transfer_id", F.md5("payload"))
    assert_same_rows(
        completed,
        tuples(progress_df.filter("status = 'complete'"), "transfer_id", "md5"),
    )
    assert run.table("blocks").read().select("transfer_id").distinct().count() > len(
        completed
    )


def test_hourly_windows_close_on_arrival_time_only(spark, run, tmp_path):
    schema = """
        file_id bigint, feed string, path string, filename string, mtime timestamp,
        arrived_at timestamp, content binary
    """
    source = FileStreamSource(tmp_path / "source", frame(spark, schema, []))
    zip_dir = tmp_path / "zips"
    feeds_df = frame(spark, "feed string, time_type string", [("f", "times")])
    bundler = HourlyBundler(
        feeds_df, run.folder, str(zip_dir), now=at("2024-01-01 08:05")
    )

    def process_batch(*files: tuple[str, str, str]) -> dict[str, list[str]]:
        rows = [
            (
                0,
                "f",
                "/",
                name,
                at(f"2024-01-01 {mtime}"),
                at(f"2024-01-01 {arrived_at}"),
                b"x",
            )
            for name, mtime, arrived_at in files
        ]
        source.add(frame(spark, schema, rows).toArrow())
        await_all(bundler.start(source.stream))
        archives = {
            path.stem[8:10]: zipfile.ZipFile(path) for path in zip_dir.glob("f/*")
        }
        return {hour: sorted(archive.namelist()) for hour, archive in archives.items()}

    first_batch = [
        ("a", "06:10", "06:11"),
        ("future", "14:00", "07:09"),
        ("bad clock", "06:00", "23:00"),
    ]
    assert process_batch(*first_batch) == {}
    with pytest.raises(StreamingQueryException), stop_before_storing("receipts"):
        process_batch(("late", "06:20", "07:10"), ("b", "07:05", "07:06"))
    assert process_batch() == {"06": ["a"]}
    assert process_batch(("read late", "06:30", "07:09")) == {"06": ["a"]}
    assert process_batch() == {"06": ["a", "read late"]}
    assert sorted(
        tuples(bundler.finish(), "zip_name", "files", "late_files", "route")
    ) == [
        ("20240101060000.zip", 2, 2, "success"),
        ("20240101070000.zip", 1, 0, "success"),
    ]
    assert len(read_tree(zip_dir)) == 2
    assert sorted(tuples(run.table("late_files").read(), "filename")) == [
        ("bad clock",),
        ("late",),
    ]

    process_batch(("a", "06:40", "06:41"))
    assert (
        dict(tuples(bundler.finish(), "zip_name", "route"))["20240101060000.zip"]
        == "failure"
    )
    assert list(read_tree(zip_dir)) == ["f/20240101070000.zip"]
