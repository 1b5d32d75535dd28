"""Queries that run a streaming job over an entire table and return its stored output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filefeed import payloads
from filefeed.connectors.brokers import FolderBrokers
from filefeed.operators.manifests import FILE_KEY
from filefeed.queries import sql_parts as sql
from filefeed.queries.common import NOW, new_run, read_table, read_tables, stream_table
from filefeed.queries.remote import create_snapshot_client
from filefeed.queries.uploads import TRANSFERS_SQL
from filefeed.routes import succeeded
from filefeed.sinks.tables import KeyedTable
from filefeed.streaming import stateful
from filefeed.streaming.bundles import HourlyBundler
from filefeed.streaming.delivery import ContinuousDelivery, DecompressingNotifier
from filefeed.streaming.pickup import FILES_PER_CORE, SitePoller
from filefeed.streaming.relay import FeedRelay
from filefeed.streaming.runner import append_stream, await_all, upsert_stream
from filefeed.streaming.topics import ReportTracker, ThroughputMeter
from filefeed.streaming.uploads import UploadReceiver


def _run_to_table(aggregation: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    spark = aggregation.sparkSession
    table = KeyedTable(
        spark, new_run(spark, "stream").path(name), keys, aggregation.schema
    )
    await_all(upsert_stream(aggregation, table))
    return table.read()


def stream_dedup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate poll listings into a table with one row per file version."""
    versions = stateful.deduplicate_file_versions(
        stream_table(spark, data_dir, "poll_listings")
    )
    versions_table = new_run(spark, "stream").table("versions", versions.schema)
    await_all(append_stream(versions, versions_table))
    return versions_table.read()


def stream_settled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest that releases each file once a poll shows it has reached the minimum age."""
    listings = stream_table(spark, data_dir, "poll_listings")
    readiness = stateful.track_file_readiness(
        listings, read_table(spark, data_dir, "feeds")
    )
    return _run_to_table(readiness, "manifest", FILE_KEY)


STREAM_SETTLED_FILES_SQL = """
WITH rated AS (
    SELECT *, size IS NOT NULL AND epoch_ms(polled_at) - epoch_ms(mtime) >= min_age_ms AS qualifies,
        min(polled_at) FILTER (qualifies) OVER (PARTITION BY feed, path, filename) AS released_at
    FROM poll_listings JOIN feeds USING (feed) WHERE filename NOT LIKE '.%'
)
SELECT feed, path, filename, min(polled_at) AS first_seen, released_at,
    max(size) FILTER (qualifies AND polled_at = released_at) AS size,
    IF(released_at IS NULL, 'waiting', 'released') AS status
FROM rated GROUP BY feed, path, filename, released_at
"""


def stream_topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and bytes per cluster and topic in sliding one-hour windows."""
    meter = ThroughputMeter(spark, new_run(spark, "stream").folder)
    await_all(meter.start(stream_table(spark, data_dir, "topic_messages")))
    return meter.windows.read()


STREAM_TOPIC_THROUGHPUT_SQL = """
SELECT cluster_name, topic,
    time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(back) AS window_start,
    count(*) AS messages, count(*) - count(msg_value) AS notices,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM (SELECT DISTINCT * FROM topic_messages))
GROUP BY ALL
"""


def stream_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's ingest-to-send latency and classify it against a five-minute SLA."""
    matches = stateful.match_sends(stream_table(spark, data_dir, "flow_events"))
    return stateful.compute_delivery_status(
        _run_to_table(matches, "matches", ["record_id"]), NOW
    )


STREAM_DELIVERY_LATENCY_SQL = f"""
SELECT record_id, feed, event_time AS started_at, sent_at,
    epoch_ms(sent_at) - epoch_ms(started_at) AS latency_ms,
    CASE WHEN latency_ms <= 300000 THEN 'on_time' WHEN sent_at IS NOT NULL THEN 'slow'
        WHEN started_at < {sql.NOW_SQL} - INTERVAL 5 MINUTE THEN 'overdue'
        ELSE 'pending' END AS status
FROM {sql.RECORD_STARTS} LEFT JOIN (
    SELECT record_id, min(event_time) AS sent_at FROM flow_events WHERE kind = 'SEND' GROUP BY ALL
) USING (record_id)
"""


def stream_current_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current message for each station report across the data and correction topics."""
    tracker = ReportTracker(spark, new_run(spark, "stream").folder)
    await_all(*tracker.start(stream_table(spark, data_dir, "topic_messages")))
    return tracker.reports.read()


STREAM_CURRENT_REPORTS_SQL = f"""
SELECT doc ->> 'TYPE' AS data_type, doc ->> 'IIIII' AS station,
    {sql.strict_timestamp_sql("(doc ->> 'OTime')", "%Y-%m-%d %H:%M:%S")} AS obs_time, message_id,
    upper(coalesce(doc ->> 'BBB', '')) AS tag, md5(msg_value) AS value_md5
FROM {sql.MESSAGE_KEYS} WHERE data_type <> '' AND station <> '' AND obs_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY data_type, station, obs_time ORDER BY tag DESC, sent_at DESC, message_id DESC) = 1
"""


def stream_bundle_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly ZIP archives with a ten-minute grace period, and count late files for each."""
    feeds = read_table(spark, data_dir, "feeds")
    run = new_run(spark, "stream")
    bundler = HourlyBundler(feeds, run.folder, run.path("zips"), now=NOW)
    await_all(bundler.start(stream_table(spark, data_dir, "feed_files")))
    return bundler.finish()


def stream_deliver_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the latest version of each file and return the destination's contents."""
    target_entries = read_table(spark, data_dir, "target_entries")
    run = new_run(spark, "stream")
    delivery = ContinuousDelivery(target_entries, run.folder, run.path("destination"))
    await_all(delivery.start(stream_table(spark, data_dir, "feed_files")))
    return delivery.holdings()


STREAM_DELIVER_FILES_SQL = f"""
WITH standing AS (
    SELECT * FROM (SELECT *, filename AS name FROM feed_files)
    ANTI JOIN (FROM target_entries WHERE is_dir) USING (feed, target_dir, name)
    WHERE content IS NOT NULL AND NOT {sql.IS_INVALID_TARGET}
    QUALIFY row_number()
        OVER (PARTITION BY feed, target_dir, name ORDER BY arrived_at DESC, file_id DESC) = 1
)
SELECT feed, target_dir, name, file_id, coalesce(octet_length(content), e.size) AS size,
    md5(content) AS md5
FROM standing FULL JOIN target_entries e USING (feed, target_dir, name)
"""


def stream_unpack_announce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompress incoming files and publish notifications to directory-backed stub brokers."""
    feeds = read_table(spark, data_dir, "feeds")
    run = new_run(spark, "stream")
    brokers = FolderBrokers(spark, run.path("brokers"))
    notifier = DecompressingNotifier(feeds, run.folder, brokers, "/in", NOW)
    await_all(notifier.start(stream_table(spark, data_dir, "packed_files")))
    notifications = notifier.announcements.read()
    digest = payloads.md5(notifications, "msg_value").alias("value_md5")
    return notifications.select(
        "pack_id", "filename", "cluster_name", "topic", "size", digest
    )


def stream_run_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all feeds end to end as one stream, and report the outcomes of all files."""
    feeds, target_entries = read_tables(spark, data_dir, "feeds", "target_entries")
    run = new_run(spark, "stream")
    destination = run.path("destination")
    brokers = FolderBrokers(spark, run.path("brokers"))
    batch_size = FILES_PER_CORE * spark.sparkContext.defaultParallelism
    relay = FeedRelay(
        feeds, run.folder, destination, brokers, batch_size, NOW, target_entries
    )
    await_all(relay.start(stream_table(spark, data_dir, "feed_files", bounded=False)))
    return relay.accounts()


def stream_receive_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's status and the offset to resume from if it is incomplete."""
    receiver = UploadReceiver(spark, new_run(spark, "stream").folder)
    await_all(receiver.start(stream_table(spark, data_dir, "upload_chunks")))
    return receiver.progress(NOW)


STREAM_RECEIVE_UPLOADS_SQL = f"""
SELECT transfer_id, total_size, resume_offset, last_at,
    CASE WHEN resume_offset < total_size
        THEN IF(last_at < {sql.NOW_SQL} - INTERVAL 1 HOUR, 'stalled', 'open')
        ELSE IF(clash, 'clash', 'complete') END AS status,
    IF(status = 'complete', digest, NULL) AS md5
FROM {TRANSFERS_SQL}
"""


def stream_ftp_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each non-hidden file once as it appears under a site's home directory."""
    poller = SitePoller(
        *create_snapshot_client(spark, data_dir), new_run(spark, "stream").folder
    )
    await_all(*poller.follow(stream_table(spark, data_dir, "remote_entries")))
    records = succeeded(poller.records.read())
    return records.select(
        "host",
        col("folder").alias("path"),
        "filename",
        payloads.size(records),
        "mtime",
        payloads.md5(records),
    )


STREAM_FTP_POLL_SQL = """
SELECT host, parent AS path, name AS filename, octet_length(content) AS size, mtime,
    md5(content) AS md5
FROM remote_entries JOIN remote_sites USING (host)
WHERE online AND kind = 'file' AND readable AND content IS NOT NULL
    AND starts_with(parent, home_dir) AND NOT contains(parent[length(home_dir):] || name, '/.')
"""
