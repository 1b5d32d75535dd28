"""Read the input tables from one folder. Each is a Parquet file or folder named ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_NAME_VALUE_PAIRS_TYPE = "array<struct<name: string, value: string>>"

SCHEMAS = {
    # Per-feed settings.
    "feeds": """
        feed string, topic string, structured string, time_type string, cycle_minutes int,
        recurse boolean, ignore_hidden boolean, keep_source boolean, file_regex string,
        path_regex string, min_size bigint, max_size bigint, min_age_ms bigint, max_age_ms bigint,
        batch_size int, codec string, update_filename boolean, on_conflict string,
        create_dirs boolean, max_files int, upload_host string
    """,
    # Files in the source folders. Content is null if a file could not be read.
    "feed_files": f"""
        file_id bigint, feed string, path string, filename string, absolute_path string,
        content binary, size bigint, mtime timestamp, arrived_at timestamp, owner_name string,
        group_name string, permissions string, dir_writable boolean, target_dir string,
        set_mtime string, set_permissions string, attributes {_NAME_VALUE_PAIRS_TYPE}
    """,
    # Files listed by each poll. May contain duplicates.
    "poll_listings": """
        feed string, poller string, polled_at timestamp, path string, filename string,
        absolute_path string, size bigint, mtime timestamp
    """,
    # Compressed files and tar archives. Sender-supplied names and MIME types may be unreliable.
    "packed_files": """
        pack_id bigint, feed string, filename string, mime_type string, content binary,
        mtime timestamp
    """,
    # Existing entries in the destination folders.
    "target_entries": """
        feed string, target_dir string, name string, is_dir boolean, size bigint, mtime timestamp
    """,
    # Chunks logged by an upload receiver. They may be duplicated, overlap or conflict.
    "upload_chunks": """
        transfer_id bigint, filename string, chunk_no int, start_pos bigint, byte_count bigint,
        payload binary, total_size bigint, received_at timestamp
    """,
    # FTP and HTTP servers.
    "remote_sites": "host string, port int, login string, home_dir string, online boolean",
    # Files, folders and symlinks on those servers.
    "remote_entries": """
        entry_id bigint, host string, parent string, name string, kind string, link_target string,
        readable boolean, size bigint, mtime timestamp, owner_name string, group_name string,
        permissions string, content binary
    """,
    # Requests to fetch a remote file. Here and below, rows with the same ID are duplicates.
    "fetch_requests": """
        request_id bigint, host string, port int, login string, remote_file string,
        completion string, move_to string, requested_at timestamp
    """,
    # HTTP requests to send.
    "http_requests": f"""
        call_id bigint, method string, url string, params {_NAME_VALUE_PAIRS_TYPE}, body string, body_kind string,
        requested_at timestamp
    """,
    # Audit log. A record represents one file on one hop.
    "flow_events": """
        event_id bigint, record_id bigint, kind string, event_time timestamp, feed string,
        size bigint, uri string, route string, duration_ms bigint
    """,
    # Notification messages as read by a consumer.
    "topic_messages": """
        message_id bigint, cluster_name string, topic string, sent_at timestamp, msg_key string,
        msg_value binary
    """,
    # Receipts from previous deliveries, with each source file's metadata at read time.
    "delivery_receipts": """
        receipt_id bigint, feed string, path string, filename string, size bigint, mtime timestamp,
        md5 string, target_dir string, outcome string, finished_at timestamp
    """,
}

# Approximate target input size per core for one micro-batch.
_BATCH_BYTES_PER_CORE = 512 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bounded: bool = True
) -> DataFrame:
    """Read a table as a stream, including files added later.

    If ``bounded``, cap the micro-batch size in proportion to the cluster's parallelism. Otherwise,
    each micro-batch reads all available data.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if bounded:
        batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source requires a folder or a glob. This glob matches a single file or a folder.
    return reader.parquet(f"{data_dir}/{name}[.]parquet")
