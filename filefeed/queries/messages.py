"""Queries that build, publish, read and count broker messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5

from filefeed.analytics import topics
from filefeed.connectors.brokers import FolderBrokers
from filefeed.functions import names, paths
from filefeed.functions.columns import byte_length
from filefeed.functions.messages import size_label
from filefeed.operators import messages
from filefeed.plans import messages as publishing
from filefeed.queries import sql_parts as sql
from filefeed.queries.common import NOW, new_run, read_table, read_tables
from filefeed.settings import with_settings

_SHARED_MEMBERS_SQL = f"""
    'FileName', filename, 'NasPath', {sql.NAS_PATH}, 'TYPE', topic, 'Lenth', length_text,
    'BBB', tag, 'TypeTag', IF(tag = '', '1', '0'), 'CCX', IF(tag = '', '', NULL), 'CCCC', '',
    'MD5', '', 'PQC', '0', 'FileType', 'O', 'DataType', 'AWS'"""


def content_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the content message key and its main fields for each structured file."""
    files, feeds = read_tables(spark, data_dir, "feed_files", "feeds")
    structured_files = with_settings(
        files, feeds.filter(messages.is_structured_feed()), "topic"
    )
    return messages.content_messages(structured_files, NOW).select(
        "file_id",
        names.correction_tag("filename").alias("tag"),
        names.station("filename").alias("station"),
        names.observation_text("filename").alias("obs_time"),
        size_label(byte_length("msg_value")).alias("size_label"),
        md5("msg_value").alias("value_md5"),
        "msg_key",
    )


CONTENT_MESSAGES_SQL = f"""
SELECT file_id, tag, station, obs_time, size_label, md5(content) AS value_md5,
    replace(json_object({_SHARED_MEMBERS_SQL}, 'IIIII', station, 'OTime', obs_time,
        'InTime', obs_time, 'STime', '2024-03-02 01:30:00', 'Format', 'txt', 'FileSize', size_label
    )::VARCHAR, ',"CCX":null', '') AS msg_key
FROM (
    SELECT *, {sql.TAG} AS tag, {sql.STATION} AS station, {sql.OBS_TEXT} AS obs_time,
        octet_length(content)::VARCHAR AS length_text,
        (octet_length(content) // 1024) || '.' || (octet_length(content) % 1024) AS size_label
    FROM feed_files JOIN feeds USING (feed) WHERE structured = '1' AND content IS NOT NULL
)
"""


def notice_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notice message key and its main fields for each unstructured file."""
    files, feeds = read_tables(spark, data_dir, "feed_files", "feeds")
    unstructured_files = with_settings(
        files, feeds.filter(~messages.is_structured_feed()), "topic"
    )
    return messages.notice_messages(unstructured_files, NOW).select(
        "file_id",
        names.correction_tag("filename").alias("tag"),
        paths.without_last_slash("absolute_path").alias("nas_path"),
        paths.extension("filename").alias("extension"),
        col("size").cast("string").alias("file_size"),
        "msg_key",
    )


NOTICE_MESSAGES_SQL = f"""
SELECT file_id, tag, {sql.NAS_PATH} AS nas_path, extension, length_text AS file_size,
    replace(json_object({_SHARED_MEMBERS_SQL}, 'IIIII', '', 'OTime', '', 'InTime', '',
        'STime', '2024-03-02', 'Format', extension, 'FileSize', length_text
    )::VARCHAR, ',"CCX":null', '') AS msg_key
FROM (
    SELECT *, {sql.TAG} AS tag, {sql.EXTENSION} AS extension, size::VARCHAR AS length_text
    FROM feed_files JOIN feeds USING (feed) WHERE structured IS DISTINCT FROM '1'
)
"""


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a message per file to folder-backed brokers, and return each message's destination."""
    files, feeds = read_tables(spark, data_dir, "feed_files", "feeds")
    files = files.select(
        "file_id", "feed", "filename", "absolute_path", "size", "content"
    )
    run = new_run(spark, "announcing")
    brokers = FolderBrokers(spark, run.path("brokers"))
    return publishing.announce_files(run, files, feeds, brokers, NOW).selectExpr(
        "file_id",
        "route",
        "key_kind",
        "cluster_name",
        "topic",
        "md5(msg_value) AS value_md5",
    )


PUBLISH_MESSAGES_SQL = f"""
SELECT file_id, IF(lost, 'not.found', 'success') AS route,
    IF(is_report, 'content', 'notice') AS key_kind,
    CASE WHEN lost THEN NULL WHEN corrects AND NOT is_report THEN 'second' ELSE 'main' END
        AS cluster_name,
    CASE WHEN lost THEN NULL WHEN corrects THEN 'corrections' ELSE topic END AS topic,
    IF(is_report OR corrects, md5(content), NULL) AS value_md5
FROM (
    SELECT *, coalesce(structured = '1', false) AS is_report, {sql.IS_CORRECTION} AS corrects,
        (is_report OR corrects) AND content IS NULL AS lost
    FROM feed_files JOIN feeds USING (feed)
)
"""


def publish_monitor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a status record per file to the monitoring topic, using folder-backed brokers."""
    files, feeds = read_tables(spark, data_dir, "feed_files", "feeds")
    files = files.select("file_id", "feed", "filename", "size", "arrived_at")
    run = new_run(spark, "monitoring")
    brokers = FolderBrokers(spark, run.path("brokers"))
    return publishing.report_to_monitoring(run, files, feeds, brokers, NOW).selectExpr(
        "file_id", "msg_key", "data_time", "size AS file_size", "msg_value"
    )


PUBLISH_MONITOR_RECORDS_SQL = f"""
SELECT file_id, topic AS msg_key,
    coalesce(strftime(
        name_instant + to_hours(IF(name_instant <= TIMESTAMP '2024-03-01 18:30:00', 8, 0)),
        '%Y-%m-%d %H:%M:%S.%g'), '') AS data_time,
    size AS file_size,
    replace(json_object('DATA_TYPE', topic, 'DATA_TIME', data_time, 'SYSTEM', 'relay',
        'PROCESS_START_TIME', strftime(arrived_at, '%Y-%m-%d %H:%M:%S.%g'),
        'PROCESS_END_TIME', '2024-03-02 01:30:00.000', 'RECORD_TIME', '2024-03-02 01:30:00.000',
        'FILE_NAME_O', filename, 'FILE_NAME_N', filename, 'FILE_SIZE', size,
        'IIiii', IF(contains(filename, '_I_'), '', NULL), 'PROCESS_STATE', 0, 'BUSINESS_STATE', 2
    )::VARCHAR, ',"IIiii":null', '') AS msg_value
FROM {sql.NAME_TIMES} JOIN feeds USING (feed)
"""


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each consumed message's key. Malformed messages are quarantined and marked invalid."""
    topic_messages = read_table(spark, data_dir, "topic_messages")
    parsed_columns = [
        "filename",
        "nas_path",
        "data_type",
        "station",
        "tag",
        "obs_time",
        "byte_count",
    ]
    parsed = publishing.store_parsed_messages(new_run(spark, "parsing"), topic_messages)
    return parsed.select("message_id", "valid", *parsed_columns)


PARSE_MESSAGES_SQL = f"""
SELECT message_id, doc IS NOT NULL AS valid, doc ->> 'FileName' AS filename,
    doc ->> 'NasPath' AS nas_path, doc ->> 'TYPE' AS data_type, doc ->> 'IIIII' AS station,
    doc ->> 'BBB' AS tag, {sql.strict_timestamp_sql("(doc ->> 'OTime')", "%Y-%m-%d %H:%M:%S")} AS obs_time,
    nullif(regexp_extract(doc ->> 'Lenth', '^[0-9]{{1,18}}$'), '')::BIGINT AS byte_count
FROM (SELECT message_id, IF((doc ->> 'FileName') <> '', doc, NULL) AS doc FROM {sql.MESSAGE_KEYS})
"""


def message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, notices, bytes and producer retries per cluster and topic."""
    return topics.message_counts(read_table(spark, data_dir, "topic_messages"))


MESSAGE_COUNTS_SQL = """
SELECT cluster_name, topic, count(*) AS messages, count(*) - count(msg_value) AS notices,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(nullif(msg_key, '')) - count(DISTINCT nullif(msg_key, '')) AS retries
FROM (SELECT DISTINCT * FROM topic_messages) GROUP BY ALL
"""


def reconcile_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile deliveries with announcements per path, storing unannounced paths for replay."""
    events, topic_messages = read_tables(
        spark, data_dir, "flow_events", "topic_messages"
    )
    return publishing.store_reconciliation(
        new_run(spark, "reconciliation"), events, topic_messages
    )


RECONCILE_ANNOUNCEMENTS_SQL = f"""
WITH delivered AS (
    SELECT uri[6:] AS full_path, count(DISTINCT event_id) AS sends
    FROM flow_events WHERE kind = 'SEND' AND uri LIKE 'file:%' GROUP BY ALL
), announced AS (
    SELECT (doc ->> 'NasPath') || '/' || (doc ->> 'FileName') AS full_path, count(*) AS told
    FROM {sql.MESSAGE_KEYS} WHERE (doc ->> 'NasPath') <> '' AND (doc ->> 'FileName') <> ''
    GROUP BY ALL
)
SELECT full_path, coalesce(sends, 0) AS deliveries, coalesce(told, 0) AS announcements,
    CASE WHEN told IS NULL THEN 'unannounced' WHEN sends IS NULL THEN 'undelivered'
        WHEN told > sends THEN 'repeated' ELSE 'matched' END AS status
FROM delivered FULL JOIN announced USING (full_path)
"""
