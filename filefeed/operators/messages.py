"""Build broker messages from file records and parse message keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, date_format, isnotnull, lit, when

from filefeed import payloads
from filefeed.functions import names
from filefeed.functions.columns import regexp_full_match, with_columns_evaluated_once
from filefeed.functions.messages import (
    build_content_key,
    build_monitoring_record,
    build_notification_key,
    parse_json_object,
)
from filefeed.functions.times import (
    MILLIS_TIME_FORMAT,
    SECONDS,
    infer_local_time,
    parse_timestamp_strict,
)
from filefeed.routes import NOT_FOUND, SUCCESS

MAIN_CLUSTER, SECOND_CLUSTER = "main", "second"
CORRECTION_TOPIC = "corrections"


def is_structured_feed() -> Column:
    """Return whether the feed is structured, meaning its files are station reports sent inline."""
    return col("structured").eqNullSafe("1")


def is_sent_inline() -> Column:
    """Return whether a file is sent as the message value rather than by reference."""
    return is_structured_feed() | names.is_correction("filename")


def destination_topic(correction_topic: str = CORRECTION_TOPIC) -> Column:
    return when(names.is_correction("filename"), correction_topic).otherwise(
        col("topic")
    )


def content_messages(files: DataFrame, now: datetime) -> DataFrame:
    """Return readable files with the ``msg_key`` and ``msg_value`` to publish to their ``topic``."""
    key = build_content_key(
        "filename", "absolute_path", payloads.size(files), "topic", now
    )
    readable = files.filter(payloads.is_present(files))
    return readable.withColumns({"msg_key": key, "msg_value": col("content")})


def notice_messages(files: DataFrame, now: datetime) -> DataFrame:
    """Add a notification ``msg_key`` that references each file, without reading its content."""
    key = build_notification_key("filename", "absolute_path", "size", "topic", now)
    return files.withColumn("msg_key", key)


def route_messages(
    files: DataFrame, now: datetime, correction_topic: str = CORRECTION_TOPIC
) -> DataFrame:
    """Replace each file's ``content`` with a message and assign its cluster and topic.

    ``files`` must include the feed's ``topic`` and ``structured`` settings. Structured files are
    sent inline and unstructured files by reference. Corrections are always sent inline to the
    correction topic, on the second cluster if unstructured. An inline file with no payload is
    routed to ``not.found`` with a null ``cluster_name`` and ``topic``. Spilled payloads are not
    loaded until they are sent.
    """
    is_structured = is_structured_feed()
    is_correction = names.is_correction("filename")
    is_sendable = ~is_sent_inline() | payloads.is_present(files)
    value_columns = dict(
        zip(["msg_value", "spilled"], payloads.get_payload_columns(files))
    )
    key = when(
        is_structured,
        build_content_key(
            "filename", "absolute_path", payloads.size(files), "topic", now
        ),
    ).otherwise(
        build_notification_key("filename", "absolute_path", "size", "topic", now)
    )
    cluster = when(is_correction & ~is_structured, SECOND_CLUSTER).otherwise(
        MAIN_CLUSTER
    )
    return files.withColumns(
        {
            "route": when(is_sendable, SUCCESS).otherwise(NOT_FOUND),
            "error": when(~is_sendable, "the file could not be read"),
            "key_kind": when(is_structured, "content").otherwise("notice"),
            "cluster_name": when(is_sendable, cluster),
            "topic": when(is_sendable, destination_topic(correction_topic)),
            "msg_key": key,
            **{
                name: when(is_sent_inline(), col(source))
                for name, source in value_columns.items()
            },
        }
    ).drop("content")


def build_monitor_records(
    files: DataFrame,
    now: datetime,
    system: str,
    monitor_topic: str,
    shift_hours: int = 8,
) -> DataFrame:
    """Add each file's status message for ``monitor_topic``, keyed by the file's own ``topic``."""
    filename_time = infer_local_time(
        names.parse_filename_timestamp("filename"), now, shift_hours=shift_hours
    )
    data_time = coalesce(date_format(filename_time, MILLIS_TIME_FORMAT), lit(""))
    record = build_monitoring_record(
        "filename", "size", "topic", "data_time", "arrived_at", now, system
    )
    return files.withColumn("data_time", data_time).withColumns(
        {"topic": lit(monitor_topic), "msg_key": col("topic"), "msg_value": record}
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse ``msg_key`` into columns, with ``is_object`` true if it is one complete JSON object.

    Missing or malformed fields become null.
    """
    fields = ["FileName", "NasPath", "TYPE", "IIIII", "BBB", "OTime", "Lenth"]
    length = col("key.Lenth")
    return with_columns_evaluated_once(
        messages, {"key": parse_json_object("msg_key", fields)}
    ).select(
        *messages.columns,
        isnotnull("key").alias("is_object"),
        col("key.FileName").alias("filename"),
        col("key.NasPath").alias("nas_path"),
        col("key.TYPE").alias("data_type"),
        col("key.IIIII").alias("station"),
        col("key.BBB").alias("tag"),
        parse_timestamp_strict("key.OTime", SECONDS).alias("obs_time"),
        when(regexp_full_match(length, "[0-9]{1,18}"), length.cast("bigint")).alias(
            "byte_count"
        ),
    )
