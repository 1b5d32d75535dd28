"""Metrics for consumed topic messages and their reconciliation against deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    nullif,
    sha2,
    substr,
    unhex,
)

from filefeed.functions.columns import byte_length, first_matching_label, total
from filefeed.operators.lineage import SEND, of_kind
from filefeed.operators.messages import parse_messages

TOPIC_KEY = ["cluster_name", "topic"]

_FILE_SCHEME = "file:"


def message_counts(messages: DataFrame) -> DataFrame:
    """Count messages, notices and bytes per cluster and topic.

    Duplicate keys count as producer retries.
    """
    key_digest = unhex(sha2(nullif("msg_key", lit("")), 256))
    return (
        messages.select(
            "message_id",
            *TOPIC_KEY,
            key_digest.alias("key"),
            byte_length("msg_value").alias("value_bytes"),
        )
        .distinct()
        .groupBy(*TOPIC_KEY)
        .agg(
            count("*").alias("messages"),
            count_if(isnull("value_bytes")).alias("notices"),
            total("value_bytes").alias("value_bytes"),
            (count("key") - count_distinct("key")).alias("retries"),
        )
    )


def reconcile_announcements(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile delivery and announcement counts for each delivered or announced path."""
    deliveries = (
        of_kind(events, SEND)
        .filter(col("uri").startswith(_FILE_SCHEME))
        .select(
            substr("uri", lit(len(_FILE_SCHEME) + 1)).alias("full_path"), "event_id"
        )
    )
    announcements = (
        parse_messages(messages)
        .filter("nas_path != '' AND filename != ''")
        .select(concat_ws("/", "nas_path", "filename").alias("full_path"), "message_id")
    )
    status = first_matching_label(
        {
            "unannounced": col("announcements") == 0,
            "undelivered": col("deliveries") == 0,
            "repeated": col("announcements") > col("deliveries"),
        },
        "matched",
    )
    return (
        deliveries.unionByName(announcements, allowMissingColumns=True)
        .distinct()
        .groupBy("full_path")
        .agg(
            count("event_id").alias("deliveries"),
            count("message_id").alias("announcements"),
        )
        .withColumn("status", status)
    )
