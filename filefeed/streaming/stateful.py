"""Stateful streaming transformations that also work on batch DataFrames.

There is no watermark by default, so that late data is never dropped. As a result, the state store
retains one small row per key indefinitely.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    current_timestamp,
    expr,
    isnotnull,
    isnull,
    lit,
    md5,
    min_by,
    struct,
    unix_micros,
    upper,
    when,
)

from filefeed.functions.columns import first_matching_label
from filefeed.functions.times import millis_between
from filefeed.operators.filters import filter_hidden
from filefeed.operators.lineage import FETCH, RECEIVE, SEND, of_kind
from filefeed.operators.manifests import FILE_KEY
from filefeed.settings import with_settings

REPORT_KEY = ["data_type", "station", "obs_time"]


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate in update mode, emitting each key only in the first batch that contains it.

    Streaming ``dropDuplicates`` shuffles every duplicate of a key to one task, whereas this
    aggregation combines duplicates map-side. Each batch has a single timestamp that is stable across
    replays, so a key is new as long as its minimum and maximum batch timestamps are equal.
    """
    return (
        stream.withColumn("_batch", current_timestamp())
        .groupBy(*keys)
        .agg(*aggregates, (F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def deduplicate_file_versions(
    listings: DataFrame, watermark_delay: timedelta | None = None
) -> DataFrame:
    """Deduplicate poll listings by file key and ``mtime``.

    Set ``watermark_delay`` to bound the state. A version still listed after that delay is emitted
    again, and listings older than the watermark are dropped.
    """
    version_key = [*FILE_KEY, "mtime"]
    versions = listings.filter("mtime IS NOT NULL").selectExpr(
        *version_key, "polled_at AS seen_at"
    )
    if watermark_delay is None or not versions.isStreaming:
        return deduplicate_stream(
            versions, version_key, F.min("seen_at").alias("seen_at")
        )
    watermarked = versions.withWatermark(
        "seen_at", f"{int(watermark_delay.total_seconds())} seconds"
    )
    return watermarked.dropDuplicatesWithinWatermark(version_key)


def track_file_readiness(listings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Mark non-hidden files ``released`` at the first poll past their minimum age, else ``waiting``."""
    meets_min_age = (unix_micros("polled_at") - unix_micros("mtime")) / 1000 >= col(
        "min_age_ms"
    )
    sort_key = when(
        meets_min_age & isnotnull("size"), struct("polled_at", bitwise_not("size"))
    )
    return (
        with_settings(filter_hidden(listings), feeds, "min_age_ms")
        .groupBy(*FILE_KEY)
        .agg(
            F.min("polled_at").alias("first_seen"),
            min_by(expr("struct(polled_at AS released_at, size)"), sort_key).alias(
                "release"
            ),
        )
        .select(
            *FILE_KEY,
            "first_seen",
            "release.*",
            when(isnull("release"), "waiting").otherwise("released").alias("status"),
        )
    )


def get_latest_reports(parsed_messages: DataFrame) -> DataFrame:
    """Return the latest message for each report, ranked by ``tag`` and then ``sent_at``."""
    version = struct(
        upper(coalesce("tag", lit(""))).alias("tag"),
        "sent_at",
        "message_id",
        md5("msg_value").alias("value_md5"),
    )
    return (
        parsed_messages.filter(
            "data_type != '' AND station != '' AND obs_time IS NOT NULL"
        )
        .select(*REPORT_KEY, version.alias("version"))
        .groupBy(*REPORT_KEY)
        .agg(F.max("version").alias("current"))
        .select(*REPORT_KEY, "current.message_id", "current.tag", "current.value_md5")
    )


def match_sends(events: DataFrame) -> DataFrame:
    """Match each record's start event to its first send, in any read order. Either may be null."""
    is_send = col("kind") == SEND
    start_event = struct(col("event_time").alias("started_at"), "event_id", "feed")
    return (
        of_kind(events, RECEIVE, FETCH, SEND)
        .groupBy("record_id")
        .agg(
            F.min(when(~is_send, start_event)).alias("start"),
            F.min(when(is_send, col("event_time"))).alias("sent_at"),
        )
        .select("record_id", "start.feed", "start.started_at", "sent_at")
    )


def compute_delivery_status(
    matches: DataFrame, now: datetime, deadline: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Add latency and status to started records. Applied on read, as status depends on ``now``."""
    deadline_ms = deadline // timedelta(milliseconds=1)
    status = first_matching_label(
        {
            "on_time": col("latency_ms") <= deadline_ms,
            "slow": col("latency_ms") > deadline_ms,
            "overdue": col("started_at") < lit(now - deadline),
        },
        "pending",
    )
    return (
        matches.filter("started_at IS NOT NULL")
        .withColumn("latency_ms", millis_between("started_at", "sent_at"))
        .withColumn("status", status)
    )
