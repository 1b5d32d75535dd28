"""Streaming jobs over topic messages: the latest message per station report, and throughput."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, window
from pyspark.sql.streaming import StreamingQuery

from filefeed.analytics.topics import TOPIC_KEY
from filefeed.functions.columns import byte_length, total
from filefeed.operators.messages import parse_messages
from filefeed.scratch import materialize
from filefeed.sinks.tables import KeyedTable, Run, Table
from filefeed.streaming.runner import for_each_batch, merge_stream, upsert_stream
from filefeed.streaming.stateful import (
    REPORT_KEY,
    get_latest_reports,
    deduplicate_stream,
)

_REPORTS_SCHEMA = """
    data_type string, station string, obs_time timestamp, message_id bigint, tag string,
    value_md5 string
"""
_WINDOW_KEY = [*TOPIC_KEY, "window_start"]
_WINDOWS_SCHEMA = """
    cluster_name string, topic string, window_start timestamp, messages bigint, notices bigint,
    value_bytes bigint
"""


class ReportTracker:
    """Upserts the latest ``reports`` and quarantines messages whose key is not a JSON object."""

    def __init__(self, spark: SparkSession, folder: str):
        self.reports = KeyedTable(
            spark, f"{folder}/reports", REPORT_KEY, _REPORTS_SCHEMA
        )
        self.quarantine = Table(spark, f"{folder}/quarantine")
        self._set_aside_ids = KeyedTable(
            spark, f"{folder}/quarantined_ids", ["message_id"], "message_id bigint"
        )

    def start(
        self, messages: DataFrame, interval: timedelta | None = None
    ) -> list[StreamingQuery]:
        parsed = parse_messages(messages)
        malformed = parsed.filter("NOT is_object").select(*messages.columns)
        return [
            upsert_stream(get_latest_reports(parsed), self.reports, interval),
            for_each_batch(malformed, self.quarantine.path, self._set_aside, interval),
        ]

    def _set_aside(self, run: Run, batch: DataFrame) -> None:
        """Quarantine each message once. Deduplication state stores only ids, never values."""
        malformed = materialize(batch.dropDuplicates(["message_id"]))
        unseen = malformed.join(
            self._set_aside_ids.read(malformed), "message_id", "left_anti"
        )
        self._set_aside_ids.upsert(self.quarantine.append(unseen, run.name), run.name)


class ThroughputMeter:
    """Aggregates distinct message counts and bytes into 1-hour ``windows`` with a 15-minute slide."""

    def __init__(self, spark: SparkSession, folder: str):
        self.windows = KeyedTable(
            spark, f"{folder}/windows", _WINDOW_KEY, _WINDOWS_SCHEMA
        )

    def start(
        self, messages: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        size = F.max(byte_length("msg_value")).alias("value_bytes")
        increments = deduplicate_stream(
            messages, ["message_id", *TOPIC_KEY, "sent_at"], size
        ).select(
            *TOPIC_KEY,
            window("sent_at", "1 hour", "15 minutes")["start"].alias("window_start"),
            lit(1).alias("messages"),
            isnull("value_bytes").cast("int").alias("notices"),
            "value_bytes",
        )
        sums = [
            total(name).alias(name) for name in ("messages", "notices", "value_bytes")
        ]
        return merge_stream(increments, self.windows, sums, interval)
