"""Publish messages to brokers and ingest consumed messages."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from filefeed import payloads
from filefeed.analytics.topics import reconcile_announcements
from filefeed.connectors.clients import Brokers
from filefeed.operators import messages
from filefeed.operators.messages import CORRECTION_TOPIC, MAIN_CLUSTER
from filefeed.operators.rowwise import map_rows, spread
from filefeed.routes import FAILURE, SUCCESS, succeeded
from filefeed.settings import with_settings
from filefeed.sinks.tables import Run
from filefeed.spool import Payload


def publish(run: Run, outbox: str, routed: DataFrame, brokers: Brokers) -> DataFrame:
    """Store routed messages in the ``outbox`` table, then send and return the stored rows.

    The table is partitioned by route and cluster, which separates unsent files and their failure
    reasons from the rest. A restart sends exactly the same messages. Send errors propagate. Once
    all messages are sent, ``OUTBOX_counts`` records the message count per cluster and topic.
    """
    stored = run.store(outbox, routed, ["route", "cluster_name"])
    counts_table = f"{outbox}_counts"
    if not run.has(counts_table):
        sendable = succeeded(stored)
        batch_id = f"{run.name}-{uuid.uuid5(uuid.NAMESPACE_URL, run.path(outbox)).hex}"
        for (cluster,) in sendable.select("cluster_name").distinct().collect():
            records = _load_spilled_values(
                sendable.filter(col("cluster_name") == cluster)
            ).selectExpr(
                "topic", "msg_key AS key", "CAST(msg_value AS binary) AS value"
            )
            brokers.send(records, cluster, batch_id)
        sent_counts = sendable.groupBy("cluster_name", "topic").agg(
            count("*").alias("messages")
        )
        run.store(counts_table, sent_counts)
    return stored


def _load_spilled_values(sendable: DataFrame) -> DataFrame:
    """Load spilled payloads into ``msg_value``. Message size limits are left to the broker."""
    if not payloads.has_spilled_column(sendable):
        return sendable
    loaded = map_rows(
        spread(sendable.filter("spilled IS NOT NULL")),
        lambda spilled: (b"".join(Payload(spilled=spilled).pieces()),),
        ["spilled"],
        "msg_value binary",
    )
    return sendable.filter("spilled IS NULL").unionByName(loaded)


def announce_files(
    run: Run,
    files: DataFrame,
    feeds: DataFrame,
    brokers: Brokers,
    now: datetime,
    correction_topic: str = CORRECTION_TOPIC,
) -> DataFrame:
    """Publish an announcement for each file in a known feed, routed by ``route_messages``."""
    routed = messages.route_messages(
        with_settings(files, feeds, "topic", "structured"), now, correction_topic
    )
    return publish(run, "announcements", routed, brokers)


def report_to_monitoring(
    run: Run,
    files: DataFrame,
    feeds: DataFrame,
    brokers: Brokers,
    now: datetime,
    *,
    system: str = "relay",
    monitor_topic: str = "monitoring",
    shift_hours: int = 8,
) -> DataFrame:
    """Send one status record per file in a known feed. Use ``shift_hours=0`` for backfills."""
    records = messages.build_monitor_records(
        with_settings(files, feeds, "topic"), now, system, monitor_topic, shift_hours
    )
    routed = records.withColumns(
        {"route": lit(SUCCESS), "cluster_name": lit(MAIN_CLUSTER)}
    )
    return publish(run, "status_records", routed, brokers)


def store_parsed_messages(run: Run, consumed: DataFrame) -> DataFrame:
    """Parse message keys and store the deduplicated ``messages``, partitioned by route.

    A key is ``valid`` if it is a JSON object with a non-empty filename. Invalid messages go to the
    ``failure`` partition, the only one that retains the raw key and value.
    """
    parsed = messages.parse_messages(consumed).drop("is_object")
    is_valid = (col("filename") != "").eqNullSafe(True)
    parsed_cols = {
        name: when(is_valid, col(name))
        for name in parsed.columns[len(consumed.columns) :]
    }
    raw_cols = {name: when(~is_valid, col(name)) for name in ("msg_key", "msg_value")}
    route = when(is_valid, SUCCESS).otherwise(FAILURE)
    routed = parsed.withColumns(
        {**parsed_cols, **raw_cols, "valid": is_valid, "route": route}
    )
    return run.store("messages", routed.distinct(), ["route"])


def store_reconciliation(run: Run, events: DataFrame, consumed: DataFrame) -> DataFrame:
    """Store the delivery/announcement reconciliation and the ``unannounced`` paths to replay."""
    reconciliation = run.store(
        "reconciliation", reconcile_announcements(events, consumed)
    )
    run.store(
        "unannounced",
        reconciliation.filter("status = 'unannounced'").select("full_path"),
    )
    return reconciliation
