"""Queries that write and read the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filefeed.analytics import flows
from filefeed.functions.times import start_of_hour
from filefeed.plans.audit import audit_decompression, audit_fetch
from filefeed.queries import sql_parts as sql
from filefeed.queries.common import NOW, START, new_run, read_table, read_tables
from filefeed.queries.remote import create_snapshot_client
from filefeed.sinks.arrival_log import append_arrivals, read_arrivals


def lineage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit table after one decompression run and one fetch run."""
    packed_files, requests = read_tables(
        spark, data_dir, "packed_files", "fetch_requests"
    )
    client, sites = create_snapshot_client(spark, data_dir)
    run = new_run(spark, "audit")
    audit_table = run.table("events")
    audit_decompression(
        run.step("decompression"), audit_table, packed_files, "/in", "/out"
    )
    audit_fetch(run.step("fetch"), audit_table, client, requests, sites)
    return audit_table.read().drop("event_time")


def arrival_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a text line per arriving file to a new arrival log, and read the log back."""
    log_path = new_run(spark, "arrivals").path("log")
    append_arrivals(read_table(spark, data_dir, "feed_files"), log_path)
    return read_arrivals(spark, log_path)


ARRIVAL_LOG_SQL = r"""
SELECT full_path || ',' || arrived_ms AS line, full_path, arrived_ms
FROM (SELECT absolute_path || filename AS full_path, epoch_ms(arrived_at) AS arrived_ms
    FROM feed_files)
WHERE NOT regexp_matches(full_path, '[\r\n]')
"""


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recovery counts and mean recovery time per feed and failure type."""
    return flows.retry_outcomes(read_table(spark, data_dir, "flow_events"))


RETRY_OUTCOMES_SQL = """
WITH log AS (
    SELECT *, row_number() OVER (ORDER BY event_time, event_id) AS place
    FROM (SELECT DISTINCT * FROM flow_events)
), troubled AS (
    SELECT record_id, arg_min(feed, place) AS feed, min(event_time) AS failed_at,
        arg_min(coalesce(route, 'unknown'), place) AS first_route, max(place) AS last_place,
        count(*) AS routes
    FROM log WHERE kind = 'ROUTE' GROUP BY record_id
), followed AS (
    SELECT *, (
        SELECT min(event_time) FROM log
        WHERE kind = 'SEND' AND log.record_id = t.record_id AND place > last_place
    ) AS sent_at FROM troubled t
)
SELECT feed, first_route, count(*) AS records, count(sent_at) AS recovered,
    sum(routes)::BIGINT AS failures, max(routes) AS most_failures,
    avg(epoch_ms(sent_at) - epoch_ms(failed_at)) AS mean_recovery_ms
FROM followed GROUP BY ALL
"""


def feed_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count started, finished and in-flight records per feed and hour."""
    return flows.compute_feed_backlog(
        read_table(spark, data_dir, "flow_events"), START, start_of_hour(NOW)
    )


FEED_BACKLOG_SQL = f"""
WITH lives AS (
    SELECT feed, size, date_trunc('hour', event_time) AS began,
        date_trunc('hour', IF(sent_at < event_time, event_time, sent_at)) AS ended,
        unnest(generate_series({sql.START_SQL}, {sql.THIS_HOUR_SQL}, INTERVAL 1 HOUR)) AS hour_start
    FROM {sql.RECORD_STARTS} LEFT JOIN (
        SELECT record_id, min(event_time) AS sent_at FROM flow_events WHERE kind = 'SEND' GROUP BY 1
    ) USING (record_id)
)
SELECT feed, hour_start, count(*) FILTER (began = hour_start) AS started,
    count(*) FILTER (ended = hour_start) AS finished, count(*) FILTER (flying) AS in_flight,
    coalesce(sum(size) FILTER (flying), 0)::BIGINT AS in_flight_bytes
FROM (SELECT *, began <= hour_start AND coalesce(ended > hour_start, true) AS flying FROM lives)
GROUP BY ALL
"""


def trace_relays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each record's lineage through all relay hops back to its origin."""
    return flows.trace_record_lineage(read_table(spark, data_dir, "flow_events"))


TRACE_RELAYS_SQL = f"""
WITH RECURSIVE starts AS {sql.RECORD_STARTS}, parents AS (
    SELECT child.record_id, send.record_id AS parent_id
    FROM starts child
    JOIN flow_events send ON send.kind = 'SEND' AND send.uri = child.uri
    JOIN starts sender ON sender.record_id = send.record_id
    WHERE (send.event_time, send.event_id) < (child.event_time, child.event_id)
        AND (sender.event_time, sender.event_id) < (child.event_time, child.event_id)
    QUALIFY row_number()
        OVER (PARTITION BY child.record_id ORDER BY send.event_time DESC, send.event_id DESC) = 1
), traced AS (
    SELECT record_id, NULL::BIGINT AS parent_id, record_id AS origin_id, uri AS origin_uri,
        0 AS hops, event_time AS entered_at
    FROM starts ANTI JOIN parents USING (record_id)
    UNION ALL
    SELECT p.record_id, p.parent_id, origin_id, origin_uri, hops + 1, entered_at
    FROM traced t JOIN parents p ON p.parent_id = t.record_id
)
SELECT record_id, parent_id, origin_id, origin_uri, hops,
    epoch_ms(event_time) - epoch_ms(entered_at) AS elapsed_ms
FROM traced JOIN starts USING (record_id)
"""
