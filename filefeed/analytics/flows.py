"""Audit log analytics for past runs: retries, backlog, durations and record lineage."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_trunc,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from filefeed.functions.times import HOUR, millis_between, timestamp_sequence
from filefeed.operators.joins import join_summary
from filefeed.operators.lineage import FETCH, RECEIVE, ROUTE, SEND, of_kind
from filefeed.operators.ordering import first_row_per_group, with_preceding_aggregates
from filefeed.scratch import materialize, materialize_and_count

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _event_order_key() -> Column:
    """Return the sort key for audit log events."""
    return struct("event_time", "event_id")


def get_start_events(events: DataFrame) -> DataFrame:
    """Return the first receive or fetch event for each record."""
    return first_row_per_group(
        of_kind(events, RECEIVE, FETCH), ["record_id"], "event_time", "event_id"
    )


def retry_outcomes(events: DataFrame) -> DataFrame:
    """Aggregate failures, recoveries and recovery time by feed and first failure route.

    A record counts as recovered if it was sent after its last failure.
    """
    failed_records = (
        of_kind(events, ROUTE)
        .select("record_id", "event_time", "event_id", "feed", "route")
        .distinct()
        .groupBy("record_id")
        .agg(
            F.min(struct("event_time", "event_id", "feed", "route")).alias("first"),
            F.max(_event_order_key()).alias("last"),
            count("*").alias("failures"),
        )
    )
    recoveries = (
        join_summary(of_kind(events, SEND), failed_records, ["record_id"])
        .filter(_event_order_key() > col("last"))
        .groupBy("record_id")
        .agg(
            F.min(millis_between("first.event_time", "event_time")).alias("recovery_ms")
        )
    )
    return (
        failed_records.join(recoveries, "record_id", "left")
        .groupBy(
            col("first.feed").alias("feed"),
            coalesce("first.route", lit("unknown")).alias("first_route"),
        )
        .agg(
            count("*").alias("records"),
            count("recovery_ms").alias("recovered"),
            F.sum("failures").alias("failures"),
            F.max("failures").alias("most_failures"),
            avg("recovery_ms").alias("mean_recovery_ms"),
        )
    )


def compute_feed_backlog(
    events: DataFrame, first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Count records started, finished and in flight at the end of the hour, per feed and hour."""
    sends = (
        of_kind(events, SEND)
        .groupBy("record_id")
        .agg(F.min("event_time").alias("sent_at"))
    )
    finished_at = when(isnotnull("sent_at"), greatest("sent_at", "event_time"))
    deltas = array(
        struct(col("event_time").alias("time"), lit(1).alias("step")),
        struct(finished_at.alias("time"), lit(-1).alias("step")),
    )
    # Bucket all earlier events into the hour before first_hour to form the opening balance.
    opening_hour = first_hour - HOUR
    hour = greatest(date_trunc("hour", "time"), lit(opening_hour))
    hourly = materialize(
        get_start_events(events)
        .join(sends, "record_id", "left")
        .select("feed", "size", inline(deltas))
        .filter("time IS NOT NULL")
        .groupBy("feed", hour.alias("hour_start"))
        .agg(
            count_if(col("step") > 0).alias("started"),
            count_if(col("step") < 0).alias("finished"),
            F.sum(col("step") * col("size")).alias("net_bytes"),
        )
    )
    cumulative_window = Window.partitionBy("feed").orderBy("hour_start")
    return (
        hourly.select("feed")
        .distinct()
        .withColumn(
            "hour_start", explode(timestamp_sequence(opening_hour, last_hour, 60))
        )
        .join(hourly, ["feed", "hour_start"], "left")
        .fillna(0)
        .withColumns(
            {
                "in_flight": F.sum(col("started") - col("finished")).over(
                    cumulative_window
                ),
                "in_flight_bytes": F.sum("net_bytes").over(cumulative_window),
            }
        )
        .filter(col("hour_start") >= lit(first_hour))
        .drop("net_bytes")
    )


def compute_step_durations(events: DataFrame) -> DataFrame:
    """Compute approximate median and tail durations per feed and event kind."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = percentile_approx(
        "duration_ms", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        events.select("event_id", "feed", "kind", "duration_ms")
        .filter("duration_ms IS NOT NULL")
        .distinct()
        .groupBy("feed", "kind")
        .agg(
            count("*").alias("events"),
            F.max("duration_ms").alias("max_ms"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def trace_record_lineage(events: DataFrame) -> DataFrame:
    """Return each started record's parent and origin, with hops and time since the origin."""
    starts = materialize(
        get_start_events(events).select(
            "record_id", "uri", _event_order_key().alias("start")
        )
    )
    parents = materialize(_find_parents(starts, of_kind(events, SEND)))
    origins = starts.toDF("origin_id", "origin_uri", "first_start")
    return (
        starts.join(parents, "record_id", "left")
        .join(_find_root_ancestors(parents), "record_id", "left")
        .withColumn("origin_id", coalesce("ancestor_id", "record_id"))
        .join(origins, "origin_id")
        .select(
            "record_id",
            "parent_id",
            "origin_id",
            "origin_uri",
            zeroifnull("hops").alias("hops"),
            millis_between("first_start.event_time", "start.event_time").alias(
                "elapsed_ms"
            ),
        )
    )


def _find_parents(starts: DataFrame, sends: DataFrame) -> DataFrame:
    """As-of join each start to the latest prior send to its URI by a record that started earlier.

    Sends and starts are unioned into one timeline per URI, with each send placed where it becomes
    eligible. A running maximum then finds the match without generating every send/start pair.
    """
    send_rows = sends.join(starts.drop("uri"), "record_id").select(
        "uri",
        greatest(_event_order_key(), "start").alias("moment"),
        struct("event_time", "event_id", "record_id").alias("send"),
    )
    start_rows = starts.select("uri", col("start").alias("moment"), "record_id")
    timeline = send_rows.unionByName(start_rows, allowMissingColumns=True).filter(
        "uri IS NOT NULL"
    )
    # Start rows have a null send, which sorts first, so a record never matches its own send.
    matched = with_preceding_aggregates(
        timeline, ["uri"], ["moment", "send"], maxima={"last_send": "send"}
    )
    return matched.select(
        "record_id", col("last_send.record_id").alias("parent_id")
    ).dropna()


def _find_root_ancestors(parents: DataFrame) -> DataFrame:
    """Find root ancestors by pointer doubling: a chain of n hops takes log2(n) joins."""
    unresolved = parents.selectExpr(
        "record_id", "parent_id AS ancestor_id", "1 AS hops", "false AS done"
    )
    resolved = []
    while True:
        ancestor_links = reduce(DataFrame.unionByName, [unresolved, *resolved]).toDF(
            "ancestor_id", "next_id", "next_hops", "next_done"
        )
        updated = unresolved.join(ancestor_links, "ancestor_id", "left").selectExpr(
            "record_id",
            "coalesce(next_id, ancestor_id) AS ancestor_id",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_done, true) AS done",
        )
        materialized, unresolved_count = materialize_and_count(updated, ~col("done"))
        resolved.append(materialized.filter("done"))
        if not unresolved_count:
            return reduce(DataFrame.unionByName, resolved).drop("done")
        unresolved = materialized.filter("NOT done")
