"""Update tables incrementally by merging in one UTC day at a time.

Each table has a ledger of the rows ingested per day. A load merges only the rows missing from that
day's ledger, so a day's data can arrive in parts, be replayed, or arrive out of order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    isnotnull,
    lit,
    min_by,
    struct,
    to_date,
    unix_micros,
    upper,
    when,
)

from filefeed import payloads
from filefeed.functions import names
from filefeed.operators.manifests import FILE_KEY
from filefeed.operators.reports import select_station_reports
from filefeed.scratch import materialize_and_count
from filefeed.sinks.tables import KeyedTable, Table

_CATALOG_SCHEMA = """
    feed string, path string, filename string, first_seen timestamp, last_seen timestamp,
    sightings bigint, sized_at timestamp, sized_by string, size bigint, mtime timestamp
"""
_REPORT_KEY = ["feed", "station", "obs_time"]
_CURRENT_REPORTS_SCHEMA = """
    feed string, station string, obs_time timestamp, tag string, arrived_at timestamp,
    file_id bigint, md5 string, versions bigint, has_original boolean
"""


def update_catalog(sightings: DataFrame, path: str) -> KeyedTable:
    """Merge poll results into the catalog of all files ever listed.

    ``size`` and ``mtime`` come from the latest poll that reported a size. ``sized_by`` and
    ``sized_at`` record its poller and time.
    """
    size_columns = ["sized_at", "sized_by", "size", "mtime"]
    sort_key = when(isnotnull("size"), struct(-unix_micros("sized_at"), "sized_by"))
    latest = min_by(struct(*size_columns), sort_key)
    aggregates = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
        *(latest[name].alias(name) for name in size_columns),
    ]
    catalog = KeyedTable(sightings.sparkSession, path, FILE_KEY, _CATALOG_SCHEMA)
    dedup_keys = [*FILE_KEY, "sized_at", "sized_by"]
    return _upsert_by_day(
        catalog, _to_catalog_rows(sightings), "sized_at", dedup_keys, aggregates
    )


def update_current_reports(files: DataFrame, path: str) -> KeyedTable:
    """Merge incoming files into the table that holds each report's current version.

    Versions are ranked by correction tag and then arrival time, so a late-arriving original never
    overwrites a correction.
    """
    aggregates = [
        *_max_by_aggregates("tag", "arrived_at", "file_id", "md5"),
        F.sum("versions").alias("versions"),
        bool_or("has_original").alias("has_original"),
    ]
    reports = KeyedTable(files.sparkSession, path, _REPORT_KEY, _CURRENT_REPORTS_SCHEMA)
    return _upsert_by_day(
        reports, _to_report_rows(files), "arrived_at", ["file_id"], aggregates
    )


def _to_catalog_rows(sightings: DataFrame) -> DataFrame:
    timestamps = [
        col("polled_at").alias(name) for name in ("first_seen", "last_seen", "sized_at")
    ]
    poller = col("poller").alias("sized_by")
    count = lit(1).alias("sightings")
    return sightings.select(*FILE_KEY, *timestamps, poller, count, "size", "mtime")


def _to_report_rows(files: DataFrame) -> DataFrame:
    return select_station_reports(files.filter(payloads.is_present(files))).select(
        *_REPORT_KEY,
        upper(names.correction_tag("filename")).alias("tag"),
        "arrived_at",
        "file_id",
        payloads.md5(files),
        lit(1).alias("versions"),
        (~names.is_correction("filename")).alias("has_original"),
    )


def _max_by_aggregates(*columns: str) -> list[Column]:
    """Build aggregates that select ``columns`` from the row that sorts last by those columns."""
    max_row = F.max(struct(*columns))
    return [max_row[name].alias(name) for name in columns]


def _upsert_by_day(
    table: KeyedTable,
    df: DataFrame,
    time_col: str,
    dedup_keys: list[str],
    aggregates: list[Column],
) -> KeyedTable:
    """Deduplicate and merge each day's new rows, in loads named ``DAY``, ``DAY.1`` and so on."""
    ledger = Table(df.sparkSession, f"{table.path}/_ledger", df.schema)
    for load_id in sorted(set(ledger.loads()) - set(table.loads())):
        table.merge(ledger.read([load_id]), load_id, aggregates)
    for (day,) in sorted(
        df.select(to_date(time_col).cast("string")).distinct().collect()
    ):
        start = lit(day).cast("timestamp")
        within_day = (col(time_col) >= start) & (
            col(time_col) < start + lit(timedelta(days=1))
        )
        new_rows = df.filter(within_day).dropDuplicates(dedup_keys)
        load_id = day
        if day_loads := [load for load in ledger.loads() if load.startswith(day)]:
            unseen = new_rows.join(ledger.read(day_loads), dedup_keys, "left_anti")
            (new_rows, count), load_id = (
                materialize_and_count(unseen),
                f"{day}.{len(day_loads)}",
            )
            if not count:
                continue
        table.merge(ledger.append(new_rows, load_id), load_id, aggregates)
    return table
