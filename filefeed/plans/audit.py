"""Record lineage events from different jobs in a shared audit table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from filefeed.connectors.clients import SiteClient
from filefeed.functions.paths import file_uri
from filefeed.operators.compression import was_converted
from filefeed.operators.lineage import (
    FETCH,
    MODIFY,
    RECEIVE,
    ROUTE,
    SEND,
    lineage_events,
)
from filefeed.plans.compression import decompress_by_mime
from filefeed.plans.remote import fetch_requested
from filefeed.routes import NOT_FOUND, PERMISSION_DENIED, succeeded
from filefeed.sinks.tables import Run, Table

_ORIGIN_COLUMNS = ["origin", "origin_id"]


def audit_decompression(
    run: Run, audit_table: Table, files: DataFrame, source_root: str, target_root: str
) -> None:
    """Decompress files by MIME type and log their receive, modify and send events."""

    def build_uri(root: str):
        return file_uri(lit(f"{root}/"), "feed", lit("/"), "filename")

    incoming = files.withColumns(
        {
            "origin": lit("packed"),
            "origin_id": col("pack_id"),
            "source": build_uri(source_root),
        }
    )
    records = decompress_by_mime(run, incoming)
    size = col("size")
    duration_ms = col("duration_ms")
    decompressed = records.filter(was_converted())
    events = [
        lineage_events(
            records, _ORIGIN_COLUMNS, RECEIVE, uri=col("source"), size=col("size_in")
        ),
        lineage_events(
            decompressed, _ORIGIN_COLUMNS, MODIFY, size=size, duration_ms=duration_ms
        ),
        lineage_events(
            succeeded(records),
            _ORIGIN_COLUMNS,
            SEND,
            uri=build_uri(target_root),
            size=size,
        ),
    ]
    audit_table.append(
        reduce(DataFrame.unionByName, events), f"decompression-{run.name}"
    )


def audit_fetch(
    run: Run,
    audit_table: Table,
    client: SiteClient,
    requests: DataFrame,
    sites: DataFrame,
) -> None:
    """Fetch the requested files and log each success, not-found and permission-denied result.

    Requests to an unreachable site produce no event.
    """
    records = fetch_requested(run, client, requests, sites).withColumns(
        {"origin": lit("request"), "origin_id": col("request_id")}
    )
    event_fields = {name: col(name) for name in ("uri", "size", "duration_ms")}
    fetch_events = lineage_events(
        succeeded(records), _ORIGIN_COLUMNS, FETCH, **event_fields
    )
    rejected = records.filter(col("route").isin(NOT_FOUND, PERMISSION_DENIED))
    route_events = lineage_events(rejected, _ORIGIN_COLUMNS, ROUTE, route=col("route"))
    audit_table.append(fetch_events.unionByName(route_events), f"fetch-{run.name}")
