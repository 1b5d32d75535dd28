"""End-to-end remote pipeline: fetch files, post them, then keep, move or delete the sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, sha2, struct, to_json

from filefeed import payloads
from filefeed.connectors.clients import HttpClient, SiteClient
from filefeed.plans.remote import fetch_requested
from filefeed.plans.remote_completion import (
    BLOCKED,
    DELETED,
    KEPT,
    MOVED,
    complete_sources,
)
from filefeed.plans.web import post_files
from filefeed.routes import (
    COMMS_FAILURE,
    NOT_FOUND,
    PERMISSION_DENIED,
    SUCCESS,
    succeeded,
)
from filefeed.scratch import materialize
from filefeed.sinks.tables import Run

_ROUTE_COUNTS = {
    "fetched": SUCCESS,
    "not_found": NOT_FOUND,
    "denied": PERMISSION_DENIED,
    "comms_failures": COMMS_FAILURE,
}


def forward_files(
    run: Run,
    site_client: SiteClient,
    http_client: HttpClient,
    url: str,
    requests: DataFrame,
    sites: DataFrame,
    entries: DataFrame | None = None,
) -> DataFrame:
    """Post each requested file to ``url`` once, then keep, move or delete the source file.

    A source is modified only after its successful post is recorded. ``entries`` is the remote
    listing, as in ``complete_sources``. Returns the stored ``accounts``: a per-site summary of
    requests by route, files accepted by the endpoint, and completion actions.
    """
    file_id = sha2(to_json(struct("host", "remote_path", "version")), 256)
    attempts = fetch_requested(run.step("fetching"), site_client, requests, sites)
    fetched = succeeded(attempts).withColumn("file_id", file_id)
    first_requests = fetched.groupBy("file_id").agg(
        F.min("request_id").alias("request_id")
    )
    files = fetched.join(materialize(first_requests.select("request_id")), "request_id")
    uploads = files.select(
        "file_id",
        "filename",
        *payloads.get_payload_columns(files),
        lit(url).alias("url"),
    )
    posted = succeeded(post_files(run.step("posting"), http_client, uploads)).select(
        "file_id"
    )
    completions = complete_sources(
        run, site_client, fetched.join(posted, "file_id"), entries
    )

    route_aggs = [count("*").alias("requests"), *_counts("route", _ROUTE_COUNTS)]
    action_aggs = _counts(
        "action", {name: name for name in (KEPT, MOVED, DELETED, BLOCKED)}
    )
    file_aggs = (
        count("*").alias("files"),
        F.sum("size").alias("file_bytes"),
        F.sum(payloads.crc32(files)).alias("crc_sum"),
    )
    site_summary = (
        sites.select("host")
        .join(attempts.groupBy("host").agg(*route_aggs), "host", "left")
        .join(
            files.join(posted, "file_id").groupBy("host").agg(*file_aggs),
            "host",
            "left",
        )
        .join(completions.groupBy("host").agg(*action_aggs), "host", "left")
    )
    return run.store("accounts", site_summary.fillna(0))


def _counts(column: str, values_by_alias: dict[str, str]) -> list[Column]:
    return [
        count_if(col(column) == value).alias(name)
        for name, value in values_by_alias.items()
    ]
