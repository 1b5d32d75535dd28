"""HTTP queries, with responses simulated by the ``remote_sites`` and ``remote_entries`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from filefeed.connectors.snapshot import SnapshotHttpClient
from filefeed.plans import web
from filefeed.queries.common import new_run, read_tables
from filefeed.settings import with_settings


def http_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response status and body for each GET request."""
    requests, sites, entries = read_tables(
        spark, data_dir, "http_requests", "remote_sites", "remote_entries"
    )
    return web.fetch_urls(
        new_run(spark, "lookups"), SnapshotHttpClient(sites, entries), requests
    )


def http_send(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each form POST, JSON POST and JSON PUT, and return its request body and outcome."""
    requests, sites = read_tables(spark, data_dir, "http_requests", "remote_sites")
    responses = web.send_requests(
        new_run(spark, "calls"), SnapshotHttpClient(sites), requests
    )
    return responses.selectExpr(
        "call_id", "method", "content_type", "text AS entity", "status", "route"
    )


HTTP_SEND_SQL = """
WITH calls AS (
    SELECT DISTINCT call_id, upper(method) AS verb,
        coalesce(verb = 'POST' AND body_kind = 'form', false) AS is_form,
        array_to_string([
            url_encode(p.name) || '=' || url_encode(p.value)
            FOR p IN params IF p.name IS NOT NULL AND p.value IS NOT NULL
        ], '&').replace('%20', '+').replace('%2A', '*').replace('~', '%7E') AS form,
        nullif(IF(is_form, form, body), '') AS entity,
        EXISTS (FROM remote_sites WHERE online AND starts_with(url, 'http://' || host || '/'))
            AS answered
    FROM http_requests WHERE verb IN ('POST', 'PUT')
)
SELECT call_id, verb AS method,
    CASE WHEN entity IS NULL THEN NULL WHEN is_form THEN 'application/x-www-form-urlencoded'
        ELSE 'application/json' END AS content_type,
    entity, IF(answered, 200, NULL) AS status, IF(answered, 'success', 'failure') AS route
FROM calls
"""


def http_post_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """POST each file to its feed's endpoint, and return the file metadata the receiver decoded."""
    files, feeds, sites = read_tables(
        spark, data_dir, "feed_files", "feeds", "remote_sites"
    )
    endpoints = feeds.selectExpr(
        "feed", "'http://' || upload_host || '/upload' AS url"
    ).dropna()
    uploads = with_settings(files, endpoints, "url")
    responses = web.post_files(
        new_run(spark, "posting"), SnapshotHttpClient(sites), uploads
    )
    decoded = from_json(
        col("reply").cast("string"),
        "field_name string, filename string, size bigint, md5 string",
    )
    return responses.withColumn("decoded", decoded).select(
        "file_id", "url", "route", "decoded.*"
    )


HTTP_POST_FILES_SQL = """
SELECT file_id, 'http://' || upload_host || '/upload' AS url,
    CASE WHEN content IS NULL THEN 'not.found' WHEN online THEN 'success'
        ELSE 'comms.failure' END AS route,
    IF(route = 'success', 'files', NULL) AS field_name,
    IF(route = 'success', filename, NULL) AS filename,
    IF(route = 'success', octet_length(content), NULL) AS size,
    IF(route = 'success', md5(content), NULL) AS md5
FROM feed_files JOIN feeds USING (feed) LEFT JOIN remote_sites ON host = upload_host
WHERE upload_host IS NOT NULL
"""
