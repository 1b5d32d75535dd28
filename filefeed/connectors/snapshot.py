"""Clients backed by a stored snapshot of the servers, for dry runs and replays.

``sites`` has one row per server and ``entries`` has one per file, folder or link. Requests are
served by joining against these tables, so a snapshot can scale to the full size of the servers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_trunc,
    isnull,
    lit,
    nullif,
    regexp_extract,
    when,
)

from filefeed import payloads
from filefeed.connectors.clients import LOGIN_KEY
from filefeed.functions.columns import first_matching_label
from filefeed.functions.messages import json_object
from filefeed.functions.web import MULTIPART_CONTENT_TYPE, parse_multipart
from filefeed.operators.joins import counted_side
from filefeed.routes import COMMS_FAILURE, NOT_FOUND, PERMISSION_DENIED, SUCCESS
from filefeed.scratch import materialize
from filefeed.settings import broadcast_if_small
from filefeed.sinks.files import write_files

_UNREACHABLE_ERROR = "the site cannot be reached"


def _with_online_flag(
    df: DataFrame, sites: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Add ``_online``: true if the row matches an online site on ``join_keys``, otherwise null."""
    online_sites = sites.filter("online").select(
        *join_keys, col("online").alias("_online")
    )
    return df.join(online_sites, join_keys, "left")


def _with_file_content(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``_found`` and ``content``, which is null if the site's login lacks read permission.

    A semi join filters to the requested files first, to avoid shuffling other files' content.
    """
    join_keys = ["host", "remote_path"]
    files = entries.filter("kind = 'file'").select(
        "host",
        concat("parent", "name").alias("remote_path"),
        lit(True).alias("_found"),
        when(col("readable"), col("content")).alias("content"),
    )
    requested_keys, _ = counted_side(requests.select(*join_keys))
    return requests.join(
        files.join(requested_keys, join_keys, "left_semi"), join_keys, "left"
    )


class SnapshotSiteClient:
    """A ``SiteClient`` over a read-only snapshot. Uploads are written to ``upload_root/HOST``."""

    levels_per_pass = 4

    def __init__(
        self, sites: DataFrame, entries: DataFrame, upload_root: str | None = None
    ):
        self._sites = broadcast_if_small(sites)
        self._entries = entries
        self._upload_root = upload_root
        self._ways: dict[bool, DataFrame] = {}

    def probe(self, sites: DataFrame) -> DataFrame:
        error = when(isnull("_online"), _UNREACHABLE_ERROR).alias("error")
        return _with_online_flag(sites, self._sites, LOGIN_KEY).select(
            *sites.columns, error
        )

    def subfolders(self, folders: DataFrame, follow_links: bool) -> DataFrame:
        # A traversal calls this at every level, so materialize the folder-to-subfolder edges once.
        if follow_links not in self._ways:
            self._ways[follow_links] = materialize(
                self._find_ways(follow_links), lasting=True
            )
        return folders.join(self._ways[follow_links], ["host", "folder"])

    def entries(self, folders: DataFrame) -> DataFrame:
        metadata_cols = [
            "name",
            "kind",
            "size",
            "mtime",
            "owner_name",
            "group_name",
            "permissions",
        ]
        listing = self._entries.select(
            "host", col("parent").alias("folder"), *metadata_cols
        )
        return folders.join(listing, ["host", "folder"])

    def fetch(self, requests: DataFrame) -> DataFrame:
        error_rules = [
            (COMMS_FAILURE, _UNREACHABLE_ERROR, isnull("_online")),
            (NOT_FOUND, "there is no such file", isnull("_found")),
            (PERMISSION_DENIED, "the file may not be read", isnull("content")),
        ]
        return _with_file_content(
            _with_online_flag(requests, self._sites, LOGIN_KEY), self._entries
        ).select(
            *requests.columns,
            when(col("_online"), col("content")).alias("content"),
            lit(None).cast("string").alias("version"),
            first_matching_label(
                {route: cond for route, _, cond in error_rules}, SUCCESS
            ).alias("route"),
            first_matching_label({error: cond for _, error, cond in error_rules}).alias(
                "error"
            ),
            lit(None).cast("bigint").alias("duration_ms"),
        )

    def upload(self, files: DataFrame) -> DataFrame:
        if self._upload_root is None:
            raise ValueError("uploads to a snapshot need an upload_root")
        with_target = files.withColumn("target", concat("host", "remote_path"))
        mtime = date_trunc("second", "mtime")
        write_results = write_files(
            with_target, self._upload_root, mtime=mtime, mode=col("mode")
        )
        warning = when(col("written_mtime") != mtime, "the time could not be set")
        passthrough_cols = files.drop(*payloads.COLUMNS).columns
        return write_results.select(
            *passthrough_cols, "error", warning.alias("warning")
        )

    def move(self, moves: DataFrame) -> DataFrame:
        return self.probe(moves)

    def delete(self, files: DataFrame) -> DataFrame:
        return self.probe(files)

    def _find_ways(self, follow_links: bool) -> DataFrame:
        def build_edges(entries: DataFrame, *path_cols: str) -> DataFrame:
            subfolder = concat(*path_cols, lit("/")).alias("subfolder")
            return entries.select(
                "host", col("parent").alias("folder"), "name", subfolder
            )

        dir_edges = build_edges(
            self._entries.filter("kind = 'dir' AND readable"), "parent", "name"
        )
        if not follow_links:
            return dir_edges
        link_edges = build_edges(self._entries.filter("kind = 'link'"), "link_target")
        return dir_edges.unionByName(
            link_edges.join(dir_edges, ["host", "subfolder"], "left_semi")
        )


class SnapshotHttpClient:
    """An ``HttpClient`` that simulates online sites serving their files and accepting any payload.

    Multipart uploads get a JSON response describing the file decoded from the request.
    """

    def __init__(self, sites: DataFrame, entries: DataFrame | None = None):
        self._sites = broadcast_if_small(sites)
        self._entries = entries

    def get(self, requests: DataFrame) -> DataFrame:
        if self._entries is None:
            raise ValueError("answering GET requests needs the snapshot's entries")
        path = regexp_extract("url", r"\Ahttp://[^/]*(/[^?]*)", 1)
        status = when(isnull("_found"), 404).when(isnull("content"), 403).otherwise(200)
        with_path = self._addressed(requests).withColumn("remote_path", path)
        with_content = _with_file_content(with_path, self._entries)
        return with_content.select(
            *requests.columns, *self._answer(status, col("content"))
        )

    def send(self, requests: DataFrame) -> DataFrame:
        is_upload = col("content_type").startswith(MULTIPART_CONTENT_TYPE)
        decoded = self._addressed(requests).withColumn(
            "_part", when(is_upload, parse_multipart("content_type", "entity"))
        )
        decoded = decoded.withColumn("content", col("_part.content"))
        response_body = json_object(
            {
                "field_name": col("_part.field_name"),
                "filename": col("_part.filename"),
                "size": payloads.size(requests),
                "md5": payloads.md5(requests),
            }
        )
        response_cols = self._answer(lit(200), response_body.cast("binary"))
        return decoded.select(*requests.drop("entity").columns, *response_cols)

    def _addressed(self, requests: DataFrame) -> DataFrame:
        return _with_online_flag(
            requests.withColumn("host", _extract_host(col("url"))),
            self._sites,
            ["host"],
        )

    @staticmethod
    def _answer(status: Column, body: Column) -> list[Column]:
        return [
            when(col("_online"), status).alias("status"),
            when(col("_online"), body).alias("reply"),
            when(isnull("_online"), _UNREACHABLE_ERROR).alias("error"),
        ]


def create_stub_endpoint(spark: SparkSession, url: str) -> SnapshotHttpClient:
    """Create a stub client for the single endpoint at ``url``."""
    site = spark.range(1).select(
        _extract_host(lit(url)).alias("host"), lit(True).alias("online")
    )
    return SnapshotHttpClient(site)


def _extract_host(url: Column) -> Column:
    return nullif(regexp_extract(url, r"\Ahttp://([^/]*)/", 1), lit(""))
