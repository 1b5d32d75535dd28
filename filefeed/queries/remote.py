"""Queries on remote sites, simulated by the ``remote_sites`` and ``remote_entries`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filefeed import payloads
from filefeed.analytics.listings import compute_folder_usage
from filefeed.connectors.snapshot import SnapshotSiteClient, create_stub_endpoint
from filefeed.operators.manifests import lookup_files
from filefeed.plans import remote, remote_completion, remote_upload
from filefeed.plans.forwarding import forward_files
from filefeed.queries import sql_parts as sql
from filefeed.queries.common import new_run, read_table, read_tables
from filefeed.settings import broadcast_if_small
from filefeed.sources.remote import ListOptions, with_remote_path

_FETCHES_SQL = """(
    SELECT r.*, s.home_dir, e.entry_id, e.parent, e.name, e.content,
        CASE WHEN s.host IS NULL THEN 'comms.failure' WHEN e.host IS NULL THEN 'not.found'
            WHEN NOT readable OR content IS NULL THEN 'permission.denied'
            ELSE 'success' END AS route
    FROM (SELECT DISTINCT * FROM fetch_requests) r
    LEFT JOIN (FROM remote_sites WHERE online) s
        ON s.host = r.host AND s.port = r.port AND s.login = r.login
    LEFT JOIN (FROM remote_entries WHERE kind = 'file') e ON e.host = r.host
        AND parent || name = IF(remote_file LIKE '/%', remote_file, home_dir || remote_file)
)"""


def create_snapshot_client(
    spark: SparkSession, data_dir: str, upload_root: str | None = None
) -> tuple[SnapshotSiteClient, DataFrame]:
    """Return a client backed by the snapshot tables, along with the sites DataFrame."""
    sites, entries = read_tables(spark, data_dir, "remote_sites", "remote_entries")
    return SnapshotSiteClient(sites, entries, upload_root), sites


def ftp_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-hidden files under each site's home directory, in batches of 5000 per host."""
    listing = remote.list_sites(
        new_run(spark, "listing"), *create_snapshot_client(spark, data_dir)
    )
    meta_cols = [
        "depth",
        "size",
        "mtime",
        "owner_name",
        "group_name",
        "permissions",
        "batch_no",
    ]
    return listing.selectExpr("host", "remote_path AS full_path", *meta_cols)


FTP_LIST_SQL = """
WITH RECURSIVE entered AS (
    SELECT host, home_dir AS parent, 0 AS depth FROM remote_sites WHERE online
    UNION ALL
    SELECT host, parent || name || '/', depth + 1
    FROM entered JOIN remote_entries USING (host, parent)
    WHERE kind = 'dir' AND readable AND name NOT LIKE '.%' AND depth < 99
)
SELECT host, parent || name AS full_path, depth, size, mtime, owner_name, group_name, permissions,
    ((row_number() OVER (PARTITION BY host ORDER BY full_path) - 1) // 5000 + 1)::INT AS batch_no
FROM entered JOIN remote_entries USING (host, parent)
WHERE kind = 'file' AND name NOT LIKE '.%'
"""


def ftp_list_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each reachable non-hidden file once, following symlinks."""
    client, sites = create_snapshot_client(spark, data_dir)
    options = ListOptions(follow_links=True)
    listing = remote.list_sites(
        new_run(spark, "listing"), client, sites, options, batch_size=None
    )
    return listing.selectExpr(
        "host",
        "remote_path AS full_path",
        "depth",
        "size",
        "NOT startswith(folder, home_dir) AS outside_home",
    )


FTP_LIST_LINKS_SQL = """
WITH RECURSIVE steps AS (
    SELECT e.host, e.parent, d.parent || d.name || '/' AS child
    FROM remote_entries e JOIN remote_entries d ON d.host = e.host AND d.parent || d.name
        = CASE e.kind WHEN 'dir' THEN e.parent || e.name WHEN 'link' THEN e.link_target END
    WHERE d.kind = 'dir' AND d.readable AND e.name NOT LIKE '.%'
), reached AS (
    SELECT host, home_dir, home_dir AS parent, 0 AS depth FROM remote_sites WHERE online
    UNION
    SELECT host, home_dir, child, depth + 1 FROM reached JOIN steps USING (host, parent)
    WHERE depth < 99
)
SELECT host, parent || name AS full_path, min(depth) AS depth, size,
    NOT starts_with(parent, home_dir) AS outside_home
FROM reached JOIN remote_entries USING (host, parent)
WHERE kind = 'file' AND name NOT LIKE '.%' GROUP BY ALL
"""


def ftp_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and store each requested file, routing failed requests by error type."""
    client, sites = create_snapshot_client(spark, data_dir)
    requests = read_table(spark, data_dir, "fetch_requests")
    records = remote.fetch_requested(
        new_run(spark, "fetching"), client, requests, sites
    )
    return records.select(
        "request_id", "route", "path", "filename", "size", payloads.md5(records), "uri"
    )


FTP_FETCH_SQL = f"""
SELECT request_id, route,
    IF(contains(fetched, '/'), regexp_replace(fetched, '/[^/]*$', ''), NULL) AS path,
    string_split(fetched, '/')[-1] AS filename,
    IF(route = 'success', octet_length(content), NULL) AS size,
    IF(route = 'success', md5(content), NULL) AS md5,
    'ftp://' || host || ':' || port || '/' || fetched AS uri
FROM (SELECT *, IF(route = 'success', remote_file, NULL) AS fetched FROM {_FETCHES_SQL})
"""


def complete_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch files and report each source's completion action: kept, moved, deleted or blocked."""
    client, sites = create_snapshot_client(spark, data_dir)
    requests, entries = read_tables(spark, data_dir, "fetch_requests", "remote_entries")
    run = new_run(spark, "completion")
    fetched = remote.fetch_requested(run, client, requests, sites)
    completions = remote_completion.complete_sources(
        run, client, fetched, entries.drop("content")
    )
    return completions.select("entry_id", "action", "final_path")


COMPLETE_SOURCES_SQL = rf"""
WITH decided AS (
    SELECT *, replace(move_to, '\', '/') AS folder,
        CASE WHEN lower(completion) = 'delete' THEN 'deleted'
            WHEN lower(completion) = 'move' AND move_to <> '' THEN 'moved' END AS wish
    FROM {_FETCHES_SQL} WHERE route = 'success'
    QUALIFY row_number()
        OVER (PARTITION BY entry_id ORDER BY wish IS NULL, requested_at, request_id) = 1
), aimed AS (
    SELECT *, CASE WHEN wish = 'moved' THEN IF(folder LIKE '/%', '', home_dir) || folder
        || IF(folder LIKE '%/', '', '/') || name END AS aim
    FROM decided
), settled AS (
    SELECT *, CASE WHEN wish = 'moved' AND (
            entry_id > min(entry_id) OVER (PARTITION BY host, aim)
            OR EXISTS (FROM remote_entries e WHERE e.host = a.host AND e.parent || e.name = aim)
        ) THEN 'blocked' ELSE coalesce(wish, 'kept') END AS action
    FROM aimed a
)
SELECT entry_id, action,
    CASE action WHEN 'moved' THEN aim WHEN 'deleted' THEN NULL ELSE parent || name END AS final_path
FROM settled
"""


def forward_remote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and POST requested files, apply source completion actions, and summarize per site."""
    client, sites = create_snapshot_client(spark, data_dir)
    requests, entries = read_tables(spark, data_dir, "fetch_requests", "remote_entries")
    run = new_run(spark, "forwarding")
    url = "http://endpoint.example/upload"
    endpoint = create_stub_endpoint(spark, url)
    return forward_files(
        run, client, endpoint, url, requests, sites, entries.drop("content")
    )


def ftp_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload each feed's files to its site, simulating the servers with one directory per host."""
    files, feeds = read_tables(spark, data_dir, "feed_files", "feeds")
    run = new_run(spark, "uploading")
    client, sites = create_snapshot_client(spark, data_dir, run.path("hosts"))
    return remote_upload.upload_feed_files(run, client, files, feeds, sites).select(
        "file_id", "host", "outcome", "remote_path", "remote_mtime", "survives"
    )


FTP_PUT_SQL = f"""
WITH outcomes AS (
    SELECT f.*, upload_host, home_dir, CASE
        WHEN f.content IS NULL OR {sql.IS_INVALID_TARGET} THEN 'invalid'
        WHEN online IS NOT TRUE THEN 'unreachable'
        WHEN coalesce(kind = 'dir' AND readable, create_dirs) THEN 'uploaded'
        ELSE 'no_folder' END AS outcome
    FROM feed_files f JOIN feeds USING (feed)
    LEFT JOIN remote_sites s ON s.host = upload_host
    LEFT JOIN remote_entries e ON e.host = s.host AND parent = home_dir AND name = target_dir
    WHERE upload_host IS NOT NULL
)
SELECT file_id, upload_host AS host, outcome,
    IF(outcome = 'uploaded', home_dir || target_dir || '/' || filename, NULL) AS remote_path,
    IF(outcome = 'uploaded', strftime(mtime, '%Y%m%d%H%M%S'), NULL) AS remote_mtime,
    outcome = 'uploaded' AND row_number() OVER (
        PARTITION BY host, remote_path ORDER BY arrived_at DESC, file_id DESC) = 1 AS survives
FROM outcomes
"""


def lookup_remote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested file's metadata by case-insensitive name, without fetching it."""
    requests, sites, entries = read_tables(
        spark, data_dir, "fetch_requests", "remote_sites", "remote_entries"
    )
    distinct_requests = requests.select("request_id", "host", "remote_file").distinct()
    known_site_entries = entries.join(broadcast_if_small(sites), "host", "left_semi")
    return lookup_files(
        with_remote_path(distinct_requests, sites), known_site_entries
    ).select(
        "request_id",
        "entry_id",
        "name",
        "kind",
        "size",
        "mtime",
        "permissions",
        "exact_case",
    )


LOOKUP_REMOTE_FILES_SQL = """
WITH wanted AS (
    SELECT DISTINCT request_id, s.host,
        IF(remote_file LIKE '/%', remote_file, home_dir || remote_file) AS full_path,
        regexp_replace(full_path, '[^/]*$', '') AS folder, string_split(full_path, '/')[-1] AS base
    FROM fetch_requests r LEFT JOIN remote_sites s ON s.host = r.host
)
SELECT request_id, entry_id, name, kind, size, mtime, permissions, name = base AS exact_case
FROM wanted w
LEFT JOIN remote_entries e ON e.host = w.host AND parent = folder AND lower(name) = lower(base)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY entry_id) = 1
"""


def mirror_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each remote file's sync status, and write the out-of-sync files to a fetch list."""
    entries, files = read_tables(spark, data_dir, "remote_entries", "feed_files")
    comparison = remote.plan_mirror(new_run(spark, "mirroring"), entries, files)
    return comparison.select("entry_id", "host", "file_id", "status")


MIRROR_PLAN_SQL = """
SELECT entry_id, host, file_id,
    CASE WHEN file_id IS NULL THEN 'missing' WHEN f.content IS NULL THEN 'unreadable'
        WHEN e.size <> f.size THEN 'size_differs' WHEN e.mtime > f.mtime THEN 'newer'
        ELSE 'current' END AS status
FROM remote_entries e LEFT JOIN feed_files f ON filename = name
WHERE kind = 'file' AND name NOT LIKE '.%'
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY arrived_at DESC, file_id DESC) = 1
"""


def mirror_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every remote file without an up-to-date local copy, and return each fetch's outcome."""
    client, sites = create_snapshot_client(spark, data_dir)
    entries, files = read_tables(spark, data_dir, "remote_entries", "feed_files")
    records = remote.mirror_sites(
        new_run(spark, "mirroring"), client, entries, files, sites
    )
    return records.select("entry_id", "status", "route", payloads.md5(records))


MIRROR_SITES_SQL = f"""
SELECT entry_id, status,
    CASE WHEN online IS NOT TRUE THEN 'comms.failure'
        WHEN readable AND content IS NOT NULL THEN 'success' ELSE 'permission.denied' END AS route,
    IF(route = 'success', md5(content), NULL) AS md5
FROM ({MIRROR_PLAN_SQL}) JOIN remote_entries USING (entry_id, host)
LEFT JOIN remote_sites USING (host)
WHERE status <> 'current'
"""


def remote_folder_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recursive file counts and byte totals for each remote directory."""
    return compute_folder_usage(read_table(spark, data_dir, "remote_entries"))


REMOTE_FOLDER_USAGE_SQL = """
SELECT host, parent[:cut] AS folder, count(*) FILTER (cut = length(parent)) AS direct_files,
    count(*) AS files, sum(size)::BIGINT AS total_bytes, min(mtime) AS oldest, max(mtime) AS newest
FROM (SELECT *, unnest(range(1, length(parent) + 1)) AS cut FROM remote_entries WHERE kind = 'file')
WHERE parent[cut] = '/' GROUP BY host, folder
"""
