"""Queries on files pending pickup in the source folders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from filefeed.analytics import listings
from filefeed.operators import filters, manifests
from filefeed.plans.catalogs import update_catalog
from filefeed.queries import sql_parts as sql
from filefeed.queries.common import NOW, new_run, read_table, read_tables


def pickup_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each pending file as accepted, or with the first feed filter that rejects it."""
    files, feeds = read_tables(spark, data_dir, "feed_files", "feeds")
    return filters.with_verdict(files, feeds, NOW).select("file_id", "feed", "verdict")


PICKUP_VERDICTS_SQL = f"SELECT file_id, feed, verdict FROM {sql.VERDICTS}"


def filter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that any feed can safely ingest: non-hidden, non-empty, stable and deletable."""
    files = read_table(spark, data_dir, "feed_files").withColumn(
        "readable", isnotnull("content")
    )
    return (
        files.transform(filters.filter_size, min_size=1)
        .transform(filters.filter_age, NOW, min_age=timedelta(minutes=5))
        .transform(filters.filter_hidden, include_folders=True)
        .transform(filters.filter_name, r"(?is).*(?<!\.tmp|\.part)")
        .transform(filters.filter_access)
        .select("file_id", "feed", "path", "filename", "size")
    )


FILTER_FILES_SQL = f"""
SELECT file_id, feed, path, filename, size FROM feed_files
WHERE size >= 1 AND mtime <= {sql.NOW_SQL} - INTERVAL 5 MINUTE
    AND NOT contains('/' || path || filename, '/.')
    AND filename NOT ILIKE '%.tmp' AND filename NOT ILIKE '%.part'
    AND content IS NOT NULL AND dir_writable
"""


def new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed files that are still pending pickup according to the audit log."""
    tables = read_tables(spark, data_dir, "poll_listings", "flow_events", "feeds")
    return manifests.new_files(*tables)


NEW_FILES_SQL = """
WITH listed AS (
    SELECT feed, keep_source, 'file:' || absolute_path || filename AS uri,
        max(polled_at) AS last_seen
    FROM poll_listings JOIN feeds USING (feed) GROUP BY ALL
), records AS (
    SELECT uri, record_id IN (SELECT record_id FROM flow_events WHERE kind = 'SEND') AS processed
    FROM flow_events WHERE kind = 'RECEIVE' AND uri IS NOT NULL
)
SELECT feed, uri, last_seen, uri IN (SELECT uri FROM records WHERE processed) AS taken_before
FROM listed
WHERE uri NOT IN (SELECT uri FROM records WHERE NOT processed)
    AND (keep_source OR uri NOT IN (SELECT uri FROM records WHERE processed))
"""


def next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's next batch of files, ordered by full path."""
    return manifests.next_batch(*read_tables(spark, data_dir, "feed_files", "feeds"))


NEXT_BATCH_SQL = """
SELECT feed,
    row_number() OVER (PARTITION BY feed ORDER BY absolute_path || filename, file_id)::INT
        AS batch_pos,
    file_id, absolute_path || filename AS full_path
FROM feed_files JOIN feeds USING (feed)
WHERE filename NOT LIKE '.%'
QUALIFY batch_pos <= batch_size
"""


def merge_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pollers' listings and the folder snapshot into a manifest with one row per file."""
    return manifests.merge_listings(
        *read_tables(spark, data_dir, "poll_listings", "feed_files")
    )


MERGE_LISTINGS_SQL = """
WITH latest AS (
    SELECT *, count(DISTINCT poller) OVER (PARTITION BY feed, path, filename) AS pollers
    FROM poll_listings
    QUALIFY row_number()
        OVER (PARTITION BY feed, path, filename ORDER BY polled_at DESC, poller) = 1
)
SELECT feed, path, filename, IF(file_id IS NULL, l.size, f.size) AS size,
    IF(file_id IS NULL, l.mtime, f.mtime) AS mtime, file_id IS NOT NULL AS in_snapshot,
    coalesce(pollers, 0) AS pollers
FROM latest l FULL JOIN feed_files f USING (feed, path, filename)
"""


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog of all files ever listed by upserting one day of poll listings at a time."""
    poll_listings = read_table(spark, data_dir, "poll_listings")
    catalog = update_catalog(poll_listings, new_run(spark, "catalog").path("catalog"))
    return catalog.read().drop("sized_at", "sized_by")


CATALOG_UPSERT_SQL = """
WITH spans AS (
    SELECT feed, path, filename, min(polled_at) AS first_seen, max(polled_at) AS last_seen,
        count(DISTINCT (poller, polled_at)) AS sightings
    FROM poll_listings GROUP BY ALL
), sized AS (
    SELECT feed, path, filename, size, mtime FROM poll_listings WHERE size IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY feed, path, filename ORDER BY polled_at DESC, poller) = 1
)
SELECT * FROM spans LEFT JOIN sized USING (feed, path, filename)
"""


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a changelog of files added, changed and removed between consecutive polls."""
    return listings.listing_changes(read_table(spark, data_dir, "poll_listings"))


LISTING_CHANGES_SQL = """
WITH seen AS (
    SELECT DISTINCT *, dense_rank() OVER (PARTITION BY feed, poller ORDER BY polled_at) AS poll_no
    FROM poll_listings
), compared AS (
    SELECT feed, poller, poll_no, path, filename,
        CASE WHEN o.polled_at IS NULL THEN 'added' WHEN n.polled_at IS NULL THEN 'removed'
            WHEN o.size IS DISTINCT FROM n.size OR o.mtime IS DISTINCT FROM n.mtime
            THEN 'changed' END AS change,
        o.size AS old_size, n.size AS new_size
    FROM seen n FULL JOIN (SELECT * REPLACE (poll_no + 1 AS poll_no) FROM seen) o
        USING (feed, poller, poll_no, path, filename)
)
SELECT feed, poller, polled_at, path, filename, change, old_size, new_size
FROM compared JOIN (SELECT DISTINCT feed, poller, poll_no, polled_at FROM seen)
    USING (feed, poller, poll_no)
WHERE change IS NOT NULL
"""


def stuck_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that remained in poll listings for an hour or more."""
    return listings.stuck_files(read_table(spark, data_dir, "poll_listings"), NOW)


STUCK_FILES_SQL = f"""
WITH spaced AS (
    SELECT *, polled_at - lag(polled_at)
        OVER (PARTITION BY feed, path, filename ORDER BY polled_at) AS pause
    FROM poll_listings
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
        OVER (PARTITION BY feed, path, filename ORDER BY polled_at) AS stay
    FROM spaced
)
SELECT feed, path, filename, min(polled_at) AS first_seen, max(polled_at) AS last_seen,
    count(DISTINCT polled_at) AS polls, count(DISTINCT size) AS sizes,
    last_seen >= {sql.THIS_HOUR_SQL} AS ongoing
FROM numbered GROUP BY feed, path, filename, stay
HAVING last_seen - first_seen >= INTERVAL 60 MINUTE
"""
