"""Queries that deliver files to folders, standalone or as part of an end-to-end pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from filefeed.analytics import destinations
from filefeed.connectors.brokers import FolderBrokers
from filefeed.functions.paths import feed_file_path
from filefeed.plans import relay
from filefeed.plans.delivery import deliver_feed_files, requested_metadata
from filefeed.queries import sql_parts as sql
from filefeed.queries.common import NOW, new_run, read_table, read_tables
from filefeed.sinks.files import write_files

# CTEs that compute each file's delivery outcome. Requires a table of files named ``incoming``.
_OUTCOMES_SQL = f"""
screened AS (
    SELECT f.*, on_conflict, max_files, keep_source, coalesce(held, 0) AS held, e.is_dir,
        CASE WHEN content IS NULL OR f.bad_target THEN 'invalid'
            WHEN held IS NULL AND NOT create_dirs THEN 'no_folder' END AS refusal
    FROM (SELECT *, {sql.IS_INVALID_TARGET} AS bad_target FROM incoming) f
    JOIN feeds USING (feed)
    LEFT JOIN (SELECT feed, target_dir, count(*) AS held FROM target_entries GROUP BY ALL)
        USING (feed, target_dir)
    LEFT JOIN target_entries e
        ON e.feed = f.feed AND e.target_dir = f.target_dir AND e.name = f.filename
), marked AS (
    SELECT *, refusal IS NULL AND is_dir IS NULL AND row_number() OVER (
        PARTITION BY feed, target_dir, filename, refusal ORDER BY arrived_at, file_id) = 1 AS is_new
    FROM screened
), outcomes AS (
    SELECT *, CASE WHEN refusal IS NOT NULL THEN refusal
        WHEN held + count(*) FILTER (is_new) OVER (
            PARTITION BY feed, target_dir ORDER BY arrived_at, file_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= max_files THEN 'full'
        WHEN is_new THEN 'written'
        WHEN on_conflict = 'ignore' THEN 'ignored'
        WHEN on_conflict = 'replace' AND is_dir IS NOT TRUE THEN 'replaced'
        ELSE 'conflict' END AS outcome
    FROM marked
)"""


def deliver_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each file to its target folder using its feed's settings, and return the outcomes."""
    files, feeds, target_entries = read_tables(
        spark, data_dir, "feed_files", "feeds", "target_entries"
    )
    run = new_run(spark, "delivery")
    receipts = deliver_feed_files(
        run, files, feeds, run.path("destination"), target_entries
    )
    return receipts.select("file_id", "outcome", "route")


DELIVER_FILES_SQL = f"""
WITH incoming AS (FROM feed_files), {_OUTCOMES_SQL}
SELECT file_id, outcome,
    IF(outcome IN ('written', 'replaced', 'ignored'), 'success', 'failure') AS route
FROM outcomes
"""


def folder_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many pending files each folder with a quota would reject, and why."""
    tables = read_tables(spark, data_dir, "feed_files", "target_entries", "feeds")
    return destinations.estimate_folder_capacity(*tables)


FOLDER_HEADROOM_SQL = f"""
WITH incoming AS (FROM feed_files), {_OUTCOMES_SQL}
SELECT feed, target_dir, max_files, count(*) - count(outcome) AS holds, count(outcome) AS waiting,
    count(*) FILTER (outcome IN ('full', 'no_folder')) AS turned_away,
    CASE WHEN turned_away = 0 THEN 'ok' WHEN holds = 0 AND NOT create_dirs THEN 'no_folder'
        WHEN holds >= max_files THEN 'full' ELSE 'overflowing' END AS status
FROM (
    SELECT feed, target_dir, outcome FROM outcomes WHERE outcome <> 'invalid'
    UNION ALL SELECT feed, target_dir, NULL FROM target_entries
)
JOIN feeds USING (feed)
WHERE max_files IS NOT NULL GROUP BY feed, target_dir, max_files, create_dirs
"""


def set_file_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each file with its requested mtime and permissions, and return the values applied."""
    files = read_table(spark, data_dir, "feed_files").filter("content IS NOT NULL")
    run = new_run(spark, "metadata")
    metadata_columns = requested_metadata()
    files_to_write = files.select(
        "file_id",
        "content",
        feed_file_path().alias("target"),
        *(column.alias(name) for name, column in metadata_columns.items()),
    )
    receipts = write_files(
        files_to_write, run.path("destination"), mtime=col("mtime"), mode=col("mode")
    )
    return run.store("receipts", receipts).select(
        "file_id",
        when(isnotnull("mtime"), col("written_mtime")).alias("new_mtime"),
        when(isnotnull("mode"), col("written_permissions")).alias("new_permissions"),
    )


def unpack_tag_deliver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompress, untar and deliver files partitioned by feed and day, returning one row per file."""
    packed_files = read_table(spark, data_dir, "packed_files")
    run = new_run(spark, "inbound")
    return relay.unpack_and_deliver(run, packed_files, run.path("destination")).select(
        "pack_id", "entry_no", "filename", "name_time", "folder", "md5", "outcome"
    )


def run_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all feeds from pickup to message publishing, and summarize file outcomes per feed."""
    files, feeds, target_entries = read_tables(
        spark, data_dir, "feed_files", "feeds", "target_entries"
    )
    run = new_run(spark, "relay")
    destination = run.path("destination")
    brokers = FolderBrokers(spark, run.path("brokers"))
    return relay.run_feeds(
        run, files, feeds, destination, brokers, NOW, target_entries=target_entries
    )


RUN_FEEDS_SQL = f"""
WITH incoming AS (FROM {sql.VERDICTS} WHERE verdict = 'accepted'), {_OUTCOMES_SQL}
SELECT s.feed, (SELECT count(*) FROM feed_files f WHERE f.feed = s.feed) AS files,
    count(outcome) AS picked, count(*) FILTER (placed) AS delivered,
    count(*) FILTER (outcome = 'ignored') AS ignored, picked - delivered - ignored AS failed,
    coalesce(sum(octet_length(content)) FILTER (placed), 0)::BIGINT AS delivered_bytes,
    count(*) FILTER (placed AND {sql.IS_CORRECTION}) AS corrections,
    IF(s.keep_source, 0, delivered + ignored) AS sources_released
FROM feeds s
LEFT JOIN (SELECT *, outcome IN ('written', 'replaced') AS placed FROM outcomes) USING (feed)
GROUP BY s.feed, s.keep_source
"""
