"""Queries that write hourly ZIP bundles and find late-arriving files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from filefeed.operators import bundles as selection
from filefeed.plans import bundles
from filefeed.queries import sql_parts as sql
from filefeed.queries.common import NOW, new_run, read_table, read_tables

_RECEIPT_COLUMNS = ["feed", "zip_name", "files", "content_bytes", "crc_sum", "route"]


def _bundle_hour(spark: SparkSession, data_dir: str, feed_filter: Column) -> DataFrame:
    files, feeds = read_tables(spark, data_dir, "feed_files", "feeds")
    run = new_run(spark, "bundling")
    receipts = bundles.bundle_hour(
        run, files, feeds.filter(feed_filter), NOW, run.path("zips")
    )
    return receipts.select(*_RECEIPT_COLUMNS)


def bundle_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each mtime-based feed, write one ZIP of all files modified before the current hour."""
    return _bundle_hour(spark, data_dir, selection.uses_file_time())


def bundle_cycle_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cycle-based feed, write one ZIP of files whose filename timestamp is the previous full hour."""
    return _bundle_hour(spark, data_dir, ~selection.uses_file_time())


def bundle_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ZIP for every feed and completed hour."""
    files, feeds = read_tables(spark, data_dir, "feed_files", "feeds")
    run = new_run(spark, "backfill")
    return bundles.backfill(run, files, feeds, NOW, run.path("zips")).select(
        *_RECEIPT_COLUMNS
    )


def bundle_keep_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundle files by mtime, preserving the folder structure, and read back each ZIP's entries."""
    files = read_table(spark, data_dir, "feed_files")
    run = new_run(spark, "bundling")
    return bundles.bundle_with_folders(run, files, NOW, run.path("zips"))


def rebundle_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repack the reports inside tar archives into one ZIP per feed and cycle."""
    packed_files = read_table(spark, data_dir, "packed_files")
    run = new_run(spark, "rebundling")
    return bundles.rebundle_archives(run, packed_files, run.path("zips")).select(
        "feed", "zip_name", "files", "archives", "content_bytes", "crc_sum"
    )


def due_for_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run hourly bundling: return the files currently due and the target ZIP of each."""
    files, feeds = read_tables(spark, data_dir, "feed_files", "feeds")
    return selection.select_due_files(files, feeds, NOW).select(
        "file_id", "feed", "zip_name"
    )


DUE_FOR_BUNDLE_SQL = f"""
SELECT file_id, feed, '20240302000000.zip' AS zip_name FROM feed_files JOIN feeds USING (feed)
WHERE content IS NOT NULL AND IF(time_type = 'times', mtime < {sql.THIS_HOUR_SQL},
    regexp_extract(filename, '[0-9]{{14}}') = '20240302000000')
"""


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that arrived after their hour was bundled, with their actual ZIP, if any."""
    return selection.late_files(*read_tables(spark, data_dir, "feed_files", "feeds"))


LATE_FILES_SQL = f"""
WITH placed AS (
    SELECT *, regexp_extract(filename, '[0-9]{{14}}') AS stamp,
        CASE WHEN time_type = 'times' THEN date_trunc('hour', mtime)
            WHEN stamp LIKE '%0000' THEN {sql.strict_timestamp_sql("stamp")} END AS due
    FROM feed_files JOIN feeds USING (feed)
)
SELECT file_id, feed, {sql.zip_name("due")} AS due_zip,
    epoch_ms(arrived_at) - epoch_ms(due) - 3600000 AS late_ms,
    IF(time_type = 'times', 'next_bundle', 'left_behind') AS fate,
    IF(time_type = 'times', {sql.zip_name("date_trunc('hour', arrived_at)")}, NULL) AS actual_zip
FROM placed WHERE late_ms >= 0
"""
