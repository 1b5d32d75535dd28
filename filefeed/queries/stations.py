"""Queries on station reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filefeed.analytics import stations
from filefeed.functions.times import HOUR, start_of_hour
from filefeed.plans.catalogs import update_current_reports
from filefeed.queries import sql_parts as sql
from filefeed.queries.common import NOW, START, new_run, read_table, read_tables


def hourly_topic_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, stations and bytes per destination topic and observation hour."""
    return stations.hourly_topic_arrivals(
        *read_tables(spark, data_dir, "feed_files", "feeds")
    )


HOURLY_TOPIC_ARRIVALS_SQL = f"""
SELECT IF({sql.IS_CORRECTION}, 'corrections', topic) AS topic,
    date_trunc('hour', obs_time) AS obs_hour, count(*) AS files,
    count(DISTINCT station) AS stations, sum(size)::BIGINT AS total_bytes
FROM {sql.REPORTS} JOIN feeds USING (feed) WHERE size >= 1 GROUP BY 1, 2
"""


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge arrivals in daily batches and return the current version of each report."""
    files = read_table(spark, data_dir, "feed_files")
    reports = update_current_reports(
        files, new_run(spark, "corrections").path("reports")
    ).read()
    return reports.select(
        "feed",
        "station",
        "obs_time",
        "file_id",
        "tag",
        "md5",
        "versions",
        "has_original",
    )


APPLY_CORRECTIONS_SQL = f"""
SELECT feed, station, obs_time, file_id, upper({sql.TAG}) AS tag, md5(content) AS md5,
    count(*) OVER report AS versions, bool_or(tag = '') OVER report AS has_original
FROM {sql.REPORTS} WHERE content IS NOT NULL
WINDOW report AS (PARTITION BY feed, station, obs_time)
QUALIFY row_number() OVER (report ORDER BY tag DESC, arrived_at DESC, file_id DESC) = 1
"""


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observation-to-arrival delay statistics per feed and day."""
    return stations.compute_arrival_delays(read_table(spark, data_dir, "feed_files"))


ARRIVAL_DELAYS_SQL = f"""
SELECT feed, obs_time::DATE AS obs_date, count(*) AS reports, count(*) FILTER (delay < 0) AS ahead,
    count(*) FILTER (delay > 900000) AS late,
    list_sort(list(delay))[ceil(0.5 * count(*))::BIGINT] AS p50_ms,
    list_sort(list(delay))[ceil(0.95 * count(*))::BIGINT] AS p95_ms, max(delay) AS max_ms
FROM (SELECT *, epoch_ms(arrived_at) - epoch_ms(obs_time) AS delay FROM {sql.REPORTS})
WHERE NOT {sql.IS_CORRECTION} GROUP BY feed, obs_date
"""


def cycle_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations that reported, and those that were on time, per feed and cycle."""
    files, feeds = read_tables(spark, data_dir, "feed_files", "feeds")
    return stations.cycle_completeness(files, feeds, START, start_of_hour(NOW) - HOUR)


CYCLE_COMPLETENESS_SQL = f"""
WITH reports AS {sql.REPORTS}, cycles AS (
    SELECT feed, expected, to_minutes(cycle_minutes) AS span, unnest(generate_series(
        {sql.START_SQL}, {sql.THIS_HOUR_SQL} - INTERVAL 1 HOUR, to_minutes(cycle_minutes)
    )) AS cycle_start
    FROM feeds JOIN (SELECT feed, count(DISTINCT station) AS expected FROM reports GROUP BY feed)
        USING (feed)
    WHERE cycle_minutes IS NOT NULL
)
SELECT c.feed, cycle_start, expected, count(DISTINCT station) AS reported,
    count(DISTINCT station) FILTER (arrived_at < cycle_start + INTERVAL 1 HOUR) AS in_time,
    reported / expected AS completeness
FROM cycles c
LEFT JOIN reports r ON r.feed = c.feed AND obs_time >= cycle_start AND obs_time < cycle_start + span
GROUP BY c.feed, cycle_start, expected
"""


def station_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps where a station missed one or more reporting cycles."""
    return stations.station_gaps(*read_tables(spark, data_dir, "feed_files", "feeds"))


STATION_GAPS_SQL = f"""
SELECT feed, station,
    lag(obs_time) OVER (PARTITION BY feed, station ORDER BY obs_time) AS last_before,
    obs_time AS first_after,
    (epoch_ms(first_after) - epoch_ms(last_before)) // (cycle_minutes * 60000::BIGINT) - 1 AS missed
FROM {sql.REPORTS} JOIN feeds USING (feed)
QUALIFY missed >= 1
"""


def size_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose size is an outlier relative to their station's median."""
    return stations.find_size_anomalies(read_table(spark, data_dir, "feed_files"))


SIZE_ANOMALIES_SQL = f"""
SELECT *, median(abs(size - median_size)) OVER (PARTITION BY feed, station) AS spread,
    IF(size < median_size, 'small', 'large') AS direction
FROM (
    SELECT file_id, feed, {sql.STATION} AS station, size,
        median(size) OVER (PARTITION BY feed, station) AS median_size
    FROM feed_files WHERE station <> '' QUALIFY count(*) OVER (PARTITION BY feed, station) >= 5
)
QUALIFY abs(size - median_size) > greatest(5 * spread, median_size / 2)
"""


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that reach a feed more than once, and whether the bytes changed."""
    return stations.find_resent_files(read_table(spark, data_dir, "feed_files"))


RESENT_FILES_SQL = """
SELECT file_id, feed, filename, (row_number() OVER copies)::INT AS copy_no,
    lag(file_id) OVER copies AS previous_id,
    epoch_ms(arrived_at) - epoch_ms(lag(arrived_at) OVER copies) AS after_ms,
    CASE content = lag(content) OVER copies
        WHEN true THEN 'identical' WHEN false THEN 'changed' ELSE 'unknown' END AS verdict
FROM feed_files
WINDOW copies AS (PARTITION BY feed, filename ORDER BY arrived_at, file_id)
QUALIFY copy_no > 1
"""
