"""Row-level queries that extract metadata from file records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode

from filefeed.functions import attributes, names, paths, permissions
from filefeed.plans.ingest import sort_by_route
from filefeed.queries import sql_parts as sql
from filefeed.queries.common import new_run, read_table, read_tables


def tag_file_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each filename's timestamp in lenient (fields roll over) and strict modes."""
    return read_table(spark, data_dir, "feed_files").select(
        "file_id",
        names.filename_time("filename").alias("name_time"),
        names.filename_time("filename", lenient=False).alias("strict_time"),
    )


TAG_FILE_TIMES_SQL = f"""
SELECT file_id,
    CASE width WHEN 10 THEN strftime(name_instant, '%Y-%m-%d %H')
        WHEN 12 THEN strftime(name_instant, '%Y-%m-%d %H:%M')
        WHEN 17 THEN strftime(name_instant, '%Y-%m-%d %H:%M:%S:%g')
        ELSE strftime(name_instant, '%Y-%m-%d %H:%M:%S') END AS name_time,
    CASE WHEN try_strptime(rpad(digits[1:12], 12, '0'), '%Y%m%d%H%M') IS NOT NULL
        AND TRY_CAST('0' || digits[13:] AS BIGINT) < IF(width = 17, 60000, 60)
        THEN name_time END AS strict_time
FROM {sql.NAME_TIMES}
"""


def classify_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract station, observation time, correction tag and extension from each listed filename."""
    filenames = (
        read_table(spark, data_dir, "poll_listings").select("filename").distinct()
    )
    return filenames.select(
        "filename",
        names.station("filename").alias("station"),
        names.observation_text("filename").alias("obs_text"),
        names.parse_observation_time("filename").alias("obs_time"),
        names.correction_tag("filename").alias("tag"),
        paths.extension("filename").alias("extension"),
    )


CLASSIFY_FILE_NAMES_SQL = f"""
SELECT DISTINCT filename, {sql.STATION} AS station, {sql.OBS_TEXT} AS obs_text,
    {sql.OBS_TIME} AS obs_time, {sql.TAG} AS tag, {sql.EXTENSION} AS extension
FROM poll_listings
"""


def permission_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert requested permissions to a numeric mode (remote sites) and an rwx string (local)."""
    return read_table(spark, data_dir, "feed_files").select(
        "file_id",
        permissions.rwx_to_mode("set_permissions").alias("file_mode"),
        permissions.mode_to_rwx("set_permissions").alias("rwx"),
    )


PERMISSION_MODES_SQL = """
WITH wishes AS (
    SELECT file_id, set_permissions AS wish, regexp_full_match(wish, '[rwx-]{9}') AS is_letters,
        CASE WHEN regexp_full_match(wish, '[0-7]+') THEN list_sum(
            [(ascii(wish[-n]) - 48) * pow(8, n - 1) FOR n IN range(1, length(wish) + 1)]
        ) END AS octal
    FROM feed_files
)
SELECT file_id,
    CASE WHEN is_letters
        THEN list_sum([IF(wish[n] = 'rwxrwxrwx'[n], 512 >> n, 0) FOR n IN range(1, 10)])
        WHEN octal < pow(2, 31) THEN octal WHEN wish IS NOT NULL THEN -1 END::INT AS file_mode,
    CASE WHEN is_letters THEN wish
        WHEN octal < pow(2, 31) THEN array_to_string(
            [IF(octal::BIGINT & (512 >> n) > 0, 'rwxrwxrwx'[n], '-') FOR n IN range(1, 10)], '')
        WHEN wish IS NOT NULL THEN '' END AS rwx
FROM wishes
"""


def update_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's attributes with the standard ones set and the MIME type removed."""
    updated = attributes.update_attributes(
        attributes.pairs_to_map("attributes"),
        put=attributes.standard_attributes(),
        remove=[attributes.MIME_TYPE],
    )
    files = read_table(spark, data_dir, "feed_files")
    return files.select("file_id", explode(updated).alias("name", "value"))


UPDATE_ATTRIBUTES_SQL = """
WITH combined AS (
    SELECT file_id, list_concat(attributes, [
        {name: 'filename', value: filename}, {name: 'path', value: path},
        {name: 'absolute.path', value: absolute_path},
        {name: 'file.lastModifiedTime', value: strftime(mtime, '%Y-%m-%dT%H:%M:%S+0000')},
        {name: 'file.creationTime', value: strftime(arrived_at, '%Y-%m-%dT%H:%M:%S+0000')},
        {name: 'file.owner', value: owner_name}, {name: 'file.group', value: group_name},
        {name: 'file.permissions', value: permissions}
    ]) AS pairs FROM feed_files
)
SELECT file_id, pair.name AS name, arg_max(pair.value, place) AS value
FROM (SELECT file_id, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS place FROM combined)
WHERE pair.name <> 'mime.type' AND pair.value IS NOT NULL
GROUP BY file_id, pair.name
"""


def route_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records split by route, and count files and bytes per feed, route and reason."""
    files, feeds = read_tables(spark, data_dir, "feed_files", "feeds")
    return (
        sort_by_route(new_run(spark, "routing"), files, feeds)
        .groupBy("feed", "route", "reason")
        .agg(count("*").alias("files"), F.sum("size").alias("total_bytes"))
    )


ROUTE_RECORDS_SQL = f"""
SELECT feed,
    CASE reason WHEN 'ok' THEN 'success' WHEN 'unreadable' THEN 'not.found' ELSE 'failure' END
        AS route,
    reason, count(*) AS files, sum(size)::BIGINT AS total_bytes
FROM (
    SELECT *, CASE WHEN feed NOT IN (SELECT feed FROM feeds) THEN 'unknown_feed'
        WHEN content IS NULL THEN 'unreadable' WHEN {sql.STATION} = '' THEN 'no_station'
        WHEN {sql.OBS_TIME} IS NULL THEN 'bad_time' ELSE 'ok' END AS reason
    FROM feed_files
)
GROUP BY feed, reason
"""
