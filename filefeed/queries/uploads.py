"""Queries on chunked uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from filefeed.functions.paths import feed_file_path, without_last_slash
from filefeed.operators import chunks
from filefeed.plans import uploads
from filefeed.queries.common import NOW, new_run, read_table

# One row per transfer: resume offset (first gap), chunk conflict flag and MD5 of assembled bytes.
TRANSFERS_SQL = """(
    WITH pieces AS (
        SELECT *, start_pos + octet_length(payload) AS end_pos, coalesce(max(end_pos) OVER (
            PARTITION BY transfer_id ORDER BY start_pos, payload
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS reach
        FROM (SELECT DISTINCT transfer_id, start_pos, payload FROM upload_chunks)
        WHERE octet_length(payload) > 0
    ), stated AS (
        SELECT transfer_id, min(filename) AS filename, max(total_size) AS total_size,
            max(received_at) AS last_at
        FROM upload_chunks GROUP BY ALL
    )
    SELECT transfer_id, filename, total_size, last_at,
        least(coalesce(min(reach) FILTER (start_pos > reach), max(end_pos), 0), total_size)
            AS resume_offset,
        coalesce(bool_or(start_pos < reach OR end_pos > total_size), false) AS clash,
        md5(unhex(coalesce(string_agg(hex(payload), '' ORDER BY start_pos), ''))) AS digest
    FROM stated LEFT JOIN pieces USING (transfer_id)
    GROUP BY transfer_id, filename, total_size, last_at
)"""


def send_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each file into chunks of a tenth of its size, and stage them for the receiving site."""
    files = read_table(spark, data_dir, "feed_files")
    return uploads.send_uploads(new_run(spark, "sending"), files, NOW).selectExpr(
        "transfer_id AS file_id",
        "chunk_no",
        "filename",
        "start_pos",
        "byte_count",
        "total_size",
        "md5(payload) AS md5",
    )


SEND_UPLOADS_SQL = """
SELECT file_id, (start_pos // step)::INT AS chunk_no, filename, start_pos,
    least(step, total_size - start_pos) AS byte_count, total_size,
    md5(unhex(substr(digits, 2 * start_pos + 1, 2 * step))) AS md5
FROM (
    SELECT *, unnest(range(0, greatest(total_size, 1), step)) AS start_pos
    FROM (
        SELECT file_id, filename, hex(content) AS digits, octet_length(content) AS total_size,
            greatest(total_size // 10, 1) AS step
        FROM feed_files WHERE content IS NOT NULL
    )
)
"""


def receive_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble complete transfers into files, and quarantine incomplete or invalid ones."""
    upload_chunks = read_table(spark, data_dir, "upload_chunks")
    run = new_run(spark, "receiving")
    return uploads.receive_uploads(run, upload_chunks, run.path("received")).drop(
        "folder", "error"
    )


RECEIVE_UPLOADS_SQL = f"""
SELECT transfer_id, filename, total_size, IF(sound, 'success', 'failure') AS route,
    IF(sound, digest, NULL) AS md5,
    sound AND row_number()
        OVER (PARTITION BY filename, sound ORDER BY last_at DESC, transfer_id DESC) = 1 AS stored
FROM (
    SELECT *, resume_offset = total_size AND NOT clash AND filename NOT IN ('', '.', '..')
        AND NOT contains(filename, '/') AS sound
    FROM {TRANSFERS_SQL}
)
"""


def transfer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send readable files in chunks to the same paths at another site, and return the results."""
    files = read_table(spark, data_dir, "feed_files")
    run = new_run(spark, "transfer")
    folder = without_last_slash(feed_file_path(filename=lit("")))
    upload_chunks = uploads.send_uploads(run, files.withColumn("folder", folder), NOW)
    return uploads.receive_uploads(run, upload_chunks, run.path("received")).selectExpr(
        "transfer_id AS file_id", "total_size", "route", "md5", "stored"
    )


TRANSFER_FILES_SQL = """
SELECT file_id, octet_length(content) AS total_size, 'success' AS route, md5(content) AS md5,
    true AS stored
FROM feed_files WHERE content IS NOT NULL
"""


def chunk_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute write and resume offsets from cumulative chunk sizes, and check declared offsets."""
    return chunks.chunk_offsets(read_table(spark, data_dir, "upload_chunks"))


CHUNK_OFFSETS_SQL = """
SELECT transfer_id, chunk_no, byte_count, resume_offset - byte_count AS write_offset,
    resume_offset, write_offset = start_pos AS in_step
FROM (
    SELECT *, sum(byte_count) OVER (PARTITION BY transfer_id ORDER BY chunk_no)::BIGINT
        AS resume_offset
    FROM (
        SELECT * FROM upload_chunks QUALIFY row_number() OVER (
            PARTITION BY transfer_id, chunk_no ORDER BY received_at, byte_count, start_pos) = 1
    )
)
"""


def upload_missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing byte ranges of each incomplete upload."""
    return chunks.find_missing_ranges(read_table(spark, data_dir, "upload_chunks"))


UPLOAD_MISSING_RANGES_SQL = """
WITH covered AS (
    SELECT DISTINCT transfer_id, start_pos, start_pos + octet_length(payload) AS end_pos
    FROM upload_chunks WHERE octet_length(payload) > 0
), lengths AS (
    SELECT transfer_id, max(total_size) AS total_size FROM upload_chunks GROUP BY ALL
), openings AS (
    SELECT transfer_id, end_pos AS range_start FROM covered UNION SELECT transfer_id, 0 FROM lengths
)
SELECT o.transfer_id, range_start, least(min(c.start_pos), total_size) AS range_end,
    CASE WHEN range_start = 0 AND range_end = total_size THEN 'all' WHEN range_start = 0 THEN 'head'
        WHEN range_end = total_size THEN 'tail' ELSE 'middle' END AS place
FROM openings o JOIN lengths USING (transfer_id)
LEFT JOIN covered c ON c.transfer_id = o.transfer_id AND c.end_pos > range_start
GROUP BY o.transfer_id, range_start, total_size
HAVING range_end > range_start
"""
