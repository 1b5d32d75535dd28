"""Queries that compress and decompress files in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filefeed import payloads
from filefeed.plans import compression
from filefeed.queries.common import new_run, read_table, read_tables


def compress_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress and store each file using its feed's codec. ``md5`` hashes the uncompressed bytes."""
    files, feeds = read_tables(spark, data_dir, "feed_files", "feeds")
    uncompressed_files = files.select(
        "file_id", "feed", "path", "filename", "mtime", "content", payloads.md5(files)
    )
    run = new_run(spark, "compression")
    return compression.compress_by_feed(run, uncompressed_files, feeds).select(
        "file_id",
        "codec",
        "route",
        "filename",
        "mime_type",
        "size_in",
        col("size").alias("size_out"),
        "md5",
    )


def decompress_by_mime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompress and store each packed file based on its MIME type, quarantining failures."""
    packed_files = read_table(spark, data_dir, "packed_files")
    records = compression.decompress_by_mime(
        new_run(spark, "decompression"), packed_files
    )
    return records.select(
        "pack_id", "route", "filename", "mime_type", "size", payloads.md5(records)
    )


def decompress_fixed_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompress and store each packed file using its feed's codec, quarantining failures."""
    packed_files, feeds = read_tables(spark, data_dir, "packed_files", "feeds")
    records = compression.decompress_by_feed(
        new_run(spark, "decompression"), packed_files, feeds
    )
    return records.select(
        "pack_id",
        "codec",
        "route",
        "filename",
        "mime_type",
        "size",
        payloads.md5(records),
    )


def recompress_to_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompress all packed files as gzip, and report data volumes per input MIME type."""
    packed_files = read_table(spark, data_dir, "packed_files")
    return compression.recompress(new_run(spark, "recompression"), packed_files, "gzip")


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompress by MIME type, retry failures with the feed's codec, and return the receipts."""
    packed_files, feeds = read_tables(spark, data_dir, "packed_files", "feeds")
    ledger = compression.DecompressionLedger(new_run(spark, "replay"))
    ledger.decompress(packed_files)
    ledger.replay(feeds)
    return ledger.receipts.read()
