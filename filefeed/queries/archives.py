"""Queries that extract tar archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filefeed import payloads
from filefeed.operators.archives import is_sidecar
from filefeed.plans import archives
from filefeed.queries.common import new_run, read_table


def untar_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entry of each valid tar archive. Entry contents remain in a stored table."""
    packed_files = read_table(spark, data_dir, "packed_files")
    entries = archives.store_entries(new_run(spark, "untar"), packed_files).filter(
        "entry_no IS NOT NULL"
    )
    metadata_columns = ["pack_id", "entry_no", "name", "kind", "size"]
    return entries.select(
        *metadata_columns, payloads.md5(entries), is_sidecar().alias("sidecar")
    )


def extract_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every tar archive into its feed's folder, and return one receipt per archive."""
    packed_files = read_table(spark, data_dir, "packed_files")
    run = new_run(spark, "extraction")
    receipts = archives.extract_archives(
        run, packed_files, run.path("destination")
    ).receipts
    return receipts.select(
        "pack_id", "route", "root_dir", "folders", "files", "file_bytes"
    )


def extract_without_sidecars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every tar archive, skipping top-level sidecars, and list the resulting files."""
    packed_files = read_table(spark, data_dir, "packed_files")
    run = new_run(spark, "extraction")
    result = archives.extract_archives(
        run, packed_files, run.path("destination"), keep_sidecars=False
    )
    return result.files.select(
        "feed", "member_path", "pack_id", "size", "md5", "versions"
    )


def unpack_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively extract nested archives and compressed members, and list the resulting items."""
    packed_files = read_table(spark, data_dir, "packed_files")
    items = archives.store_unpacked_items(new_run(spark, "unpacking"), packed_files)
    return items.select(
        "pack_id", "trail", "name", "depth", "status", "size", payloads.md5(items)
    )
