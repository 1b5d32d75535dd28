"""Bundle files into ``output_dir/FEED/yyyyMMddHHmmss.zip``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, date_trunc, isnotnull, lit

from filefeed import payloads
from filefeed.functions import names
from filefeed.functions.columns import optional_string_column
from filefeed.functions.paths import ROOT, base_name, feed_file_path
from filefeed.functions.times import start_of_hour
from filefeed.operators import bundles
from filefeed.operators.archives import filter_regular_files
from filefeed.operators.bundles import BUNDLE_KEY
from filefeed.operators.joins import counted_side
from filefeed.operators.manifests import FILE_KEY
from filefeed.operators.ordering import last_row_per_group
from filefeed.plans.archives import ENTRY_ORDER, store_entries
from filefeed.plans.release import Remover, remove_unchanged
from filefeed.routes import SUCCESS, failed, succeeded
from filefeed.sinks.tables import Run
from filefeed.sinks.zips import write_zips
from filefeed.sources.folders import ATTRIBUTES, locate_feed_files, stat_files

ZIP_RECORD_SCHEMA = (
    f"feed string, path string, filename string, absolute_path string, {ATTRIBUTES}"
)
_RELEASED_SCHEMA = """
    feed string, path string, filename string, absolute_path string, mtime timestamp,
    zip_name string, size bigint, crc32 bigint, md5 string
"""
_VERSION_KEY = [*FILE_KEY, "mtime", "md5"]


def to_flat_members(files: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert files to ZIP members named by filename only, ignoring their folders."""
    entry_name = col("filename").alias("entry_name")
    return files.select(
        *BUNDLE_KEY, *extra_cols, entry_name, *payloads.get_payload_columns(files)
    )


def bundle_hour(
    run: Run,
    files: DataFrame,
    feeds: DataFrame,
    now: datetime,
    output_dir: str,
    remover: Remover | None = None,
) -> DataFrame:
    """Write one hourly ZIP per feed, named after the hour before ``now``.

    Once a ZIP is complete, its source files are recorded in ``released`` and the ZIP is registered
    in ``zip_records``. The job is safe to rerun: released files are never bundled again, completed
    ZIPs are left unchanged, and failed bundles are retried. Files that arrive after their ZIP is
    complete stay at the source. Returns the stored ``hourly_receipts``.
    """
    released = run.table("released", _RELEASED_SCHEMA)
    previous_loads = released.loads()
    load_id = f"{run.name}-{len(previous_loads)}"
    due = bundles.select_due_files(files, feeds, now).withColumns(
        {
            "absolute_path": optional_string_column(files, "absolute_path"),
            "md5": payloads.md5(files),
        }
    )
    is_target_hour = col("zip_name") == bundles.zip_name(bundles.previous_hour(now))
    already_bundled = released.read([])
    if previous_loads:
        # Join the history against the due files' metadata only, to avoid shuffling their payloads.
        history = released.read(previous_loads)
        already_bundled, _ = counted_side(
            history.join(due.select(*_VERSION_KEY), _VERSION_KEY, "left_semi")
        )
        completed_feeds, _ = counted_side(
            history.filter(is_target_hour).select("feed").distinct()
        )
        due = due.join(completed_feeds, "feed", "left_anti").join(
            already_bundled, _VERSION_KEY, "left_anti"
        )
    members = to_flat_members(due, "path", "filename", "absolute_path", "mtime", "md5")
    write_result = write_zips(members, output_dir, BUNDLE_KEY)
    newly_bundled = released.append(
        write_result.archived().select(*released.schema.names), load_id
    )

    sources = released.read().filter(is_target_hour)
    completed_zips = sources.groupBy(*BUNDLE_KEY).agg(
        count("*").alias("files"),
        F.sum("size").alias("content_bytes"),
        F.sum("crc32").alias("crc_sum"),
        lit(SUCCESS).alias("route"),
        lit(None).cast("string").alias("error"),
    )
    outcomes = completed_zips.unionByName(
        failed(write_result.receipts).select(*completed_zips.columns)
    )
    receipts = run.table("hourly_receipts").append(outcomes, load_id)
    _register_new_zips(run, succeeded(receipts), output_dir, load_id)
    if remover:
        removals = remove_unchanged(newly_bundled.unionByName(already_bundled), remover)
        run.table("removals").append(removals, load_id)
    return receipts


def _register_new_zips(
    run: Run, completed_zips: DataFrame, output_dir: str, load_id: str
) -> None:
    """Add a metadata-only file record for each new ZIP, as its content may not fit in a row."""
    listing = completed_zips.selectExpr(
        "feed", f"'{ROOT}' AS path", "zip_name AS filename"
    )
    registered = run.table("zip_records", listing.schema).read()
    new_zips = locate_feed_files(
        listing.join(registered, FILE_KEY, "left_anti"), output_dir
    )
    run.table("zip_records").append(stat_files(new_zips), load_id)


def backfill(
    run: Run, files: DataFrame, feeds: DataFrame, now: datetime, output_dir: str
) -> DataFrame:
    """Rebuild the ZIP for every feed and completed hour, and return the stored ``receipts``."""
    eligible = bundles.with_bundle_hour(
        files.filter(payloads.is_present(files)), feeds
    ).filter(col("hour") < lit(start_of_hour(now)))
    members = to_flat_members(eligible)
    return run.once(
        "receipts", lambda: write_zips(members, output_dir, BUNDLE_KEY).receipts
    )


def bundle_with_folders(
    run: Run, files: DataFrame, now: datetime, output_dir: str
) -> DataFrame:
    """Bundle completed hours by ``mtime`` as ``FEED/path/filename``; return the stored ``index``."""
    members = files.filter(
        bundles.is_before_current_hour(now) & payloads.is_present(files)
    ).select(
        "feed",
        bundles.zip_name(date_trunc("hour", "mtime")).alias("zip_name"),
        feed_file_path().alias("entry_name"),
        *payloads.get_payload_columns(files),
    )
    return run.once(
        "index", lambda: write_zips(members, output_dir, BUNDLE_KEY).read_index()
    )


def rebundle_archives(run: Run, archives: DataFrame, output_dir: str) -> DataFrame:
    """Repack the latest copy of each report in tar archives by cycle; return the ``receipts``."""
    reports = (
        filter_regular_files(store_entries(run, archives))
        .withColumn("filename", base_name("name"))
        .withColumn("zip_name", bundles.zip_name(names.parse_cycle_hour("filename")))
        .filter(isnotnull("zip_name") & ~col("filename").contains("._"))
    )

    def write_bundles() -> DataFrame:
        latest_metadata = last_row_per_group(
            reports.drop(*payloads.COLUMNS), ["feed", "filename"], *ENTRY_ORDER
        )
        latest_reports = reports.join(
            counted_side(latest_metadata.select(*ENTRY_ORDER))[0], ENTRY_ORDER
        )
        write_result = write_zips(
            to_flat_members(latest_reports, "pack_id"), output_dir, BUNDLE_KEY
        )
        archive_counts = write_result.members.groupBy(*BUNDLE_KEY).agg(
            count_distinct("pack_id").alias("archives")
        )
        return write_result.receipts.join(archive_counts, BUNDLE_KEY, "left")

    return run.once("receipts", write_bundles)
