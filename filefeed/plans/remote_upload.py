"""Upload each feed's files to its remote site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnotnull, isnull, lit, nullif, when

from filefeed import payloads
from filefeed.connectors.clients import LOGIN_KEY, SiteClient
from filefeed.functions import paths
from filefeed.functions.columns import first_matching_label
from filefeed.functions.permissions import rwx_to_mode
from filefeed.functions.times import COMPACT_TIME_FORMAT, format_file_time
from filefeed.operators.joins import counted_side, join_summary
from filefeed.operators.ordering import last_row_per_group
from filefeed.plans.remote import find_reachable_sites
from filefeed.settings import broadcast_if_small, with_settings
from filefeed.sinks.tables import Run

UPLOADED = "uploaded"

_ENTRY_KEY = ["host", "remote_path"]


def upload_feed_files(
    run: Run, client: SiteClient, files: DataFrame, feeds: DataFrame, sites: DataFrame
) -> DataFrame:
    """Upload files to ``target_dir`` under the home directory on their feed's ``upload_host``.

    Returns the stored ``receipts``. Uploads overwrite existing files, so only the latest arrival
    for each remote path is transferred. Its ``survives`` flag is set if the upload succeeds.
    """
    plan = run.once(
        "plan",
        lambda: _plan_uploads(
            client, files, feeds, find_reachable_sites(run, client, sites)
        ),
    )
    latest = last_row_per_group(
        plan.filter("remote_path IS NOT NULL"), _ENTRY_KEY, "arrived_at", "file_id"
    )
    mode = nullif(rwx_to_mode("set_permissions"), lit(-1)).bitwiseAND(0o777)
    targets, _ = counted_side(latest.select("file_id", *LOGIN_KEY, "remote_path"))
    sources = files.select(
        "file_id", *payloads.get_payload_columns(files), "mtime", mode.alias("mode")
    )
    transfers = run.store(
        "transfers", client.upload(sources.join(targets, "file_id"))
    ).select(*_ENTRY_KEY, col("file_id").alias("survivor"), "error", "warning")
    receipts = plan.join(transfers, _ENTRY_KEY, "left").withColumns(
        {
            "outcome": when(isnotnull("error"), "upload_failed").otherwise(
                col("outcome")
            ),
            "survives": isnull("error") & col("survivor").eqNullSafe(col("file_id")),
        }
    )
    return run.store("receipts", receipts.drop("survivor"))


def _plan_uploads(
    client: SiteClient, files: DataFrame, feeds: DataFrame, sites: DataFrame
) -> DataFrame:
    home_dirs = sites.select(*LOGIN_KEY, col("home_dir").alias("folder"))
    existing_entries = client.entries(home_dirs).selectExpr(
        "host", "name AS target_dir", "true AS present"
    )
    accessible_dirs = client.subfolders(home_dirs, follow_links=False).selectExpr(
        "host", "name AS target_dir", "true AS enterable"
    )
    outcome = first_matching_label(
        {
            "invalid": col("unreadable") | ~paths.is_plain_name("target_dir"),
            "unreachable": isnull("folder"),
            "no_folder": isnull("enterable")
            & (isnotnull("present") | ~col("create_dirs")),
        },
        UPLOADED,
    )
    is_invalid = ~payloads.is_present(files) | ~paths.is_plain_name("filename")
    upload_feeds = feeds.withColumnRenamed("upload_host", "host").filter(
        "host IS NOT NULL"
    )
    flagged_files = files.withColumn("unreadable", is_invalid)
    files_with_site = with_settings(
        flagged_files, upload_feeds, "host", "create_dirs"
    ).join(broadcast_if_small(home_dirs), "host", "left")
    join_keys = ["host", "target_dir"]
    folders = existing_entries.join(accessible_dirs, join_keys, "left")
    is_uploaded = col("outcome") == UPLOADED
    remote_path = concat("folder", "target_dir", lit("/"), "filename")
    return (
        join_summary(files_with_site, folders, join_keys, "left")
        .withColumn("outcome", outcome)
        .select(
            "file_id",
            "arrived_at",
            *LOGIN_KEY,
            "outcome",
            when(is_uploaded, remote_path).alias("remote_path"),
            when(is_uploaded, format_file_time("mtime", COMPACT_TIME_FORMAT)).alias(
                "remote_mtime"
            ),
        )
    )
