"""Current and projected quota usage of destination folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if

from filefeed import payloads
from filefeed.functions.columns import first_matching_label
from filefeed.operators import delivery
from filefeed.scratch import materialize
from filefeed.settings import with_settings


def estimate_folder_capacity(
    files: DataFrame, target_entries: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Dry-run delivery and report the capacity of each folder with a quota.

    Counts existing entries (``holds``), pending deliverable files (``waiting``), and those that
    would be rejected because the folder is full or missing (``turned_away``). ``status`` is ``ok``
    if none are rejected; otherwise ``no_folder``, ``full`` (already at quota) or ``overflowing``.
    """
    folder_cols = ["feed", "target_dir", "max_files"]
    order_cols = ["arrived_at", "file_id"]
    quota_feeds = feeds.filter("max_files IS NOT NULL")
    manifest = with_settings(
        files, quota_feeds, "on_conflict", "create_dirs", "max_files"
    ).select(
        *folder_cols,
        *order_cols,
        "filename",
        "on_conflict",
        "create_dirs",
        delivery.requested_folder().alias("folder"),
        payloads.size(files),
    )
    existing = delivery.to_existing_entries(target_entries)
    planned = delivery.plan_delivery(materialize(manifest), existing, order_cols)
    outcome = col("outcome")
    pending = planned.filter(outcome != delivery.INVALID).select(
        *folder_cols, "outcome"
    )
    current_entries = with_settings(target_entries, quota_feeds, "max_files").select(
        *folder_cols
    )
    current_count = count_if(outcome.isNull())
    rejected_count = count_if(outcome.isin(delivery.FULL, delivery.NO_FOLDER))
    status = first_matching_label(
        {
            "ok": rejected_count == 0,
            "no_folder": bool_or(outcome == delivery.NO_FOLDER),
            "full": current_count >= col("max_files"),
        },
        "overflowing",
    )
    entries = pending.unionByName(current_entries, allowMissingColumns=True)
    return entries.groupBy(*folder_cols).agg(
        current_count.alias("holds"),
        count(outcome).alias("waiting"),
        rejected_count.alias("turned_away"),
        status.alias("status"),
    )
