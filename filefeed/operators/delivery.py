"""Plan file deliveries to target folders, with the same outcomes as sequential delivery.

Planning uses only metadata. ``files`` has ``folder`` and ``filename``, and the ``order_by`` columns
must define a total order. ``existing`` lists the current folder contents as ``folder``,
``filename`` and ``is_dir``; a null ``filename`` only indicates that the folder exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from filefeed.functions.columns import first_matching_label
from filefeed.functions.paths import is_plain_name
from filefeed.operators.joins import join_summary
from filefeed.operators.ordering import with_preceding_aggregates
from filefeed.scratch import materialize

WRITTEN = "written"
REPLACED = "replaced"
IGNORED = "ignored"
INVALID = "invalid"
NO_FOLDER = "no_folder"
FULL = "full"
CONFLICT = "conflict"
WRITE_FAILED = "write_failed"

FAILURE_REASONS = {
    INVALID: "the file has no content, or its name or folder is not a plain name",
    NO_FOLDER: "the folder does not exist and may not be created",
    FULL: "the folder holds as many entries as it may",
    CONFLICT: "the name is taken",
}

_TARGET_KEY = ["folder", "filename"]


def requested_folder() -> Column:
    """Return a record's ``feed/target_dir`` path, or null if either component is unsafe."""
    is_safe = is_plain_name("feed") & is_plain_name("target_dir")
    return when(is_safe, concat_ws("/", "feed", "target_dir"))


def to_existing_entries(target_entries: DataFrame) -> DataFrame:
    """Convert a listing of ``feed``, ``target_dir`` and ``name`` to the ``existing`` schema."""
    return target_entries.select(
        concat_ws("/", "feed", "target_dir").alias("folder"),
        col("name").alias("filename"),
        "is_dir",
    )


def resolve_conflicts(
    files: DataFrame, existing: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Set ``outcome``: the first file per unused name is written; others follow ``on_conflict``."""
    sort_key = struct(*order_by)
    first_per_target = files.groupBy(*_TARGET_KEY).agg(
        F.min(sort_key).alias("first_turn")
    )
    targets = first_per_target.join(
        existing.select(*_TARGET_KEY, "is_dir"), _TARGET_KEY, "left"
    )
    conflict_policy = col("on_conflict")
    outcome = first_matching_label(
        {
            WRITTEN: isnull("is_dir") & (sort_key == col("first_turn")),
            IGNORED: conflict_policy == "ignore",
            REPLACED: (conflict_policy == "replace") & ~col("is_dir").eqNullSafe(True),
        },
        CONFLICT,
    )
    resolved = join_summary(files, targets, _TARGET_KEY).withColumn("outcome", outcome)
    return resolved.drop("first_turn", "is_dir")


def apply_directory_quota(files: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Set ``outcome`` to ``full`` for files delivered after their folder reaches its quota.

    ``room`` is the folder's remaining capacity before delivery; null means unlimited. A full folder
    stays full, so it is enough to find the new file that exhausts the quota. Only new files in
    folders that reach their quota are ranked.
    """
    capacity = col("room")
    new_files = files.filter((col("outcome") == WRITTEN) & (capacity > 0)).select(
        "folder", "room", *order_by
    )
    full_folders = (
        new_files.groupBy("folder", "room")
        .count()
        .filter(col("count") >= capacity)
        .select("folder")
    )
    ranked = with_preceding_aggregates(
        new_files.join(full_folders, "folder", "left_semi"),
        ["folder"],
        order_by,
        sums={"earlier": lit(1)},
    )
    sort_key = struct(*order_by)
    cutoffs = ranked.filter("earlier = room - 1").select(
        "folder", sort_key.alias("last_turn")
    )
    is_full = (capacity <= 0) | (sort_key > col("last_turn"))
    return (
        files.join(cutoffs, "folder", "left")
        .withColumn("outcome", when(is_full, FULL).otherwise(col("outcome")))
        .drop("last_turn")
    )


def plan_delivery(
    files: DataFrame, existing: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add each file's ``outcome``, checking name, folder, quota and conflicts in that order.

    ``files`` must have ``size`` (null if there is no content) and the delivery settings
    ``create_dirs``, ``on_conflict`` and, if any folder has a quota, ``max_files``. Materialize the
    inputs first, since they are read several times.
    """
    entry_counts = existing.groupBy("folder").agg(count("filename").alias("held"))
    rejection_reason = first_matching_label(
        {
            INVALID: isnull("size") | isnull("folder") | ~is_plain_name("filename"),
            NO_FOLDER: isnull("held") & ~col("create_dirs"),
        }
    )
    validated = join_summary(files, entry_counts, ["folder"], "left").withColumn(
        "outcome", rejection_reason
    )
    accepted = resolve_conflicts(
        validated.filter("outcome IS NULL"), existing, order_by
    )
    if "max_files" in files.columns:
        with_capacity = accepted.withColumn(
            "room", col("max_files") - zeroifnull("held")
        )
        accepted = apply_directory_quota(materialize(with_capacity), order_by).drop(
            "room"
        )
    return validated.filter("outcome IS NOT NULL").unionByName(accepted).drop("held")
