"""Keep, move or delete remote source files after their fetch results are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from filefeed.connectors.clients import LOGIN_KEY, SiteClient
from filefeed.functions import paths
from filefeed.functions.columns import first_matching_label, regexp_full_match
from filefeed.operators.joins import join_summary
from filefeed.operators.ordering import first_row_per_group
from filefeed.routes import succeeded
from filefeed.sinks.tables import Run

KEPT = "kept"
MOVED = "moved"
BLOCKED = "blocked"
DELETED = "deleted"

_ENTRY_KEY = ["host", "remote_path"]


def complete_sources(
    run: Run, client: SiteClient, fetched: DataFrame, entries: DataFrame | None = None
) -> DataFrame:
    """Keep, move or delete the source of each stored, successful fetch and return ``completions``.

    The earliest move or delete request for a file takes precedence. The file is marked ``blocked``
    with a warning if the client does not confirm the action, or if the move target already exists
    or is also requested for an entry with a lower ID.

    The ``listing`` table holds ``entries`` with the actions applied. If ``entries`` is omitted, the
    affected folders are listed first.
    """
    requested_actions = _get_requested_actions(succeeded(fetched))
    if entries is None:
        entries = run.once(
            "entries", lambda: _list_affected_folders(client, requested_actions)
        )
    plan = run.store("plan", _plan_completions(requested_actions, entries))
    is_move = (col("action") == MOVED) & isnull("warning")
    is_deletion = col("action") == DELETED
    to_move, to_delete = (
        plan.filter(condition).drop("warning") for condition in (is_move, is_deletion)
    )
    attempts = client.move(to_move).unionByName(client.delete(to_delete))
    action = when(isnotnull("warning"), BLOCKED).otherwise(col("action"))
    final_path = when(is_move, col("final_path")).when(~is_deletion, col("remote_path"))
    completions = run.store(
        "completions",
        attempts.withColumnRenamed("error", "warning")
        .unionByName(plan.filter(~is_move & ~is_deletion))
        .withColumn("action", action)
        .withColumn("final_path", final_path),
    )
    run.store("listing", _apply_completions_to_listing(entries, completions))
    return completions


def _list_affected_folders(
    client: SiteClient, requested_actions: DataFrame
) -> DataFrame:
    """List the entries in the source and target folders of the requested actions."""
    file_paths = requested_actions.select(
        *LOGIN_KEY, explode(array("remote_path", "final_path")).alias("path")
    )
    folders = (
        file_paths.select(*LOGIN_KEY, paths.parent_folder("path").alias("folder"))
        .dropna()
        .distinct()
    )
    listing = client.entries(folders).dropDuplicates(["host", "folder", "name"])
    entries = listing.drop("port", "login").withColumnRenamed("folder", "parent")
    return entries.withColumn("entry_id", xxhash64("host", "parent", "name"))


def _with_entry_path(entries: DataFrame) -> DataFrame:
    return entries.withColumn("remote_path", concat("parent", "name"))


def _get_requested_actions(fetched: DataFrame) -> DataFrame:
    action = first_matching_label(
        {
            DELETED: regexp_full_match("completion", "(?i)delete"),
            MOVED: regexp_full_match("completion", "(?i)move") & (col("move_to") != ""),
        },
        KEPT,
    )
    folder = paths.with_trailing_slash(
        paths.resolve_path("home_dir", "move_to", backslashes=True)
    )
    return fetched.select(
        *LOGIN_KEY,
        "home_dir",
        "remote_path",
        "version",
        "requested_at",
        "request_id",
        action.alias("action"),
        when(action == MOVED, concat(folder, paths.base_name("remote_path"))).alias(
            "final_path"
        ),
    )


def _plan_completions(requested_actions: DataFrame, entries: DataFrame) -> DataFrame:
    listing = _with_entry_path(entries).select(*_ENTRY_KEY, "entry_id")
    selected_actions = first_row_per_group(
        requested_actions,
        _ENTRY_KEY,
        col("action") == KEPT,
        "requested_at",
        "request_id",
    ).join(listing, _ENTRY_KEY)

    moves = selected_actions.filter(col("action") == MOVED)
    existing_paths = listing.select("host", col("remote_path").alias("final_path"))
    target_assignments = (
        moves.groupBy("host", "final_path")
        .agg(F.min("entry_id").alias("claimed_by"))
        .join(existing_paths, ["host", "final_path"], "left_anti")
    )
    warning = when(
        ~col("claimed_by").eqNullSafe(col("entry_id")), "the target path is taken"
    )
    return (
        join_summary(moves, target_assignments, ["host", "final_path"], "left")
        .select(*selected_actions.columns, warning.alias("warning"))
        .unionByName(
            selected_actions.filter(col("action") != MOVED), allowMissingColumns=True
        )
    )


def _apply_completions_to_listing(
    entries: DataFrame, completions: DataFrame
) -> DataFrame:
    remaining_entries = (
        entries.join(
            completions.select("entry_id", "action", "final_path"), "entry_id", "left"
        )
        .filter(~col("action").eqNullSafe(DELETED))
        .withColumn("parent", coalesce(paths.parent_folder("final_path"), "parent"))
        .select(*entries.columns)
    )
    created_folders = (
        completions.filter(col("action") == MOVED)
        .withColumn("folder", explode(paths.enclosing_folders("final_path")))
        .filter(~col("home_dir").startswith(col("folder")))
        .select("host", paths.without_last_slash("folder").alias("remote_path"))
        .distinct()
        .join(_with_entry_path(entries), _ENTRY_KEY, "left_anti")
        .select(
            "host",
            paths.parent_folder("remote_path").alias("parent"),
            paths.base_name("remote_path").alias("name"),
            lit("dir").alias("kind"),
            lit(True).alias("readable"),
        )
    )
    return remaining_entries.unionByName(created_folders, allowMissingColumns=True)
