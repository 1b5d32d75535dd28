"""Deliver files to folders, handling missing directories, quotas and filename conflicts."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, concat, isnotnull, lit, when

from filefeed import payloads
from filefeed.functions.columns import first_matching_label, optional_string_column
from filefeed.functions.paths import file_uri, is_plain_name
from filefeed.functions.permissions import strict_mode
from filefeed.functions.times import parse_file_time
from filefeed.operators import delivery
from filefeed.operators.delivery import REPLACED, WRITE_FAILED, WRITTEN
from filefeed.operators.joins import counted_side
from filefeed.operators.lineage import SEND, lineage_events
from filefeed.operators.ordering import last_row_per_group
from filefeed.routes import route_from_error
from filefeed.scratch import materialize
from filefeed.settings import CONFLICT_STRATEGIES, with_settings
from filefeed.sinks.files import write_files
from filefeed.sinks.tables import Run
from filefeed.sources.folders import find_entries
from filefeed.storage import get_mounted_path


def is_delivered() -> Column:
    return col("outcome").isin(WRITTEN, REPLACED)


def requested_metadata() -> dict[str, Column]:
    """Return the requested mtime and mode for ``write_files``. Malformed values become null."""
    return {
        "mtime": parse_file_time("set_mtime"),
        "mode": strict_mode("set_permissions"),
    }


def put_files(
    run: Run,
    files: DataFrame,
    destination: str,
    order_cols: Sequence[str],
    *,
    existing: DataFrame | None = None,
    on_conflict: Column | str = "fail",
    create_dirs: Column | bool = True,
    max_files: Column | int | None = None,
    **metadata: Column,
) -> DataFrame:
    """Write each file to ``destination/folder/filename``.

    The result matches writing the files sequentially, sorted by ``order_cols``, which must uniquely
    identify a row. ``existing`` lists entries to treat as present in addition to those on disk.
    ``metadata`` is passed to ``write_files``.

    The ``plan`` is stored before any writes, so a restart does not treat its own output as
    conflicts. Returns the stored ``receipts``: the input without payloads, plus ``target``,
    ``outcome``, ``route`` and ``error``. Each delivered file also gets a send event in ``events``.
    """
    if isinstance(on_conflict, str) and on_conflict not in CONFLICT_STRATEGIES:
        raise ValueError(f"on_conflict must be one of {', '.join(CONFLICT_STRATEGIES)}")
    rules = {"on_conflict": lit(on_conflict), "create_dirs": lit(create_dirs)}
    if max_files is not None:
        rules["max_files"] = lit(max_files)
    manifest = files.withColumns({**rules, "size": payloads.size(files)}).drop(
        *payloads.COLUMNS
    )
    plan = run.once(
        "plan",
        lambda: _build_delivery_plan(
            materialize(manifest), destination, existing, order_cols
        ),
    )

    # Skip failed files and those that a later file for the same target would overwrite.
    # The rest are written without a shuffle, unless there are too many skipped keys to broadcast.
    latest = last_row_per_group(
        plan.filter(is_delivered()).select("target", *order_cols),
        ["target"],
        *order_cols,
    )
    skipped_keys, _ = counted_side(
        plan.select(*order_cols).join(latest, list(order_cols), "left_anti")
    )
    to_write = files.join(skipped_keys, list(order_cols), "left_anti").withColumn(
        "target", _target()
    )
    write_results = write_files(to_write, destination, **metadata)
    write_errors = run.store(
        "write_errors",
        write_results.filter("error IS NOT NULL").select(
            "target", col("error").alias("write_error")
        ),
    )

    receipts = run.store("receipts", _receipts(plan, write_errors))
    uri = file_uri(lit(f"{get_mounted_path(destination)}/"), "target")
    send_events = lineage_events(
        receipts.filter(is_delivered()),
        list(order_cols),
        SEND,
        uri=uri,
        size=col("size"),
    )
    run.store("events", send_events)
    return receipts


def deliver_feed_files(
    run: Run,
    files: DataFrame,
    feeds: DataFrame,
    destination: str,
    target_entries: DataFrame | None = None,
) -> DataFrame:
    """Deliver to ``destination/FEED/target_dir`` in arrival order, using each feed's settings."""
    metadata_cols = [
        optional_string_column(files, name) for name in ("set_mtime", "set_permissions")
    ]
    folder = delivery.requested_folder().alias("folder")
    files_with_folder = files.select(
        "file_id",
        "arrived_at",
        "feed",
        folder,
        "filename",
        *payloads.get_payload_columns(files),
        *metadata_cols,
    )
    return put_files(
        run,
        with_settings(
            files_with_folder, feeds, "on_conflict", "create_dirs", "max_files"
        ),
        destination,
        ["arrived_at", "file_id"],
        existing=(
            None
            if target_entries is None
            else delivery.to_existing_entries(target_entries)
        ),
        on_conflict=col("on_conflict"),
        create_dirs=col("create_dirs"),
        max_files=col("max_files"),
        **requested_metadata(),
    )


def _build_delivery_plan(
    manifest: DataFrame,
    destination: str,
    existing: DataFrame | None,
    order_cols: Sequence[str],
) -> DataFrame:
    destination_exists = os.path.isdir(get_mounted_path(destination))
    if existing is None or destination_exists:
        listing = _list_relevant_entries(
            manifest if destination_exists else manifest.limit(0), destination
        )
        if existing is not None:
            listing = listing.unionByName(existing)
        entries = listing.groupBy("folder", "filename").agg(
            bool_or("is_dir").alias("is_dir")
        )
        existing = materialize(entries)
    return delivery.plan_delivery(manifest, existing, order_cols).withColumn(
        "target", _target()
    )


def _list_relevant_entries(manifest: DataFrame, destination: str) -> DataFrame:
    """List on-disk entries that can affect delivery. Only folders with a quota are fully listed."""
    has_quota = (
        isnotnull("max_files") if "max_files" in manifest.columns else lit(False)
    )
    files = manifest.filter("folder IS NOT NULL").withColumn("whole", has_quota)
    folders = files.groupBy("folder").agg(bool_or("whole").alias("whole"))
    filenames = files.filter(~has_quota & is_plain_name("filename")).select(
        *folders.columns, "filename"
    )
    lookups = filenames.distinct().unionByName(folders, allowMissingColumns=True)
    return find_entries(lookups, destination)


def _target() -> Column:
    return concat("folder", lit("/"), "filename")


def _receipts(plan: DataFrame, write_errors: DataFrame) -> DataFrame:
    outcome = col("outcome")
    write_failed = is_delivered() & isnotnull("write_error")
    reason = first_matching_label(
        {message: outcome == name for name, message in delivery.FAILURE_REASONS.items()}
    )
    return (
        plan.join(write_errors, "target", "left")
        .withColumns(
            {
                "outcome": when(write_failed, WRITE_FAILED).otherwise(outcome),
                "error": when(write_failed, col("write_error")).otherwise(reason),
            }
        )
        .withColumn("route", route_from_error())
        .drop("write_error")
    )
