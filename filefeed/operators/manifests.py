"""Metadata-only operations on file listings: merge, subtract, batch, look up and compare."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat,
    count,
    floor,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    struct,
    unix_micros,
    xxhash64,
)

from filefeed import payloads
from filefeed.functions.columns import first_matching_label
from filefeed.functions.paths import base_name, file_uri, parent_folder
from filefeed.operators.filters import filter_hidden
from filefeed.operators.joins import join_summary
from filefeed.operators.lineage import RECEIVE, SEND, of_kind
from filefeed.operators.ordering import (
    first_row_per_group,
    top_n_per_group,
    last_row_per_group,
    with_preceding_aggregates,
)
from filefeed.settings import with_settings

FILE_KEY = ["feed", "path", "filename"]


def merge_listings(poll_results: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Merge poll results and the folder snapshot into one row per file.

    ``size`` and ``mtime`` come from the snapshot, falling back to the latest poll result. Ties are
    broken by the lowest ``poller``.
    """
    latest_per_poller = last_row_per_group(
        poll_results.select(*FILE_KEY, "size", "mtime", "poller", "polled_at"),
        [*FILE_KEY, "poller"],
        "polled_at",
    )
    combined = latest_per_poller.unionByName(
        snapshot.select(*FILE_KEY, "size", "mtime"), allowMissingColumns=True
    )
    source_priority = struct(isnotnull("poller"), -unix_micros("polled_at"), "poller")
    return (
        combined.groupBy(*FILE_KEY)
        .agg(
            min_by(struct("size", "mtime"), source_priority).alias("best"),
            bool_or(isnull("poller")).alias("in_snapshot"),
            count("poller").alias("pollers"),
        )
        .select(*FILE_KEY, "best.size", "best.mtime", "in_snapshot", "pollers")
    )


def new_files(
    poll_results: DataFrame, events: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Return listed files never received, plus fully processed ones in ``keep_source`` feeds.

    In-flight files are always excluded.
    """
    sent = of_kind(events, SEND).select("record_id", lit(True).alias("sent")).distinct()
    received = (
        join_summary(of_kind(events, RECEIVE), sent, ["record_id"], "left")
        .groupBy("uri")
        .agg(bool_and(isnotnull("sent")).alias("all_processed"))
    )
    listed = poll_results.groupBy(
        "feed", file_uri("absolute_path", "filename").alias("uri")
    ).agg(F.max("polled_at").alias("last_seen"))
    return (
        with_settings(listed, feeds, "keep_source")
        .join(received, "uri", "left")
        .filter("all_processed IS NULL OR (all_processed AND keep_source)")
        .select(
            "feed", "uri", "last_seen", isnotnull("all_processed").alias("taken_before")
        )
    )


def take_batch(
    files: DataFrame, batch_size: int = 10, ordered: bool = False
) -> DataFrame:
    """Return up to ``batch_size`` files, sorting by full path first if ``ordered`` is set."""
    return (
        files.orderBy(concat("absolute_path", "filename")) if ordered else files
    ).limit(batch_size)


def next_batch(files: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return each feed's first ``batch_size`` visible files by full path, with ``batch_pos``."""
    max_batch_size = feeds.agg(F.max("batch_size")).first()[0] or 0
    pending = with_settings(filter_hidden(files), feeds, "batch_size").select(
        "feed",
        "batch_size",
        "file_id",
        concat("absolute_path", "filename").alias("full_path"),
    )
    batch = top_n_per_group(
        pending, ["feed"], ["full_path", "file_id"], col("batch_size"), max_batch_size
    )
    return batch.select(
        "feed", col("position").alias("batch_pos"), "file_id", "full_path"
    )


def number_batches(
    files: DataFrame, keys: list[str], order_by: list[str], batch_size: int
) -> DataFrame:
    """Add a 1-based ``batch_no`` that splits each ordered group into batches of ``batch_size``."""
    if batch_size < 1:
        raise ValueError("the batch size must be positive")
    ranked = with_preceding_aggregates(files, keys, order_by, sums={"batch_no": lit(1)})
    return ranked.withColumn(
        "batch_no", (floor(col("batch_no") / batch_size) + 1).cast("int")
    )


def lookup_files(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each ``host`` and ``remote_path`` to the first entry with that name in its folder.

    Name matching is case-insensitive. Adds the entry's columns (null if unmatched) and
    ``exact_case``.
    """
    join_keys = ["host", "parent", "folded_name"]
    candidates = first_row_per_group(
        entries.withColumn("folded_name", lower("name")), join_keys, "entry_id"
    )
    name = base_name("remote_path")
    keyed_requests = requests.withColumns(
        {"parent": parent_folder("remote_path"), "folded_name": lower(name)}
    )
    matched = join_summary(keyed_requests, candidates, join_keys, "left").drop(
        "folded_name"
    )
    return matched.withColumn("exact_case", col("name") == name)


def compare_with_local(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Return each visible remote file's sync ``status`` against the latest same-name local file."""
    local_files = files.select(
        col("filename").alias("name"),
        "arrived_at",
        "file_id",
        col("size").alias("local_size"),
        col("mtime").alias("local_mtime"),
        (~payloads.is_present(files)).alias("unreadable"),
    )
    status = first_matching_label(
        {
            "missing": isnull("file_id"),
            "unreadable": col("unreadable"),
            "size_differs": col("size") != col("local_size"),
            "newer": col("mtime") > col("local_mtime"),
        },
        "current",
    )
    remote_files = entries.filter(
        (col("kind") == "file") & ~col("name").startswith(".")
    )
    latest_local = last_row_per_group(local_files, ["name"], "arrived_at", "file_id")
    return join_summary(remote_files, latest_local, ["name"], "left").select(
        "entry_id",
        "host",
        concat("parent", "name").alias("remote_file"),
        xxhash64("entry_id", "size", "mtime").alias("version_id"),
        "file_id",
        status.alias("status"),
    )
