"""Analytics over successive listings of source folders and remote sites."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    to_date,
    when,
    xxhash64,
)

from filefeed.functions.columns import first_matching_label
from filefeed.functions.paths import enclosing_folders
from filefeed.functions.times import HOUR, period_index
from filefeed.operators.joins import join_summary
from filefeed.operators.manifests import FILE_KEY
from filefeed.operators.ordering import with_preceding_aggregates
from filefeed.scratch import materialize

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_SKETCH_BITS = 14


def listing_changes(sightings: DataFrame) -> DataFrame:
    """Return the files added, changed or removed between consecutive polls of each poller."""
    poller_key = ["feed", "poller"]
    poll_key = ["feed", "poller", "polled_at"]
    consecutive_polls = with_preceding_aggregates(
        sightings.select(*poller_key, col("polled_at").alias("next_poll")).distinct(),
        poller_key,
        ["next_poll"],
        maxima={"polled_at": "next_poll"},
        slice_by=period_index("next_poll", HOUR),
    )
    current = sightings.select(*poll_key, "path", "filename", "size", "mtime")
    # Each sighting is used twice: as the new state at its own poll and the old state at the next.
    previous = current.join(consecutive_polls, poll_key).withColumn(
        "polled_at", col("next_poll")
    )
    states = current.withColumn("is_new", lit(True)).unionByName(
        previous.select(*current.columns, lit(False).alias("is_new"))
    )
    is_new = col("is_new")
    compared = states.groupBy(*poll_key, "path", "filename").agg(
        bool_or(is_new).alias("is_there"),
        bool_or(~is_new).alias("was_there"),
        *(
            F.max(when(condition, col(col_name))).alias(f"{prefix}_{col_name}")
            for prefix, condition in (("old", ~is_new), ("new", is_new))
            for col_name in ("size", "mtime")
        ),
    )
    change = first_matching_label(
        {
            "added": ~col("was_there"),
            "removed": ~col("is_there"),
            "changed": expr("NOT (old_size <=> new_size AND old_mtime <=> new_mtime)"),
        }
    )
    return compared.select(
        *poll_key, "path", "filename", change.alias("change"), "old_size", "new_size"
    ).filter("change IS NOT NULL")


def stuck_files(
    sightings: DataFrame,
    now: datetime,
    max_gap: timedelta = timedelta(minutes=30),
    min_duration: timedelta = HOUR,
) -> DataFrame:
    """Sessionize each file's sightings and return sessions lasting at least ``min_duration``.

    A gap longer than ``max_gap`` starts a new session. Few files span ``min_duration`` at all, so
    the rest are filtered out first. Sightings within one ``max_gap`` period always share a session,
    so they are pre-aggregated to one row per period. This limits a file's window partition to a few
    rows per hour regardless of polling frequency.
    """
    period_key = [*FILE_KEY, "period"]
    candidate_files = (
        sightings.groupBy(*FILE_KEY)
        .agg((F.max("polled_at") - F.min("polled_at")).alias("span"))
        .filter(col("span") >= lit(min_duration))
    )
    candidate_sightings = materialize(
        join_summary(sightings, candidate_files, FILE_KEY, "left_semi").select(
            *FILE_KEY,
            period_index("polled_at", max_gap).alias("period"),
            "polled_at",
            "size",
        )
    )
    file_window = Window.partitionBy(*FILE_KEY).orderBy("period")
    continues_session = col("first") <= lag("last").over(file_window) + lit(max_gap)
    long_sessions = (
        candidate_sightings.groupBy(*period_key)
        .agg(F.min("polled_at").alias("first"), F.max("polled_at").alias("last"))
        .withColumn("opened", when(continues_session, None).otherwise(col("first")))
        .withColumn("first_seen", F.max("opened").over(file_window))
        .withColumn(
            "last_seen", F.max("last").over(Window.partitionBy(*FILE_KEY, "first_seen"))
        )
        .filter(col("last_seen") >= col("first_seen") + lit(min_duration))
        .select(*period_key, "first_seen", "last_seen")
    )
    return (
        candidate_sightings.join(long_sessions, period_key)
        .groupBy(*FILE_KEY, "first_seen", "last_seen")
        .agg(
            count_distinct("polled_at").alias("polls"),
            count_distinct("size").alias("sizes"),
        )
        .withColumn("ongoing", col("last_seen") >= lit(now - max_gap))
    )


def compute_folder_usage(entries: DataFrame) -> DataFrame:
    """Recursively roll up file count, bytes and mtime range for each remote folder with files."""
    direct_usage = (
        entries.filter("kind = 'file'")
        .groupBy("host", "parent")
        .agg(
            count("*").alias("files"),
            F.sum("size").alias("bytes"),
            F.min("mtime").alias("oldest"),
            F.max("mtime").alias("newest"),
        )
    )
    return (
        direct_usage.withColumn("folder", explode(enclosing_folders("parent")))
        .groupBy("host", "folder")
        .agg(
            F.sum(expr("IF(folder = parent, files, 0)")).alias("direct_files"),
            F.sum("files").alias("files"),
            F.sum("bytes").alias("total_bytes"),
            F.min("oldest").alias("oldest"),
            F.max("newest").alias("newest"),
        )
    )


def find_frequent_folders(sightings: DataFrame, percent: float = 1) -> DataFrame:
    """Find folders with at least ``percent`` of all sightings, without counting every folder.

    A fixed-size frequent-items sketch (Karp, Shenker and Papadimitriou, 2003) yields candidates
    with no false negatives. A second pass counts only those candidates, so the results are exact.
    """
    folders = sightings.select("absolute_path")
    candidates = folders.freqItems(["absolute_path"], support=percent / 200).first()[0]
    total = folders.count()
    return (
        folders.filter(col("absolute_path").isin(candidates))
        .groupBy("absolute_path")
        .agg(count("*").alias("sightings"))
        .withColumn("total_sightings", lit(total).cast("bigint"))
        .filter(col("sightings") * 100 >= percent * total)
    )


def build_daily_file_summaries(sightings: DataFrame) -> DataFrame:
    """Count sightings and build a HyperLogLog ``sketch`` of the listed files per feed and day."""
    return sightings.groupBy("feed", to_date("polled_at").alias("poll_date")).agg(
        count("*").alias("sightings"),
        hll_sketch_agg(xxhash64("path", "filename"), _SKETCH_BITS).alias("sketch"),
    )


def count_distinct_files_by_day(summaries: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct file counts per feed from the daily sketches."""
    running_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("feed").orderBy("poll_date")
    )
    return summaries.select(
        "feed",
        "poll_date",
        "sightings",
        hll_sketch_estimate("sketch").alias("files_today"),
        hll_sketch_estimate(running_sketch).alias("files_to_date"),
    )


def count_distinct_files_between(
    summaries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct files per feed over an inclusive date range from the daily sketches."""
    return (
        summaries.filter(col("poll_date").between(start_date, end_date))
        .groupBy("feed")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("files"))
    )
