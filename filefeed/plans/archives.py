"""Extract tar archives into tables and folders.

Extracted rows are stored in an ``entries`` table partitioned by ``route``. Its ``failure``
partition is the quarantine: one row per rejected archive, with its payload and the error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from filefeed import payloads
from filefeed.formats import tar
from filefeed.functions.paths import (
    normalize_path,
    enclosing_folders,
    without_last_slash,
)
from filefeed.operators import archives
from filefeed.operators.joins import counted_side, join_exceptions
from filefeed.routes import succeeded
from filefeed.scratch import materialize_and_count
from filefeed.sinks.files import make_folders, write_files
from filefeed.sinks.tables import Run

# When entries share a path, the last one in this order takes precedence.
ENTRY_ORDER = ["mtime", "pack_id", "entry_no"]

_OVERWRITTEN_REASON = "a later file or folder took its place"


@dataclass(frozen=True)
class ExtractionResult:
    """Extraction output: one ``receipts`` row per archive and one ``files`` row per file on disk."""

    receipts: DataFrame
    files: DataFrame


def store_entries(run: Run, files: DataFrame) -> DataFrame:
    """Untar the files whose names end in ``.tar`` and store the entries with their payloads."""
    entries = archives.untar_files(files.filter(archives.is_tar()), run.spool)
    return run.store("entries", entries, ["route"])


def store_unpacked_items(run: Run, files: DataFrame) -> DataFrame:
    """Unpack all nested layers and store ``items`` partitioned by status.

    Items with any status other than ``plain`` are quarantined.
    """
    items = archives.unpack_layers(files, spool=run.spool)
    return run.store(
        "items", items.withColumn("size", payloads.size(items)), ["status"]
    )


def extract_archives(
    run: Run, files: DataFrame, destination: str, *, keep_sidecars: bool = True
) -> ExtractionResult:
    """Extract all tar archives into ``destination/FEED``, later entries overwriting earlier ones.

    Rejected archives write nothing, and links are skipped. Path conflicts are last-write-wins, even
    between a file and a folder. Files displaced by a file/folder conflict, or that fail to write,
    go to ``quarantine`` with their payloads. An archive is ``released`` once all its entries are
    processed.
    """
    entries = store_entries(run, files)
    valid_entries = succeeded(
        entries if keep_sidecars else archives.drop_sidecars(entries)
    )
    planned_writes = (
        valid_entries.withColumn("member_path", normalize_path("name"))
        .filter(col("kind").isin(tar.FILE, tar.FOLDER) & (col("member_path") != ""))
        .withColumn("target", concat_ws("/", "feed", "member_path"))
        .withColumn("turn", struct(*ENTRY_ORDER))
    )
    paths = _summarize_path_writes(planned_writes)
    is_folder = col("last_folder") == greatest("last_folder", "last_file", "cleared")
    run.store(
        "folders", make_folders(paths.filter(is_folder).select("target"), destination)
    )

    # Resolve conflicts on metadata only. Payloads are not shuffled if few entries are superseded.
    members = archives.filter_regular_files(planned_writes)
    is_displaced = col("turn") < greatest("last_folder", "cleared")
    superseded, _ = counted_side(
        members.join(paths, "target")
        .filter(is_displaced | (col("turn") < col("last_file")))
        .select("turn", when(is_displaced, _OVERWRITTEN_REASON).alias("error"))
    )
    candidates = members.select(
        "turn", "feed", "member_path", "target", "pack_id", "size", *payloads.COLUMNS
    )
    to_write = candidates.join(superseded, "turn", "left_anti").withColumn(
        "md5", payloads.md5(members)
    )
    write_results = run.store("files", write_files(to_write, destination))
    errors = superseded.unionByName(write_results.select("turn", "error")).filter(
        "error IS NOT NULL"
    )
    run.once("quarantine", lambda: join_exceptions(candidates, errors, "turn"))

    receipts = run.store("receipts", _receipts(entries, write_results))
    run.store("released", succeeded(receipts).select("pack_id", "feed", "filename"))
    on_disk = write_results.filter("error IS NULL").join(
        paths.select("target", "versions"), "target"
    )
    return ExtractionResult(receipts, on_disk)


def _summarize_path_writes(planned_writes: DataFrame) -> DataFrame:
    """Find the last writes that made each path a file, required it as a folder, and ``cleared`` it.

    A path is cleared when a file replaces any of its ancestor folders.
    """
    ancestor = explode(transform(enclosing_folders("target"), without_last_slash))
    is_file = col("kind") == tar.FILE
    write_order = col("turn")
    parents = planned_writes.select(
        ancestor.alias("target"), lit(tar.FOLDER).alias("kind"), "turn"
    )
    latest_writes = (
        parents.unionByName(planned_writes.select(*parents.columns))
        .groupBy("target")
        .agg(
            F.max(when(is_file, write_order)).alias("last_file"),
            F.max(when(~is_file, write_order)).alias("last_folder"),
            count_if(is_file).alias("versions"),
        )
    )
    is_conflict = isnotnull("last_file") & isnotnull("last_folder")
    paths, conflict_count = materialize_and_count(latest_writes, is_conflict)
    conflicts = paths.filter(is_conflict) if conflict_count else paths.limit(0)
    cleared = (
        paths.select("target", ancestor.alias("above"))
        .join(conflicts.selectExpr("target AS above", "last_file AS cleared"), "above")
        .groupBy("target")
        .agg(F.max("cleared").alias("cleared"))
    )
    return paths.join(cleared, "target", "left")


def _receipts(entries: DataFrame, write_results: DataFrame) -> DataFrame:
    """Summarize each archive, counting its failed file writes in ``unwritten``."""
    failure_counts = (
        write_results.filter("error IS NOT NULL").groupBy("pack_id").count()
    )
    return (
        archives.summarize_archives(
            entries, ["pack_id", "feed", "filename", "mime_type"]
        )
        .join(failure_counts.withColumnRenamed("count", "unwritten"), "pack_id", "left")
        .fillna({"unwritten": 0})
        .withColumn("mime_type", when(isnotnull("error"), col("mime_type")))
    )
