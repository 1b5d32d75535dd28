"""End-to-end pipelines that deliver and announce incoming files."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    substring,
    when,
)

from filefeed import payloads
from filefeed.connectors.clients import Brokers
from filefeed.formats import tar
from filefeed.functions import names
from filefeed.functions.columns import total
from filefeed.functions.paths import base_name
from filefeed.operators.archives import is_tar, untar_files
from filefeed.operators.delivery import IGNORED
from filefeed.operators.filters import accepted_files
from filefeed.operators.joins import join_exceptions
from filefeed.operators.messages import is_sent_inline
from filefeed.plans.archives import ENTRY_ORDER
from filefeed.plans.compression import decompress_by_mime
from filefeed.plans.delivery import deliver_feed_files, is_delivered, put_files
from filefeed.plans.messages import announce_files, report_to_monitoring
from filefeed.plans.release import SOURCE, Remover, release_sources
from filefeed.routes import FAILURE, SUCCESS, failed, succeeded
from filefeed.settings import validate_feeds, with_settings
from filefeed.sinks.tables import Run
from filefeed.storage import get_mounted_path

_WHOLE_FILE = -1


class RelayResult(NamedTuple):
    """The stored output tables from relaying a batch of files."""

    receipts: DataFrame
    announcements: DataFrame
    status_records: DataFrame
    released: DataFrame


def run_feeds(
    run: Run,
    files: DataFrame,
    feeds: DataFrame,
    destination: str,
    brokers: Brokers,
    now: datetime,
    *,
    target_entries: DataFrame | None = None,
    remove: Remover | None = None,
) -> DataFrame:
    """Select, deliver, announce, report and release files using each feed's settings.

    A source is released only after its receipt is stored, and never if delivery failed. Returns the
    stored ``accounts``, with one summary row per feed.

    ``files`` must be a stored table, which may grow between runs. Files processed successfully by
    an earlier run are skipped, and failed files are retried.
    """
    validate_feeds(feeds)
    processed = succeeded(run.earlier("receipts", "file_id bigint, route string"))
    pending = files.join(processed, "file_id", "left_anti")
    accepted = accepted_files(pending, feeds, now)
    result = relay_files(
        run, accepted, feeds, destination, brokers, now, target_entries, remove
    )
    return run.store(
        "accounts", _summarize_feeds(feeds, pending, result.receipts, result.released)
    )


def relay_files(
    run: Run,
    files: DataFrame,
    feeds: DataFrame,
    destination: str,
    brokers: Brokers,
    now: datetime,
    target_entries: DataFrame | None = None,
    remove: Remover | None = None,
) -> RelayResult:
    """Deliver files, announce and report each successful delivery, and release the sources.

    Each stage reads the previous stage's stored output, so a message is sent only after its file is
    written and references the delivered copy. Failed files go to ``dead_letters``.
    """
    receipts = deliver_feed_files(run, files, feeds, destination, target_entries)
    folder = concat(lit(f"{get_mounted_path(destination)}/"), "folder", lit("/"))
    delivered = receipts.filter(is_delivered()).select(
        "file_id",
        "feed",
        "filename",
        "size",
        "arrived_at",
        folder.alias("absolute_path"),
    )
    inline_files = with_settings(files, feeds, "structured").filter(is_sent_inline())
    inline_payloads = inline_files.select(
        "file_id", *payloads.get_payload_columns(files)
    )
    delivered_with_payloads = delivered.join(inline_payloads, "file_id", "left")
    announcements = announce_files(run, delivered_with_payloads, feeds, brokers, now)
    status_records = report_to_monitoring(run, delivered, feeds, brokers, now)
    failures = failed(receipts).select("file_id", "outcome", "error")
    run.store("dead_letters", join_exceptions(files.drop("error"), failures, "file_id"))

    releasable = with_settings(succeeded(receipts), feeds.filter("NOT keep_source"))
    sources = files.withColumn("md5", payloads.md5(files)).select(
        "file_id", "feed", *SOURCE
    )
    released = release_sources(
        run, sources.join(releasable, "file_id", "left_semi"), remove
    )
    return RelayResult(receipts, announcements, status_records, released)


def _summarize_feeds(
    feeds: DataFrame, files: DataFrame, receipts: DataFrame, released: DataFrame
) -> DataFrame:
    delivery_stats = receipts.groupBy("feed").agg(
        count("*").alias("picked"),
        count_if(is_delivered()).alias("delivered"),
        count_if(col("outcome") == IGNORED).alias("ignored"),
        count_if(col("route") != SUCCESS).alias("failed"),
        total(when(is_delivered(), col("size"))).alias("delivered_bytes"),
        count_if(is_delivered() & names.is_correction("filename")).alias("corrections"),
    )
    return (
        feeds.select("feed")
        .join(files.groupBy("feed").agg(count("*").alias("files")), "feed", "left")
        .join(delivery_stats, "feed", "left")
        .join(
            released.groupBy("feed").agg(count("*").alias("sources_released")),
            "feed",
            "left",
        )
        .fillna(0)
    )


def unpack_and_deliver(run: Run, archives: DataFrame, destination: str) -> DataFrame:
    """Decompress, untar, and deliver each file to ``destination/FEED/DAY`` by filename timestamp.

    Files without a timestamp go to ``undated``. On a filename conflict, the first file is kept.
    Inputs that cannot be decompressed or untarred go to ``quarantine`` with their payload and the
    failed ``step``. Returns the delivery receipts, plus an ``unreadable`` row for each such input.
    """
    decompressed = decompress_by_mime(run.step("decompression"), archives)
    valid_files = succeeded(decompressed).select(
        "pack_id", "feed", "filename", "mtime", *payloads.COLUMNS
    )
    entries = run.store(
        "entries", untar_files(valid_files.filter(is_tar()), run.spool), ["route"]
    )

    def get_failures(df: DataFrame, step: str) -> DataFrame:
        return failed(df).select("pack_id", lit(step).alias("step"), "error")

    failures = get_failures(decompressed, "decompress").unionByName(
        get_failures(entries, "untar")
    )
    quarantine = run.store("quarantine", join_exceptions(archives, failures, "pack_id"))

    non_tar_files = valid_files.filter(~is_tar()).withColumn(
        "entry_no", lit(_WHOLE_FILE)
    )
    tar_members = entries.filter(col("kind") == tar.FILE).withColumn(
        "filename", base_name("name")
    )
    day = coalesce(substring("name_time", 1, 10), lit("undated"))
    to_deliver = (
        non_tar_files.unionByName(tar_members.select(*non_tar_files.columns))
        .withColumn("name_time", names.filename_time("filename"))
        .withColumns(
            {"folder": concat_ws("/", "feed", day), "md5": payloads.md5(non_tar_files)}
        )
    )
    unreadable = quarantine.select(
        "pack_id",
        lit(_WHOLE_FILE).alias("entry_no"),
        lit("unreadable").alias("outcome"),
        lit(FAILURE).alias("route"),
        "error",
    )
    receipts = put_files(run, to_deliver, destination, ENTRY_ORDER)
    return receipts.unionByName(unreadable, allowMissingColumns=True)
