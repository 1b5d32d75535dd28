"""End-to-end outbound pipeline: bundle files on disk and send the ZIPs to another site in chunks.

The two sites share only the ``carrier`` table. The receiving site runs ``uploads.receive_uploads``
on it, which writes each ZIP to its feed's folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, xxhash64

from filefeed.operators.bundles import is_due
from filefeed.plans.bundles import ZIP_RECORD_SCHEMA, bundle_hour
from filefeed.plans.release import Remover
from filefeed.scratch import materialize, make_scratch_path, scratch_scope
from filefeed.settings import validate_feeds, with_settings
from filefeed.sinks.tables import Run
from filefeed.sources import folders
from filefeed.sources.chunks import read_chunks
from filefeed.spool import Spool

CARRIER_SCHEMA = """
    transfer_id bigint, folder string, filename string, chunk_no int, start_pos bigint,
    byte_count bigint, payload binary, total_size bigint, received_at timestamp
"""


def ship_bundles(
    run: Run,
    root: str,
    feeds: DataFrame,
    now: datetime,
    output_dir: str,
    remove: Remover | None = None,
) -> DataFrame:
    """Bundle due files from ``root/FEED`` into ``output_dir`` and append new ZIPs to ``carrier``.

    See ``bundles.bundle_hour`` for rerun behavior, source file handling and the returned receipts.
    """
    spark = run.spark
    validate_feeds(feeds)
    with scratch_scope(spark):
        listing = folders.stat_files(
            folders.spread_files(folders.list_feed_files(spark, root))
        )
        due_files = (
            with_settings(listing, feeds, "time_type")
            .filter(is_due(now))
            .drop("time_type")
        )
        spool = Spool.of(spark, make_scratch_path(spark, "payloads"))
        # Read in a separate stage so each task uses only one Python worker.
        loaded = folders.load_content(
            folders.spread_files(materialize(due_files)), spool
        )
        receipts = bundle_hour(run, materialize(loaded), feeds, now, output_dir, remove)

    chunk_table = run.table("carrier", CARRIER_SCHEMA)
    zip_records = run.table("zip_records", ZIP_RECORD_SCHEMA).read()
    zips = zip_records.select(
        xxhash64("feed", "filename").alias("transfer_id"),
        col("feed").alias("folder"),
        "filename",
        concat("absolute_path", "filename").alias("location"),
        "size",
        lit(now).alias("received_at"),
    )
    chunks = read_chunks(zips.join(chunk_table.read(), "transfer_id", "left_anti"))
    chunk_table.append(
        chunks.select(*chunk_table.schema.names),
        f"{run.name}-{len(chunk_table.loads())}",
    )
    return receipts
