"""Bundle a stream of files into hourly ZIPs."""

from __future__ import annotations

import os
import shutil
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from filefeed import payloads
from filefeed.functions.times import HOUR, start_of_hour
from filefeed.operators.bundles import BUNDLE_KEY, with_bundle_hour
from filefeed.operators.rowwise import map_rows
from filefeed.plans.bundles import to_flat_members
from filefeed.routes import failed
from filefeed.scratch import materialize
from filefeed.sinks.drafts import safe_join
from filefeed.sinks.tables import KeyedTable, Run, Table
from filefeed.sinks.zips import write_zips
from filefeed.storage import get_mounted_path
from filefeed.streaming.runner import for_each_batch

_MEMBERS_SCHEMA = f"feed string, zip_name string, entry_name string, {payloads.SCHEMA}"
_BUNDLE_STATS_SCHEMA = """
    feed string, zip_name string, hour timestamp, files bigint, crc_sum bigint, late_files bigint,
    last_arrival timestamp, first_batch string, last_batch string
"""
_COUNTER_COLUMNS = ["files", "crc_sum", "late_files"]
_RECEIPTS_SCHEMA = (
    "feed string, zip_name string, files bigint, route string, error string"
)


class HourlyBundler:
    """Writes ``output/FEED/HOUR.zip`` as each hourly window closes, with job tables in ``folder``.

    Members are staged in a table instead of streaming state, so a window can be any size. A window
    closes once the watermark (the latest arrival time) reaches its end plus ``grace_period``. File
    mtimes, file names and future arrival times never advance the watermark.

    Files that arrive after the grace period go to the ``late_files`` table. If a file arrived on
    time but is processed late, its ZIP is rewritten after a batch adds no further members to it.
    This avoids a rewrite on every batch while catching up. If the rewrite fails, the previous ZIP
    is moved to the ``OUTPUT-withdrawn`` folder.

    ``now`` overrides the current time, for replaying historical data.
    """

    def __init__(
        self,
        feeds: DataFrame,
        folder: str,
        output: str,
        grace_period: timedelta = timedelta(minutes=10),
        now: datetime | None = None,
    ):
        spark = feeds.sparkSession
        self._feeds = feeds
        self._folder = folder
        self._output = output
        self._open_for = HOUR + grace_period
        self._fixed_now = now
        self._members = Table(spark, f"{folder}/members", _MEMBERS_SCHEMA)
        self._tallies = KeyedTable(
            spark, f"{folder}/tallies", BUNDLE_KEY, _BUNDLE_STATS_SCHEMA
        )
        self._receipts = KeyedTable(
            spark, f"{folder}/receipts", BUNDLE_KEY, _RECEIPTS_SCHEMA
        )

    def start(
        self, files: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        columns = ["file_id", "feed", "path", "filename", "mtime", "arrived_at"]
        columns += payloads.get_payload_columns(files)
        readable_files = files.filter(payloads.is_present(files)).select(*columns)
        return for_each_batch(readable_files, self._folder, self._add_batch, interval)

    def finish(self) -> DataFrame:
        """Close all elapsed hourly windows after the stream ends and return a row per bundle."""
        is_past_hour = col("hour") < lit(start_of_hour(self._now()))
        self._close(is_past_hour, f"finish-{len(self._receipts.loads())}")
        return (
            self._tallies.read()
            .filter(is_past_hour)
            .select(*BUNDLE_KEY, *_COUNTER_COLUMNS)
            .join(
                self._receipts.read().select(*BUNDLE_KEY, "route"), BUNDLE_KEY, "left"
            )
            .fillna({"route": "empty"})
        )

    def _now(self) -> datetime:
        return self._fixed_now or datetime.now(UTC)

    def _add_batch(self, run: Run, batch: DataFrame) -> None:
        deadline = col("hour") + lit(self._open_for)
        is_late = col("arrived_at") >= deadline
        files = with_bundle_hour(batch, self._feeds)
        self._members.append(to_flat_members(files.filter(~is_late)), run.name)
        run.store("late_files", files.filter(is_late))
        self._tally(files, is_late, run.name)
        watermark_micros = (
            self._tallies.read().agg(F.max(unix_micros("last_arrival"))).first()[0]
        )
        if watermark_micros is not None:
            self._close(unix_micros(deadline) <= watermark_micros, run.name)

    def _tally(self, files: DataFrame, is_late: Column, load_id: str) -> None:
        """Merge a batch into each bundle's statistics and track which batches hold its members."""
        arrived_at = col("arrived_at")
        member_batch = when(~is_late, load_id)
        updates = files.select(
            *BUNDLE_KEY,
            "hour",
            (~is_late).cast("bigint").alias("files"),
            when(is_late, 0).otherwise(payloads.crc32(files)).alias("crc_sum"),
            is_late.cast("bigint").alias("late_files"),
            when(arrived_at <= lit(self._now()), arrived_at).alias("last_arrival"),
            member_batch.alias("first_batch"),
            member_batch.alias("last_batch"),
        )
        aggregates = [
            *(F.sum(name).alias(name) for name in _COUNTER_COLUMNS),
            *(
                F.max(name).alias(name)
                for name in ("hour", "last_arrival", "last_batch")
            ),
            F.min("first_batch").alias("first_batch"),
        ]
        self._tallies.merge(updates, load_id, aggregates)

    def _close(self, is_due: Column, load_id: str) -> None:
        """Write due bundles with no ZIP yet, or with a stale ZIP and no new members in this load."""
        zipped_counts = self._receipts.read().select(
            *BUNDLE_KEY, col("files").alias("zipped")
        )
        needs_rewrite = (col("zipped") < col("files")) & (col("last_batch") != load_id)
        pending_bundles = materialize(
            self._tallies.read()
            .join(zipped_counts, BUNDLE_KEY, "left")
            .filter(is_due & (col("files") > 0) & (isnull("zipped") | needs_rewrite))
        )
        first_batch, rewrite_count = pending_bundles.agg(
            F.min("first_batch"), count("zipped")
        ).first()
        if first_batch is None:
            return
        members = self._members.read_from(first_batch).join(
            pending_bundles, BUNDLE_KEY, "left_semi"
        )
        receipts = write_zips(members, self._output, BUNDLE_KEY).receipts
        if rewrite_count:
            failed_rewrites = failed(receipts).join(
                zipped_counts, BUNDLE_KEY, "left_semi"
            )
            withdraw_bundle = partial(_delete_bundle, get_mounted_path(self._output))
            materialize(
                map_rows(
                    failed_rewrites, withdraw_bundle, ["target"], "withdrawn boolean"
                )
            )
        self._receipts.upsert(receipts, load_id)


def _delete_bundle(output: str, target: str) -> tuple[bool]:
    path = safe_join(output, target)
    withdrawn_path = safe_join(f"{output}-withdrawn", target)
    if not os.path.isfile(path):
        return (False,)
    os.makedirs(os.path.dirname(withdrawn_path), exist_ok=True)
    shutil.move(path, withdrawn_path)
    return (True,)
