"""Deliver files from a stream and publish notifications for them."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, isnull, lit, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from filefeed import payloads
from filefeed.connectors.clients import Brokers
from filefeed.functions.columns import first_matching_label
from filefeed.operators.delivery import requested_folder
from filefeed.operators.joins import counted_side, join_exceptions
from filefeed.operators.ordering import last_row_per_group
from filefeed.plans.compression import decompress_by_mime
from filefeed.plans.messages import announce_files
from filefeed.routes import succeeded
from filefeed.settings import with_settings
from filefeed.sinks.files import write_files
from filefeed.sinks.tables import KeyedTable, Run, Table
from filefeed.streaming.runner import for_each_batch

_ENTRY_KEY = ["feed", "target_dir", "name"]
_CURRENT_VERSIONS_SCHEMA = """
    feed string, target_dir string, name string, arrived_at timestamp, file_id bigint,
    size bigint, md5 string
"""
_NOTIFICATIONS_SCHEMA = f"""
    pack_id bigint, filename string, size bigint, cluster_name string, topic string,
    msg_key string, msg_value binary, spilled {payloads.SPILLED_TYPE}
"""


class ContinuousDelivery:
    """Maintains the latest version of each file in ``destination/FEED/target_dir``.

    A table in ``folder`` tracks the current version at each path, so older versions read out of
    order are ignored. Failed files go to ``dead_letters``. ``target_entries`` lists the initial
    contents of the destination.
    """

    def __init__(self, target_entries: DataFrame, folder: str, destination: str):
        self._entries = target_entries
        self._folder = folder
        self._destination = destination
        self._standing = KeyedTable(
            target_entries.sparkSession,
            f"{folder}/standing",
            _ENTRY_KEY,
            _CURRENT_VERSIONS_SCHEMA,
        )

    def start(
        self, files: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        renamed = files.withColumnRenamed("filename", "name")
        projected = renamed.select(
            *_ENTRY_KEY, "arrived_at", "file_id", *payloads.get_payload_columns(files)
        )
        return for_each_batch(projected, self._folder, self._deliver, interval)

    def holdings(self) -> DataFrame:
        """Return all destination entries. ``file_id`` is null for unchanged initial entries."""
        delivered = self._standing.read().drop("arrived_at")
        unchanged = self._entries.join(delivered, _ENTRY_KEY, "left_anti")
        return delivered.unionByName(
            unchanged.select(*_ENTRY_KEY, "size"), allowMissingColumns=True
        )

    def _deliver(self, run: Run, batch: DataFrame) -> None:
        subfolders, _ = counted_side(self._entries.filter("is_dir").select(*_ENTRY_KEY))
        error = first_matching_label(
            {
                "the file has no content": ~payloads.is_present(batch),
                "the folder is not a plain name": requested_folder().isNull(),
            }
        )
        valid_files = batch.filter(error.isNull())
        version = struct("arrived_at", "file_id")
        current_versions = self._standing.read(matching=batch).select(
            *_ENTRY_KEY, version.alias("standing")
        )
        # Sorting by name would make all tasks contend for the same folder lock at once. Prefixing
        # the key with a hash spreads writes across folders and is also faster to sort by.
        key_hash = xxhash64(*_ENTRY_KEY)
        join_keys = ["scatter", *_ENTRY_KEY]
        newer_files = (
            last_row_per_group(
                valid_files.withColumn("scatter", key_hash),
                join_keys,
                "arrived_at",
                "file_id",
            )
            .join(current_versions.withColumn("scatter", key_hash), join_keys, "left")
            .join(subfolders.withColumn("scatter", key_hash), join_keys, "left_anti")
            .filter(isnull("standing") | (version > col("standing")))
            .select(
                *batch.columns,
                concat_ws("/", *_ENTRY_KEY).alias("target"),
                payloads.size(batch),
                payloads.md5(batch),
            )
        )
        write_results = run.store("writes", write_files(newer_files, self._destination))
        failures = [
            batch.withColumn("error", error).filter("error IS NOT NULL"),
            valid_files.join(subfolders, _ENTRY_KEY, "left_semi").withColumn(
                "error", lit("the name belongs to a subfolder")
            ),
            join_exceptions(
                batch, write_results.select("file_id", "error").dropna(), "file_id"
            ),
        ]
        run.store("dead_letters", reduce(DataFrame.unionByName, failures))
        self._standing.upsert(write_results.filter("error IS NULL"), run.name)


class DecompressingNotifier:
    """Decompresses files from known feeds by MIME type and publishes notifications for them.

    Dead letters and their payloads go to the ``failure`` partition of ``records`` in ``folder``.
    Messages report ``source_root/FEED`` as the file's folder. ``now`` overrides their timestamp.
    """

    def __init__(
        self,
        feeds: DataFrame,
        folder: str,
        brokers: Brokers,
        source_root: str,
        now: datetime | None = None,
    ):
        self._feeds = feeds
        self._folder = folder
        self._brokers = brokers
        self._source_root, self._now = source_root, now
        self.announcements = Table(
            feeds.sparkSession, f"{folder}/announcements", _NOTIFICATIONS_SCHEMA
        )

    def start(
        self, compressed_files: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        return for_each_batch(compressed_files, self._folder, self._announce, interval)

    def _announce(self, run: Run, batch: DataFrame) -> None:
        records = decompress_by_mime(run, with_settings(batch, self._feeds))
        folder = concat(lit(f"{self._source_root}/"), "feed", lit("/"))
        files = succeeded(records).select(
            "pack_id",
            "feed",
            "filename",
            "size",
            *payloads.COLUMNS,
            folder.alias("absolute_path"),
        )
        announce_files(
            run, files, self._feeds, self._brokers, self._now or datetime.now(UTC)
        )
