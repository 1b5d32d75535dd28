"""Run all feeds continuously: ingestion, delivery, notification, monitoring and source release."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from filefeed import payloads
from filefeed.connectors.clients import Brokers
from filefeed.functions.columns import integer_divide
from filefeed.operators.filters import ACCEPTED, with_verdict
from filefeed.operators.ordering import with_preceding_aggregates
from filefeed.plans.relay import relay_files
from filefeed.plans.release import Remover
from filefeed.scratch import materialize, scratch_scope
from filefeed.settings import validate_feeds, with_settings
from filefeed.sinks.tables import Run, Table
from filefeed.streaming.runner import for_each_batch

_AUDIT_SCHEMA = """
    file_id bigint, feed string, verdict string, outcome string, cluster_name string, topic string,
    value_md5 string, data_time string, released boolean
"""


@dataclass(frozen=True)
class FeedRelay:
    """Streaming equivalent of ``plans.relay.run_feeds``.

    Each micro-batch is processed in arrival order, at most ``batch_size`` files at a time. Files
    from earlier batches count toward folder limits and name conflicts, so batch boundaries do not
    affect outcomes. Job tables are stored in ``folder``. ``now`` overrides the current time, for
    replaying historical data.
    """

    feeds: DataFrame
    folder: str
    destination: str
    brokers: Brokers
    batch_size: int | None = None
    now: datetime | None = None
    target_entries: DataFrame | None = None
    remove: Remover | None = None

    def start(
        self, files: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        if self.batch_size is not None and self.batch_size < 1:
            raise ValueError("the batch size must be positive")
        validate_feeds(self.feeds)
        return for_each_batch(files, self.folder, self._take, interval)

    def accounts(self) -> DataFrame:
        """Return an audit row per file of a known feed: verdict, outcome, messages and release."""
        return Table(
            self.feeds.sparkSession, f"{self.folder}/accounts", _AUDIT_SCHEMA
        ).read()

    def _take(self, run: Run, batch: DataFrame) -> None:
        # Persist the timestamp so that a replay computes the same file ages as the first attempt.
        timestamp = lit((self.now or datetime.now(UTC)).isoformat()).alias("now")
        stored_time = run.store(
            "clock", run.spark.range(1, numPartitions=1).select(timestamp)
        )
        now = datetime.fromisoformat(stored_time.first().now)
        classified_files = with_verdict(
            with_settings(batch, self.feeds), self.feeds, now
        )
        for batch_index, files in enumerate(self._in_batches(classified_files)):
            batch_run = replace(run, name=f"{run.name}-{batch_index:09d}")
            if not batch_run.has("accounts"):
                with scratch_scope(run.spark):
                    self._relay(batch_run, files, now)

    def _in_batches(self, files: DataFrame) -> Iterator[DataFrame]:
        """Yield batches in arrival order, computing bounds from metadata to avoid a payload shuffle.

        Rows are sorted within partitions, so each batch can skip the other batches' Parquet pages.
        This requires a numeric arrival time, as Spark writes Parquet timestamps without statistics.
        """
        if self.batch_size is None:
            yield materialize(files)
            return
        with_micros = files.withColumn("_micros", unix_micros("arrived_at"))
        sorted_files = materialize(
            with_micros.sortWithinPartitions("_micros", "file_id")
        )
        arrival_keys = sorted_files.selectExpr(
            "0 AS queue", "_micros AS micros", "file_id"
        )
        ranked = with_preceding_aggregates(
            arrival_keys, ["queue"], ["micros", "file_id"], sums={"earlier": lit(1)}
        )
        sort_key = struct("micros", "file_id")
        bounds = ranked.groupBy(
            integer_divide("earlier", self.batch_size).alias("batch_no")
        ).agg(F.min(sort_key), F.max(sort_key))
        arrival_micros = col("_micros")
        file_id = col("file_id")
        for _, first, last in bounds.orderBy("batch_no").toLocalIterator():
            start = lit(first.micros)
            end = lit(last.micros)
            yield sorted_files.filter(
                arrival_micros.between(start, end)
                & ((arrival_micros > start) | (file_id >= first.file_id))
                & ((arrival_micros < end) | (file_id <= last.file_id))
            ).drop("_micros")

    def _relay(self, run: Run, files: DataFrame, now: datetime) -> None:
        accepted_files = files.filter(col("verdict") == ACCEPTED).drop("verdict")
        relay_args = self.feeds, self.destination, self.brokers
        result = relay_files(
            run, accepted_files, *relay_args, now, self.target_entries, self.remove
        )
        digest = payloads.md5(result.announcements, "msg_value").alias("value_md5")
        messages = result.announcements.select(
            "file_id", "cluster_name", "topic", digest
        )
        audit_records = (
            files.select("file_id", "feed", "verdict")
            .join(result.receipts.select("file_id", "outcome"), "file_id", "left")
            .join(messages, "file_id", "left")
            .join(
                result.status_records.select("file_id", "data_time"), "file_id", "left"
            )
            .join(
                result.released.select("file_id", lit(True).alias("released")),
                "file_id",
                "left",
            )
        )
        run.store("accounts", audit_records.fillna({"released": False}))
