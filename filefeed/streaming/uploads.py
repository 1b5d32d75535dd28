"""Incrementally reassemble uploads from a stream of chunks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from filefeed.functions.columns import first_matching_label
from filefeed.functions.times import HOUR
from filefeed.operators.chunks import (
    chunk_spans,
    compute_file_digests,
    reassemble_chunks,
    transfer_progress,
)
from filefeed.scratch import materialize
from filefeed.sinks.tables import KeyedTable, Run, Table
from filefeed.streaming.runner import for_each_batch

_CHUNKS_SCHEMA = """
    transfer_id bigint, filename string, start_pos bigint, payload binary, total_size bigint,
    received_at timestamp
"""
_BLOCKS_SCHEMA = "transfer_id bigint, total_size bigint, start_pos bigint, payload binary, batch string"
_PROGRESS_SCHEMA = """
    transfer_id bigint, total_size bigint, resume_offset bigint, last_at timestamp, clash boolean,
    md5 string, first_batch string, batch string
"""


class UploadReceiver:
    """Persists transfer progress and completed file contents to tables under ``folder``.

    Chunks are stored in a table rather than in streaming state, so transfer size is unbounded. Each
    micro-batch recomputes the affected transfers from their stored spans and digests; payloads are
    read back only to reassemble a complete file. A chunk that conflicts with a completed file
    invalidates it, no matter how late the chunk arrives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._chunks = Table(spark, f"{folder}/chunks", _CHUNKS_SCHEMA)
        self._spans = Table(spark, f"{folder}/spans")
        self._blocks = Table(spark, f"{folder}/blocks", _BLOCKS_SCHEMA)
        self._progress = KeyedTable(
            spark, f"{folder}/progress", ["transfer_id"], _PROGRESS_SCHEMA
        )

    def start(
        self, chunks: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        projected = chunks.select(*self._chunks.schema.names)
        return for_each_batch(projected, self._folder, self._add_batch, interval)

    def progress(self, now: datetime, stall_timeout: timedelta = HOUR) -> DataFrame:
        """Return each transfer's ``resume_offset`` and status: open, stalled, clash or complete."""
        is_incomplete = col("resume_offset") < col("total_size")
        status = first_matching_label(
            {
                "stalled": is_incomplete & (col("last_at") < lit(now - stall_timeout)),
                "open": is_incomplete,
                "clash": col("clash"),
            },
            "complete",
        )
        return self._progress.read().select(
            "transfer_id",
            "total_size",
            "resume_offset",
            "last_at",
            status.alias("status"),
            "md5",
        )

    def complete_files(self) -> DataFrame:
        """Return the currently complete files as ``payload`` blocks at ``start_pos`` offsets."""
        join_keys = ["transfer_id", "batch"]
        return (
            self._blocks.read()
            .join(self._progress.read(), join_keys, "left_semi")
            .drop("batch")
        )

    def _add_batch(self, run: Run, batch: DataFrame) -> None:
        chunks = self._chunks.append(batch, run.name)
        spans = self._spans.append(chunk_spans(chunks), run.name)
        existing = materialize(
            self._progress.read(spans).select("transfer_id", "first_batch")
        )
        if first_batch := existing.agg(F.min("first_batch")).first()[0]:
            history = self._spans.read_from(first_batch, before=run.name)
            spans = spans.unionByName(
                history.join(existing, "transfer_id", "left_semi")
            )
        progress = materialize(
            transfer_progress(spans).withColumn("batch", lit(run.name))
        )
        completed = progress.filter("complete").select(
            "transfer_id", "total_size", "batch"
        )
        if first_batch:
            history = self._chunks.read_from(first_batch, before=run.name)
            chunks = chunks.unionByName(
                history.join(completed, "transfer_id", "left_semi")
            )
        blocks = self._blocks.append(reassemble_chunks(chunks, completed), run.name)
        updates = (
            progress.join(compute_file_digests(blocks), "transfer_id", "left")
            .join(existing, "transfer_id", "left")
            .fillna({"first_batch": run.name})
        )
        self._progress.upsert(updates, run.name)
