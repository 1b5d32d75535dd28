"""Shared helpers for starting streaming jobs.

A job stores its checkpoint and tables in one ``folder`` and resumes from there on restart. With a
trigger ``interval`` it runs until stopped; without one it processes all available data and stops.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from filefeed.scratch import is_local, scratch_scope
from filefeed.session import ship_package
from filefeed.sinks.tables import KeyedTable, Run, Table

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def for_each_batch(
    stream: DataFrame,
    folder: str,
    handler: Callable[[Run, DataFrame], None],
    interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process each micro-batch as a ``Run`` named by batch ID, so a replay resumes the same run."""
    spark = stream.sparkSession
    ship_package(spark)

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            handler(Run(batch.sparkSession, folder, f"batch-{batch_id:09d}"), batch)

    if interval is None:
        trigger = {"availableNow": True}
    else:
        trigger = {
            "processingTime": f"{interval // timedelta(milliseconds=1)} milliseconds"
        }
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(**trigger)
        .foreachBatch(handle_batch)
    )
    with _local_state_partitions(spark):
        return writer.start()


def append_stream(
    stream: DataFrame, table: Table, interval: timedelta | None = None
) -> StreamingQuery:
    """Append a stream's output to a table, exactly once."""
    return _write_stream(stream, table, table.append, interval)


def upsert_stream(
    stream: DataFrame, table: KeyedTable, interval: timedelta | None = None
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table, writing only changed rows."""
    return _write_stream(stream, table, table.upsert, interval)


def merge_stream(
    stream: DataFrame,
    table: KeyedTable,
    aggregates: Sequence[Column],
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Merge a stream's output into a table using ``aggregates``, exactly once."""
    return _write_stream(
        stream, table, partial(table.merge, aggregates=aggregates), interval
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def _write_stream(
    stream: DataFrame,
    table: Table | KeyedTable,
    write_batch: Callable[[DataFrame, str], object],
    interval: timedelta | None,
) -> StreamingQuery:
    def handle_batch(run: Run, batch: DataFrame) -> None:
        if table.has(run.name):
            # The batch is already written, but must be consumed for Spark to commit its state.
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch, run.name)

    return for_each_batch(stream, table.path, handle_batch, interval, "update")


@contextmanager
def _local_state_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, default new queries to one state partition per core instead of 200."""
    if (
        not is_local(spark)
        or spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None) is not None
    ):
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS_CONF)
