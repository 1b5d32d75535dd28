"""Checkpoint calls to external systems so that a restart skips completed requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from filefeed.routes import succeeded
from filefeed.scratch import materialize_and_count, make_scratch_path
from filefeed.sinks.tables import Run

SLICE_SETTING = "spark.filefeed.callsPerSlice"
_CALLS_PER_CORE = 10_000

Step = Callable[[DataFrame], DataFrame]


def call_unless_settled(
    run: Run,
    table_name: str,
    requests: DataFrame,
    key: str,
    call: Step,
    settled: Step = succeeded,
) -> DataFrame:
    """Apply ``call`` to the requests that have no ``settled`` receipt, and store the receipts.

    ``key`` must uniquely identify a request. The table keeps every attempt, partitioned by
    ``route``, and the result has the latest receipt of each request. Receipts are committed in
    batches of about ``spark.filefeed.callsPerSlice``, so a restart repeats at most one batch.
    """
    receipts = run.table(table_name)
    previous_loads, completed = receipts.loads(), None
    if previous_loads:
        receipts.schema = call(requests).schema
        completed = settled(receipts.read(previous_loads)).join(
            requests, key, "left_semi"
        )
        requests = requests.join(completed, key, "left_anti")
    new_loads = []
    for index, batch in enumerate(_split_requests(requests, key), len(previous_loads)):
        new_loads.append(f"{run.name}-{index}")
        receipts.append(call(batch), new_loads[-1], ["route"])
    new_receipts = receipts.read(new_loads)
    return new_receipts if completed is None else new_receipts.unionByName(completed)


def _split_requests(requests: DataFrame, key: str) -> list[DataFrame]:
    """Split requests into batches, materialized so Spark can plan joins from their actual sizes."""
    spark = requests.sparkSession
    default_batch_size = _CALLS_PER_CORE * spark.sparkContext.defaultParallelism
    materialized, count = materialize_and_count(requests)
    num_batches = -(
        -count // int(spark.conf.get(SLICE_SETTING, str(default_batch_size)))
    )
    if num_batches <= 1:
        return [materialized]
    batched = materialized.withColumn("part", pmod(F.hash(key), num_batches))
    scratch_path = make_scratch_path(spark, "calls")
    batched.write.partitionBy("part").parquet(scratch_path)
    partitioned = spark.read.schema(batched.schema).parquet(scratch_path)
    return [
        partitioned.filter(col("part") == index).drop("part")
        for index in range(num_batches)
    ]
