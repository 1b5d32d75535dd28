"""Run Python on executors where Spark has no built-in: codecs, archives and external I/O.

Rows are transferred in Arrow batches. Only the named input columns are converted to Python
objects; the other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filefeed.scratch import is_local
from filefeed.session import ship_package

# A few small archives can unpack to gigabytes, so output is flushed by size, not per input batch.
# Each output batch is copied several times during transfer, all of it outside the executor's heap.
_BATCH_BYTES = 1 << 20
_BATCH_ROWS = 2048


def expand_rows(
    rows: DataFrame,
    function: Callable[..., Iterable[tuple]],
    inputs: Sequence[str],
    outputs: str,
    *,
    drop: Sequence[str] = (),
    resource: Callable[[], AbstractContextManager] | None = None,
) -> DataFrame:
    """Flat-map each row to one output row per tuple that ``function(*inputs)`` yields.

    The tuples populate the columns of ``outputs``, a DDL schema. All other columns except ``drop``
    are copied to each output row. An optional ``resource``, such as a connection pool, is opened
    once per task and passed to ``function`` as its first argument.
    """
    ship_package(rows.sparkSession)
    result_schema = StructType.fromDDL(outputs)
    passthrough_fields = [
        field
        for field in rows.schema
        if field.name not in {*drop, *result_schema.names}
    ]
    passthrough_cols = [field.name for field in passthrough_fields]
    arrow_schema = to_arrow_schema(result_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with resource() if resource else nullcontext() as handle:
            row_fn = partial(function, handle) if resource else function
            for batch in batches:
                for row_indices, results in _iter_result_batches(
                    row_fn, _iter_row_arguments(batch, inputs)
                ):
                    yield _build_output_batch(
                        batch, passthrough_cols, row_indices, results, arrow_schema
                    )
        # Python workers are reused, so release this task's memory or later stages would retain it.
        pa.default_memory_pool().release_unused()

    required_cols = dict.fromkeys([*passthrough_cols, *inputs])
    return rows.select(*required_cols).mapInArrow(
        process_partition, StructType([*passthrough_fields, *result_schema])
    )


def map_rows(
    rows: DataFrame,
    function: Callable[..., tuple],
    inputs: Sequence[str],
    outputs: str,
    **options,
) -> DataFrame:
    """Apply a function that returns exactly one tuple per row. See ``expand_rows``."""
    return expand_rows(
        rows, lambda *values: (function(*values),), inputs, outputs, **options
    )


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for work whose cost is not reflected in row size."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    # The cluster may still be scaling up, and shorter tasks lose less work when an executor fails.
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but expensive rows, such as paths to read, across all cores."""
    return rows.repartition(task_count(rows.sparkSession), *keys)


def _iter_row_arguments(
    batch: pa.RecordBatch, inputs: Sequence[str]
) -> Iterator[tuple]:
    """Yield each row's input values, converting the batch to Python objects in chunks."""
    rows_within_budget = batch.num_rows * _BATCH_BYTES // max(batch.nbytes, 1)
    chunk_size = min(max(rows_within_budget, 1), _BATCH_ROWS)
    for start in range(0, batch.num_rows, chunk_size):
        yield from zip(
            *(
                batch.column(name).slice(start, chunk_size).to_pylist()
                for name in inputs
            )
        )


def _iter_result_batches(
    row_fn: Callable, arguments: Iterable[tuple]
) -> Iterator[tuple[list, list]]:
    row_indices, results, num_bytes = [], [], 0
    for index, values in enumerate(arguments):
        for result in row_fn(*values):
            row_indices.append(index)
            results.append(result)
            for value in result:
                if isinstance(value, bytes):
                    num_bytes += len(value)
            if num_bytes >= _BATCH_BYTES or len(results) >= _BATCH_ROWS:
                yield row_indices, results
                row_indices, results, num_bytes = [], [], 0
    if results:
        yield row_indices, results


def _build_output_batch(
    batch: pa.RecordBatch,
    passthrough_cols: list[str],
    row_indices: list,
    results: list,
    result_schema: pa.Schema,
) -> pa.RecordBatch:
    indices = pa.array(row_indices, pa.int32())
    columns = [batch.column(name).take(indices) for name in passthrough_cols]
    columns += [
        pa.array(values, field.type)
        for values, field in zip(zip(*results), result_schema)
    ]
    return pa.RecordBatch.from_arrays(
        columns, [*passthrough_cols, *result_schema.names]
    )
