"""Helpers for passing Arrow batches to and from NumPy code running in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filefeed.session import ship_package

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, object]

# Writer options for tables with multi-megabyte rows, to limit how many a reader holds in memory.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": "false",
}
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Several copies of each batch are held in memory, all outside the executor heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "3m")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield mappings keyed by ``schema``'s column names."""
    ship_package(df.sparkSession)
    output_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, output_schema)
        # Python workers are reused and would otherwise hold this task's memory in later stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to tables of complete groups, sorted by the integer column ``key``.

    Small groups are batched by the thousand to avoid per-group call overhead. The caller must
    ensure that every group is bounded in size.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for groups in _iter_complete_groups(batches, key):
            yield from func(groups)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def map_each_group(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like ``map_groups``, but call ``func`` once per group."""

    def process_groups(groups: pa.Table) -> Iterator[Columns]:
        for start, end in pairwise(run_boundaries(groups[key].to_numpy())):
            yield from func(groups[start:end])

    return map_groups(df, key, process_groups, schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup by ``key`` and apply ``func`` to each cogroup, which must be bounded in size."""
    ship_package(left_df.sparkSession)
    output_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_cogroup(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(left_table, right_table), output_schema)

    return (
        left_df.groupBy(key)
        .cogroup(right_df.groupBy(key))
        .applyInArrow(process_cogroup, schema)
    )


def rebatch_by_text_size(
    batches: Batches, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds about ``target_bytes`` of ``text``."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        balanced_bytes = end_offsets[-1] // (end_offsets[-1] // target_bytes + 1) + 1
        for start, end in pairwise(run_boundaries(end_offsets // balanced_bytes)):
            yield batch[start:end]


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's bytes and its ``len(values) + 1`` offsets."""
    large_array = values.cast(pa.large_binary())
    _, offsets_buffer, data = large_array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[large_array.offset :][
        : len(large_array) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of ``to_flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers as byte planes, least significant first."""
    byte_width = int(values.max(initial=0)).bit_length() // 8 + 1
    planes = values.astype("<i8").reshape(-1, 1).view(np.uint8)[:, :byte_width].T
    return bytes([byte_width]) + zstandard.compress(planes.tobytes(), 1)


def unpack_ints(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack_ints`` into a flat array."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = planes[-1].astype(np.int64)
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and each key's index into them. Keys must be non-negative."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(keys, return_inverse=True)
    # Sorting keys with their index packed into the low bits is several times faster than argsort.
    sorted_keys = keys << index_bits
    sorted_keys |= np.arange(len(keys))
    sorted_keys.sort()
    indices = sorted_keys & ((1 << index_bits) - 1)
    sorted_keys >>= index_bits
    is_run_start = run_start_mask(sorted_keys)
    codes = np.empty_like(keys)
    codes[indices] = np.cumsum(is_run_start) - 1
    return sorted_keys.compress(is_run_start), codes


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _iter_complete_groups(batches: Batches, key: str) -> Iterator[pa.Table]:
    pending, pending_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and keys[-1] != pending_key):
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
        pending_key = keys[-1]
    if pending:
        yield pa.Table.from_batches(pending)
