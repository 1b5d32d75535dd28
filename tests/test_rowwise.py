"""Python workers buffer only a few megabytes of rows, regardless of partition size."""

import tracemalloc

import pyarrow as pa

from filefeed.operators import rowwise
from filefeed.session import configure_session
from tests.helpers import tuples


def test_large_output_from_one_row_is_split_into_small_batches():
    payload = b"x" * 100_000
    batches = list(rowwise._iter_result_batches(lambda: [(payload,)] * 400, [()]))
    assert sum(len(results) for _, results in batches) == 400
    assert max(len(results) for _, results in batches) * len(payload) < 2 << 20


def test_arrow_input_batch_size_is_bounded(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    ids_df = configure_session(spark.newSession()).range(300, numPartitions=1)
    files_df = ids_df.selectExpr("binary(repeat(string(id % 10), 100000)) AS content")
    batch_sizes = tuples(
        files_df.mapInArrow(measure_batches, "rows bigint, bytes bigint")
    )
    assert sum(num_rows for num_rows, _ in batch_sizes) == 300
    assert max(num_bytes for _, num_bytes in batch_sizes) < 4 << 20


def test_row_iteration_does_not_copy_entire_batch():
    batch = pa.record_batch({"number": range(300), "content": [b"x" * 100_000] * 300})
    tracemalloc.start()
    try:
        rows = rowwise._iter_row_arguments(batch, ["number", "content"])
        actual = [(number, len(content)) for number, content in rows]
        assert tracemalloc.get_traced_memory()[1] < 3 << 20
    finally:
        tracemalloc.stop()
    assert actual == [(number, 100_000) for number in range(300)]
