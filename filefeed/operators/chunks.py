"""Split files into chunks for transfer, and reassemble received chunks.

Chunks are rows of ``transfer_id``, ``filename``, ``chunk_no``, ``start_pos``, ``byte_count``,
``payload``, ``total_size``, ``received_at`` and optionally a ``folder``. They may be duplicated,
missing, out of order or conflicting. A chunk's byte range is determined only by its start offset
and actual payload length.
"""

from __future__ import annotations

import hashlib
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    md5,
    octet_length,
    posexplode,
    sequence,
    sha2,
    substring,
    when,
    zeroifnull,
)

from filefeed.functions.columns import (
    byte_length,
    first_matching_label,
    optional_string_column,
    integer_divide,
)
from filefeed.operators.ordering import (
    first_row_per_group,
    value_bucket,
    with_preceding_aggregates,
)
from filefeed.operators.rowwise import expand_rows

BLOCK_BYTES = 8 << 20

_MAX_FILE_OFFSET = (1 << 63) - 1


def resolve_chunk_size(length: Column, parts: int, chunk_size: int | None) -> Column:
    """Return ``chunk_size`` if set, otherwise ``max(length // parts, 1)``."""
    if parts < 1 or (chunk_size is not None and chunk_size < 1):
        raise ValueError("parts and chunk_size must be positive")
    return lit(chunk_size or greatest(integer_divide(length, parts), lit(1)))


def split_chunks(
    files: DataFrame, parts: int = 10, chunk_size: int | None = None
) -> DataFrame:
    """Split each file's ``content`` into chunks sized by ``resolve_chunk_size``.

    The last chunk may be shorter. An empty file produces one empty chunk, and files with null
    content are dropped.
    """
    length = octet_length("content")
    step = resolve_chunk_size(length, parts, chunk_size).cast("int")
    start_offsets = sequence(lit(0), greatest(length - 1, lit(0)), step)
    payload = substring("content", col("start_pos") + 1, step)
    return (
        files.filter("content IS NOT NULL")
        .select("*", posexplode(start_offsets).alias("chunk_no", "start_pos"))
        .withColumns(
            {
                "start_pos": col("start_pos").cast("bigint"),
                "byte_count": least(step, length - col("start_pos")).cast("bigint"),
                "payload": payload,
                "total_size": length.cast("bigint"),
            }
        )
        .drop("content")
    )


def chunk_offsets(chunks: DataFrame) -> DataFrame:
    """Compute write offsets for appending the first copy of each chunk in ``chunk_no`` order."""
    deduplicated = first_row_per_group(
        chunks.select(
            "transfer_id", "chunk_no", "received_at", "byte_count", "start_pos"
        ),
        ["transfer_id", "chunk_no"],
        "received_at",
        "byte_count",
        "start_pos",
    )
    with_offsets = with_preceding_aggregates(
        deduplicated,
        ["transfer_id"],
        ["chunk_no"],
        sums={"write_offset": "byte_count"},
        slice_by=value_bucket("chunk_no", width=512),
    )
    return with_offsets.select(
        "transfer_id",
        "chunk_no",
        "byte_count",
        "write_offset",
        (col("write_offset") + col("byte_count")).alias("resume_offset"),
        (col("write_offset") == col("start_pos")).alias("in_step"),
    )


def _end_pos() -> Column:
    """Return a chunk's exclusive end offset, or null if its payload is null or empty."""
    length = byte_length("payload")
    return when(length > 0, col("start_pos") + length)


def _with_previous_max_end(spans: DataFrame) -> DataFrame:
    """Add ``reach``, the maximum ``end_pos`` of the preceding chunks, or 0 if there is none.

    Expects one row per transfer and ``start_pos``.
    """
    with_max_end = with_preceding_aggregates(
        spans,
        ["transfer_id"],
        ["start_pos"],
        maxima={"reach": "end_pos"},
        slice_by=value_bucket("start_pos"),
    )
    return with_max_end.withColumn("reach", zeroifnull("reach"))


def chunk_spans(chunks: DataFrame) -> DataFrame:
    """Return chunk metadata, replacing each payload with its ``end_pos`` and ``digest``."""
    return chunks.select(
        "transfer_id",
        optional_string_column(chunks, "folder"),
        "filename",
        "total_size",
        "received_at",
        "start_pos",
        _end_pos().alias("end_pos"),
        when(_end_pos().isNotNull(), sha2("payload", 256)).alias("digest"),
    )


def transfer_progress(spans: DataFrame) -> DataFrame:
    """Aggregate ``chunk_spans`` output into each transfer's name, size, ``last_at`` and progress.

    ``resume_offset`` is the first offset not covered. ``clash`` flags chunks that conflict, overlap
    or extend past the end of the file. A transfer is ``complete`` if it has no gap or ``clash``.
    """
    name_aggs = [F.min(col_name).alias(col_name) for col_name in ("folder", "filename")]
    spans = spans.groupBy("transfer_id", "start_pos").agg(
        F.max("end_pos").alias("end_pos"),
        (F.min("digest") != F.max("digest")).alias("disputed"),
        *name_aggs,
        F.max("total_size").alias("total_size"),
        F.max("received_at").alias("received_at"),
    )
    start = col("start_pos")
    prev_max_end = col("reach")
    has_data = isnotnull("end_pos")
    size = F.max("total_size")
    max_end = zeroifnull(F.max("end_pos"))
    first_gap = F.min(when(has_data & (start > prev_max_end), prev_max_end))
    has_overlap = bool_or(has_data & (col("disputed") | (start < prev_max_end)))
    return (
        _with_previous_max_end(spans)
        .groupBy("transfer_id")
        .agg(
            *name_aggs,
            size.alias("total_size"),
            F.max("received_at").alias("last_at"),
            least(first_gap, max_end, size).alias("resume_offset"),
            (has_overlap | (max_end > size)).alias("clash"),
        )
        .withColumn("complete", expr("resume_offset = total_size AND NOT clash"))
    )


def find_missing_ranges(chunks: DataFrame) -> DataFrame:
    """Return the maximal byte ranges that no chunk covers, each with its ``place`` in the file."""
    covered = chunks.select(
        "transfer_id", "start_pos", _end_pos().alias("end_pos")
    ).dropna()
    # Add a sentinel range starting at EOF so that a missing tail is detected like any other gap.
    eof_sentinels = chunks.groupBy("transfer_id").agg(
        F.max("total_size").alias("start_pos"), lit(_MAX_FILE_OFFSET).alias("end_pos")
    )
    spans = (
        covered.unionByName(eof_sentinels)
        .groupBy("transfer_id", "start_pos")
        .agg(F.max("end_pos").alias("end_pos"))
    )
    at_head = col("reach") == 0
    at_tail = col("end_pos") == _MAX_FILE_OFFSET
    gap_type = first_matching_label(
        {"all": at_head & at_tail, "head": at_head, "tail": at_tail}, "middle"
    )
    return (
        _with_previous_max_end(spans)
        .filter("start_pos > reach")
        .select(
            "transfer_id",
            col("reach").alias("range_start"),
            col("start_pos").alias("range_end"),
            gap_type.alias("place"),
        )
    )


def reassemble_chunks(
    chunks: DataFrame, complete_transfers: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Reassemble ``complete_transfers``, which must have ``total_size``, into ``payload`` blocks.

    Most files produce a single block at ``start_pos`` 0. Larger files stay in blocks of about
    ``block_bytes``, so that no row or task has to hold the whole file. Chunks are selected,
    deduplicated and concatenated by block, so payloads are shuffled only once.
    """
    last_block = integer_divide(col("total_size") - 1, block_bytes)
    expected_blocks = complete_transfers.filter("total_size > 0").withColumn(
        "block_no", explode(sequence(lit(0), last_block))
    )
    assembled_blocks = (
        chunks.filter(_end_pos().isNotNull())
        .select("transfer_id", "start_pos", "payload")
        .withColumn("block_no", integer_divide("start_pos", block_bytes))
        .join(expected_blocks, ["transfer_id", "block_no"])
        .dropDuplicates(["transfer_id", "block_no", "start_pos"])
        .groupBy(*expected_blocks.columns)
        .agg(
            F.min("start_pos").alias("start_pos"),
            expr("listagg(payload) WITHIN GROUP (ORDER BY start_pos)").alias("payload"),
        )
    )
    empty_files = complete_transfers.filter("total_size = 0").selectExpr(
        "*", "0L AS start_pos", "X'' AS payload"
    )
    return assembled_blocks.drop("block_no").unionByName(empty_files)


def compute_file_digests(blocks: DataFrame) -> DataFrame:
    """Compute the ``md5`` of each reassembled transfer.

    Partial MD5 digests cannot be combined, so the blocks of a large file are hashed sequentially,
    keeping only the hash state between blocks.
    """
    is_single_block = byte_length("payload") == col("total_size")
    sorted_blocks = (
        blocks.filter(~is_single_block)
        .select("transfer_id", "start_pos", "payload", "total_size")
        .repartition("transfer_id")
        .sortWithinPartitions("transfer_id", "start_pos")
    )
    input_cols = ["start_pos", "payload", "total_size"]
    multi_block_digests = expand_rows(
        sorted_blocks,
        _digest_block,
        input_cols,
        "md5 string",
        drop=input_cols,
        resource=lambda: nullcontext({}),
    )
    single_block_digests = blocks.filter(is_single_block).select(
        "transfer_id", md5("payload").alias("md5")
    )
    return single_block_digests.unionByName(multi_block_digests)


def _digest_block(
    state: dict, start_pos: int, payload: bytes, total_size: int
) -> list[tuple]:
    if start_pos == 0:
        state["digest"] = hashlib.md5(usedforsecurity=False)
    state["digest"].update(payload)
    return (
        [(state["digest"].hexdigest(),)]
        if start_pos + len(payload) == total_size
        else []
    )
