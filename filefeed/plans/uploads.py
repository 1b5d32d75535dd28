"""Transfer files between sites in chunks through a shared table."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, isnotnull, lit

from filefeed import payloads
from filefeed.functions.columns import byte_length, first_matching_label
from filefeed.functions.paths import is_plain_name
from filefeed.operators import chunks as chunking
from filefeed.operators.joins import join_exceptions
from filefeed.operators.ordering import last_row_per_group
from filefeed.operators.rowwise import expand_rows, spread
from filefeed.routes import failed, route_from_error
from filefeed.scratch import materialize, materialize_and_count
from filefeed.sinks.drafts import PartWriter, safe_join
from filefeed.sinks.files import write_files
from filefeed.sinks.tables import Run
from filefeed.sources.chunks import read_chunks
from filefeed.spool import ChecksumCalculator
from filefeed.storage import get_mounted_path


def send_uploads(
    run: Run,
    files: DataFrame,
    now: datetime,
    num_chunks: int = 10,
    chunk_size: int | None = None,
) -> DataFrame:
    """Split files into chunks, store them in ``carrier`` for ``receive_uploads``, and return them.

    Files that could not be read are listed in ``unreadable``. Any ``folder`` column is preserved.
    """
    run.store(
        "unreadable",
        files.filter(~payloads.is_present(files)).select("file_id", "filename"),
    )
    path_cols = ["folder", "filename"] if "folder" in files.columns else ["filename"]
    transfer_cols = [col("file_id").alias("transfer_id"), *path_cols]
    chunks = chunking.split_chunks(
        files.select(*transfer_cols, "content"), num_chunks, chunk_size
    )
    if payloads.has_spilled_column(files):
        spilled = files.filter("spilled IS NOT NULL")
        large_files = spilled.select(*transfer_cols, "spilled.location", "spilled.size")
        chunks = chunks.unionByName(read_chunks(large_files, num_chunks, chunk_size))
    return run.store("carrier", chunks.withColumn("received_at", lit(now)))


def receive_uploads(
    run: Run,
    chunks: DataFrame,
    destination: str,
    block_bytes: int = chunking.BLOCK_BYTES,
) -> DataFrame:
    """Assemble complete transfers into files in ``destination`` and return the stored ``receipts``.

    Chunks with a ``folder`` value go to that subfolder. If transfers share a path, only the most
    recently received is written and marked ``stored``. Chunks of failed transfers go to
    ``quarantine`` with the failure reason.
    """
    receipts = run.once(
        "receipts",
        lambda: _assemble_transfers(chunks, get_mounted_path(destination), block_bytes),
    )
    failures = failed(receipts).select("transfer_id", "error")
    run.store("quarantine", join_exceptions(chunks, failures, "transfer_id"))
    return receipts


def _assemble_transfers(
    chunks: DataFrame, destination: str, block_bytes: int
) -> DataFrame:
    error = first_matching_label(
        {
            "chunks overlap, disagree or run past the end": col("clash"),
            "chunks are missing": ~col("complete"),
            "the name is not a plain file name": ~is_plain_name("filename"),
        }
    )
    progress = chunking.transfer_progress(chunking.chunk_spans(chunks))
    transfers = materialize(progress.withColumn("error", error))
    target = concat_ws("/", "folder", "filename")
    valid_transfers = transfers.filter("error IS NULL").withColumn("target", target)
    latest = last_row_per_group(valid_transfers, ["target"], "last_at", "transfer_id")
    to_assemble = valid_transfers.select("transfer_id", "total_size").join(
        latest.select("transfer_id", "target"), "transfer_id", "left"
    )
    is_latest = isnotnull("target")
    is_single_block = byte_length("payload") == col("total_size")
    assembled = chunking.reassemble_chunks(chunks, to_assemble, block_bytes)
    blocks, large_file_block_count = materialize_and_count(
        assembled, is_latest & ~is_single_block
    )

    single_block_files = blocks.filter(is_latest & is_single_block).selectExpr(
        "transfer_id", "target", "payload AS content", "md5(payload) AS md5"
    )
    write_results = write_files(single_block_files, destination).select(
        "transfer_id", "md5", "error"
    )
    if large_file_block_count:
        write_results = write_results.unionByName(
            _write_blocks(blocks.filter(is_latest & ~is_single_block), destination)
        )
    outcomes = write_results.selectExpr(
        "transfer_id", "md5", "error AS write_error", "error IS NULL AS stored"
    ).unionByName(
        chunking.compute_file_digests(blocks.filter(~is_latest)),
        allowMissingColumns=True,
    )
    return (
        transfers.join(outcomes, "transfer_id", "left")
        .withColumn("error", coalesce("error", "write_error"))
        .select(
            "transfer_id",
            "folder",
            "filename",
            "total_size",
            route_from_error().alias("route"),
            "md5",
            coalesce("stored", lit(False)).alias("stored"),
            "error",
        )
    )


def _write_blocks(blocks: DataFrame, destination: str) -> DataFrame:
    """Write the blocks of large files in parallel, then read each file back to compute ``md5``."""
    apply_writer = partial(
        expand_rows,
        outputs="md5 string, error string",
        resource=partial(PartWriter, destination),
    )
    file_cols = ["target", "total_size"]

    def create_temp_file(writer: PartWriter, target: str, size: int) -> list[tuple]:
        return [(None, writer.begin(target, size))]

    def write_block(writer: PartWriter, *block) -> list[tuple]:
        writer.write(*block)
        return []

    def commit_file(
        writer: PartWriter, error: str | None, target: str, size: int
    ) -> list[tuple]:
        error = error or writer.publish(target, size)
        return [
            (
                (
                    None
                    if error
                    else ChecksumCalculator.of_file(safe_join(destination, target)).md5
                ),
                error,
            )
        ]

    temp_files = materialize(
        apply_writer(
            blocks.select("transfer_id", *file_cols).distinct(),
            create_temp_file,
            file_cols,
        )
    )
    writable_blocks = blocks.join(
        temp_files.filter("error IS NULL"), "transfer_id", "left_semi"
    )
    materialize(
        apply_writer(writable_blocks, write_block, [*file_cols, "start_pos", "payload"])
    )
    return apply_writer(
        spread(temp_files, "target"), commit_file, ["error", *file_cols], drop=file_cols
    )
