"""Read chunks directly from disk so that files of any size can be sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
)

from filefeed.operators.chunks import resolve_chunk_size
from filefeed.operators.rowwise import map_rows, spread
from filefeed.spool import INLINE_BYTES


def read_chunks(
    files: DataFrame,
    parts: int = 10,
    chunk_size: int | None = None,
    row_bytes: int = INLINE_BYTES,
) -> DataFrame:
    """Read each file, given its ``location`` and ``size``, in the same chunks as ``split_chunks``.

    A chunk larger than ``row_bytes`` is split into rows that share a ``chunk_no``, each with its
    own ``start_pos``. Rows are repartitioned before reading, so large files are read in parallel.
    """
    total_size = col("total_size")
    start = col("start_pos")
    chunk_bytes = resolve_chunk_size(total_size, parts, chunk_size)
    chunk_starts = sequence(lit(0), greatest(total_size - 1, lit(0)), chunk_bytes)
    row_starts = sequence(start, greatest(col("end_pos") - 1, start), lit(row_bytes))
    ranges = (
        files.withColumnRenamed("size", "total_size")
        .select("*", posexplode(chunk_starts).alias("chunk_no", "start_pos"))
        .withColumn("end_pos", least(start + chunk_bytes, total_size))
        .withColumn("start_pos", explode(row_starts))
        .withColumn("byte_count", least(col("end_pos") - start, lit(row_bytes)))
    )
    range_columns = ["location", "start_pos", "byte_count"]
    repartitioned = spread(ranges.drop("end_pos"), *range_columns)
    return map_rows(
        repartitioned, _read_range, range_columns, "payload binary", drop=["location"]
    )


def _read_range(location: str, start: int, count: int) -> tuple[bytes | None]:
    """Read a byte range. Return null, as for a lost chunk, if the file is missing or unreadable."""
    try:
        with open(location, "rb") as file:
            file.seek(start)
            return (file.read(count),)
    except (FileNotFoundError, PermissionError):
        return (None,)
