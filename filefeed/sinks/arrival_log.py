"""Plain-text file arrival log: unescaped ``full path,epoch milliseconds`` lines ending in CRLF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    left,
    length,
    substring_index,
    unix_millis,
)

_LINE_ENDING = "\r\n"


def append_arrivals(files: DataFrame, log_dir: str) -> None:
    """Append one line per file to the log, skipping paths that contain a line break."""
    full_path = concat("absolute_path", "filename")
    line = concat_ws(",", full_path, unix_millis("arrived_at").cast("string"))
    lines = files.filter(~full_path.rlike("[\r\n]")).select(line)
    lines.write.mode("append").text(log_dir, lineSep=_LINE_ENDING)


def read_arrivals(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the log as ``line``, ``full_path`` and ``arrived_ms``, splitting on the last comma."""
    arrived_ms = substring_index("value", ",", -1)
    return spark.read.text(log_dir, lineSep=_LINE_ENDING).select(
        col("value").alias("line"),
        left("value", length("value") - length(arrived_ms) - 1).alias("full_path"),
        arrived_ms.cast("bigint").alias("arrived_ms"),
    )
