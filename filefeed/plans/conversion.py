"""Convert on-disk files of any size from one directory tree into another."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from filefeed.routes import route_from_error
from filefeed.sinks.large_files import convert_paths
from filefeed.sinks.tables import Run


@dataclass(frozen=True)
class ConversionResult:
    """Conversion output: one ``receipts`` row per input and one ``files`` row per output file."""

    receipts: DataFrame
    files: DataFrame


def convert_files(run: Run, inputs: DataFrame, output_dir: str) -> ConversionResult:
    """Run ``convert_paths`` and store each input's size before and after, or its error."""
    outcomes = run.store(
        "outcomes",
        convert_paths(inputs, output_dir).withColumn("route", route_from_error()),
    )
    receipts = outcomes.groupBy(*inputs.columns, "size_in", "route", "error").agg(
        count("name").alias("files"), F.sum("size_out").alias("size_out")
    )
    return ConversionResult(
        run.store("receipts", receipts), outcomes.filter("name IS NOT NULL")
    )
