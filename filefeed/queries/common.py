"""Shared setup for the built-in queries: the input tables' time range and the output location."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from filefeed.scratch import make_scratch_path, make_unique_path
from filefeed.session import configure_session
from filefeed.sinks.tables import Run
from filefeed.sources import tables
from filefeed.storage import qualify_path

# The tables are a snapshot as of NOW, covering activity since START. Jobs take both as arguments.
START = datetime(2024, 2, 27, tzinfo=UTC)
NOW = datetime(2024, 3, 2, 1, 30, tzinfo=UTC)

OUTPUT_SETTING = "spark.filefeed.outputDir"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, configuring the session first because queries are entry points."""
    return tables.read_table(configure_session(spark), data_dir, name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bounded: bool = True
) -> DataFrame:
    return tables.stream_table(configure_session(spark), data_dir, name, bounded)


def new_run(spark: SparkSession, label: str) -> Run:
    """Create a run in a new directory under ``spark.filefeed.outputDir``, or in scratch space if unset."""
    output_dir = spark.conf.get(OUTPUT_SETTING, None)
    run_dir = (
        make_unique_path(qualify_path(spark, output_dir), label)
        if output_dir
        else make_scratch_path(spark, label)
    )
    return Run(spark, run_dir)
