"""Intermediate results, stored in the cluster's shared directory to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.types import BinaryType

from filefeed import storage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A row of binary data can be several megabytes, so the writer must check sizes after every row.
_PAYLOAD_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset.

    The name carries its scheme, so that no task can take a folder on HDFS for a local one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return storage.qualify_path(spark, checkpoint_dir)
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="filefeed-"))
    return sc.getCheckpointDir()


def make_unique_path(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent``."""
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def make_scratch_path(spark: SparkSession, prefix: str, lasting: bool = False) -> str:
    """Return a unique path in the shared directory.

    Unless ``lasting`` is set, data written there is deleted when the current scratch scope exits,
    or when the application exits if no scope is active.
    """
    if not lasting and (scope_dir := _scope.get()):
        return make_unique_path(scope_dir, prefix)
    app_dir = f"{get_shared_root(spark)}/filefeed-{spark.sparkContext.applicationId}"
    return make_unique_path(
        app_dir if lasting else _get_app_scratch_dir(spark, app_dir), prefix
    )


@cache
def _get_app_scratch_dir(spark: SparkSession, application: str) -> str:
    scratch_dir = make_unique_path(application, "scratch")
    fs, path = storage.get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a new directory that is deleted on exit.

    Use it around work that persists its output elsewhere, such as a streaming micro-batch.
    """
    scope_dir = make_scratch_path(spark, "scope")
    fs, path = storage.get_fs_and_path(spark, scope_dir)
    fs.mkdirs(path)
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs.delete(path, True)


def materialize(rows: DataFrame, lasting: bool = False, **options) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared directory and read it back.

    This truncates the lineage, freezes non-deterministic results, and gives the optimizer an
    accurate size for planning the next join. A ``lasting`` table outlives the current scope.
    ``options`` are passed to the Parquet writer.
    """
    return store(rows, make_scratch_path(rows.sparkSession, "step", lasting), **options)


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None, **options
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition`` in a single pass."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    materialized_df = materialize(
        rows.observe(observation, count_expr.alias("rows")), **options
    )
    return materialized_df, observation.get["rows"]


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame], **options
) -> DataFrame:
    """Materialize the DataFrame returned by ``build`` and delete its intermediate results."""
    location = make_scratch_path(spark, "result")
    with scratch_scope(spark):
        return store(build(), location, **options)


def store(rows: DataFrame, location: str, **options) -> DataFrame:
    """Write a new Parquet table and read it back. Shuffle files are cleaned up immediately."""
    spark = rows.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        parquet_writer(rows, **options).parquet(location)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(rows.schema).parquet(location)


def parquet_writer(rows: DataFrame, **options) -> DataFrameWriter:
    """Return a writer that uses small row groups if the schema has a binary column."""
    has_binary = any(isinstance(field.dataType, BinaryType) for field in rows.schema)
    return rows.write.options(**(_PAYLOAD_OPTIONS | options if has_binary else options))
