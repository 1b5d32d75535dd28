"""Spark session setup."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from filefeed import scratch, storage

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every Column operation takes longer than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch compiles more classes than the default limit of 100, and the next reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_RUNTIME_CONF = {
    # Optimize skewed joins even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tables have only a few route partitions; concurrent writers avoid sorting the payloads.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # One megabyte of Parquet can produce 10,000 output files, so split even small tables.
    "spark.sql.files.openCostInBytes": "512k",
    # The reader holds a whole batch in memory, and each row may have a multi-megabyte payload.
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    # Python workers also hold whole batches in memory, outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
    # Streaming state has one key per file, so keep it on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName("filefeed").config(
        map={**_STARTUP_CONF, **(conf or {})}
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the time zone to UTC to match names and bundles, and apply defaults for unset configs."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in _RUNTIME_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    # A package imported from an archive was already distributed through --py-files.
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{scratch.make_unique_path(scratch.get_shared_root(spark), package_dir.name)}.zip"
    storage.write_bytes(spark, zip_path, buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_app_ids.add(sc.applicationId)
