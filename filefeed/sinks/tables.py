"""Parquet tables with idempotent writes, safe for job restarts and replayed batches.

A table is a directory of ``load=NAME`` partitions. Each load is staged and then atomically renamed
into place, and an existing load is never rewritten. This requires a single writer per table at a
time, and storage with atomic directory renames.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from filefeed import storage
from filefeed.operators.ordering import last_row_per_group
from filefeed.scratch import materialize, parquet_writer, make_unique_path
from filefeed.spool import Spool

_LOAD_PREFIX = "load="
_VERSION_FIELD = StructField("_version", IntegerType())
_TOMBSTONE_FIELD = StructField("_dropped", BooleanType())


def _as_struct(schema: StructType | str | None) -> StructType | None:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


class Table:
    """An append-only table. Provide a ``schema`` to allow reads before the first write."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = _as_struct(schema)

    def loads(self) -> list[str]:
        names = storage.list_child_names(self.spark, self.path)
        return [
            name.removeprefix(_LOAD_PREFIX)
            for name in names
            if name.startswith(_LOAD_PREFIX)
        ]

    def has(self, load: str) -> bool:
        return storage.exists(self.spark, self._folder(load))

    def append(
        self, rows: DataFrame, load: str, partition_by: Sequence[str] = (), **options
    ) -> DataFrame:
        """Write ``rows`` as ``load`` unless it already exists, and return the stored rows."""
        self.schema = rows.schema
        if not self.has(load):
            staging_dir = make_unique_path(self.path, "_staging")
            parquet_writer(rows, **options).partitionBy(*partition_by).parquet(
                staging_dir
            )
            storage.rename(self.spark, staging_dir, self._folder(load))
        return self.read([load])

    def read(self, loads: Sequence[str] | None = None) -> DataFrame:
        """Read the given loads, or all existing loads by default."""
        load_dirs = [
            self._folder(load) for load in (self.loads() if loads is None else loads)
        ]
        if not load_dirs:
            if self.schema is None:
                raise FileNotFoundError(f"nothing is stored in {self.path}")
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins.
            return self.spark.read.schema(self.schema).parquet().limit(0)
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is None:
            return reader.parquet(*load_dirs).drop("load")
        return reader.schema(self.schema).parquet(*load_dirs).select(*self.schema.names)

    def read_from(self, start: str, before: str | None = None) -> DataFrame:
        """Read the loads whose names sort from ``start`` (inclusive) to ``before`` (exclusive)."""
        candidates = [load for load in self.loads() if load >= start]
        return self.read(
            [load for load in candidates if before is None or load < before]
        )

    def _folder(self, load: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", load):
            raise ValueError(
                f"a load name may hold only letters, digits and '_.-': {load!r}"
            )
        return f"{self.path}/{_LOAD_PREFIX}{load}"


class KeyedTable:
    """A merge-on-read table with one current row per key.

    An upsert writes only the changed rows, and readers take the latest row for each key. Every
    ``compact_every`` loads, the table is compacted into a full snapshot that readers start from,
    so all readers and writers must use the same ``compact_every``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str,
        compact_every: int = 32,
    ):
        self.path = path
        self.keys = list(keys)
        self.schema = _as_struct(schema)
        self.compact_every = compact_every
        self._versions = Table(
            spark, path, StructType([*self.schema, _VERSION_FIELD, _TOMBSTONE_FIELD])
        )

    def loads(self) -> list[str]:
        """Return the names of the loads merged so far, oldest first."""
        return [load.partition("-")[2] for load in self._versions.loads()]

    def has(self, load: str) -> bool:
        return load in self.loads()

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``matching``."""
        loads = self._versions.loads()
        loads_since_compaction = loads[
            -(self._last_version(loads) % self.compact_every) - 1 :
        ]
        rows = self._versions.read(loads_since_compaction)
        if matching is not None:
            rows = rows.join(
                matching.select(*self.keys).distinct(), self.keys, "left_semi"
            )
        if len(loads_since_compaction) > 1:
            rows = last_row_per_group(rows, self.keys, _VERSION_FIELD.name)
        return rows.filter(~col(_TOMBSTONE_FIELD.name)).select(*self.schema.names)

    def upsert(
        self, rows: DataFrame, load: str, drop_where: Column | bool = False
    ) -> None:
        """Upsert ``rows``, which must have unique keys, unless ``load`` is already merged.

        Rows matching ``drop_where`` are written as tombstones, which delete their keys.
        """
        if self.has(load):
            return
        version = self._last_version(self._versions.loads()) + 1
        changes = self._stamped(rows, version, drop_where)
        if version and version % self.compact_every == 0:
            combined_df = changes.unionByName(
                self._stamped(self.read(), version - 1, False)
            )
            changes = last_row_per_group(combined_df, self.keys, _VERSION_FIELD.name)
        self._versions.append(changes, f"{version:09d}-{load}")

    def merge(self, rows: DataFrame, load: str, aggregates: Sequence[Column]) -> None:
        """Compute ``aggregates`` per key over ``rows`` and the stored row, and upsert the result.

        Only stored rows whose keys appear in ``rows`` are re-aggregated, regardless of table size.
        """
        changes = rows.groupBy(*self.keys).agg(*aggregates)
        if self.loads() and not self.has(load):
            changes = materialize(changes)
            changes = (
                changes.unionByName(self.read(changes))
                .groupBy(*self.keys)
                .agg(*aggregates)
            )
        self.upsert(changes, load)

    def _stamped(
        self, rows: DataFrame, version: int, is_deleted: Column | bool
    ) -> DataFrame:
        return rows.select(
            *(col(field.name).cast(field.dataType) for field in self.schema),
            lit(version).alias(_VERSION_FIELD.name),
            lit(is_deleted).eqNullSafe(True).alias(_TOMBSTONE_FIELD.name),
        )

    @staticmethod
    def _last_version(loads: list[str]) -> int:
        return int(loads[-1].partition("-")[0]) if loads else -1


@dataclass(frozen=True)
class Run:
    """A job run, identified by the job's table directory and the load name it writes under.

    Restarting a job with the same run resumes it, skipping steps whose output is already stored.
    Use a new name for new input.
    """

    spark: SparkSession
    folder: str
    name: str = "first"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    @property
    def spool(self) -> Spool:
        """The spool for payloads that are too large to store inline in the job's tables."""
        return Spool.of(self.spark, self.path("payloads"))

    def table(self, name: str, schema: StructType | str | None = None) -> Table:
        return Table(self.spark, self.path(name), schema)

    def has(self, table_name: str) -> bool:
        return self.table(table_name).has(self.name)

    def store(
        self, table_name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Idempotently append this run's rows to a table and return the stored rows."""
        return self.table(table_name).append(rows, self.name, partition_by)

    def once(self, table_name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Like ``store``, but also skip the expensive ``build`` call if the load already exists."""
        if self.has(table_name):
            return self.table(table_name).read([self.name])
        return self.store(table_name, build())

    def earlier(self, table_name: str, schema: StructType | str) -> DataFrame:
        """Read the rows that the job's other runs wrote to a table."""
        table = self.table(table_name, schema)
        return table.read([load for load in table.loads() if load != self.name])

    def step(self, name: str) -> Run:
        """Return a copy of this run for a job step that stores its tables in a subdirectory."""
        return replace(self, folder=self.path(name))
