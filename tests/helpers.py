"""Shared test helpers: the sample tables, row comparison, and builders for small inputs."""

from __future__ import annotations

import hashlib
import io
import os
import tarfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filefeed import storage


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_storing(table: str) -> Iterator[None]:
    """Simulate a crash after a write to ``table`` is staged but before it is committed."""
    original_rename = storage.rename

    def rename_or_raise(spark: SparkSession, source: str, target: str) -> None:
        if Path(target).parent.name == table:
            raise Stopped(table)
        original_rename(spark, source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "rename", rename_or_raise)
        yield


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def md5(data: bytes | None) -> str | None:
    return None if data is None else hashlib.md5(data).hexdigest()


def frame(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts, using Arrow to avoid Python worker tasks."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def tuples(rows: DataFrame | pa.Table, *columns) -> list[tuple]:
    table = (
        rows if isinstance(rows, pa.Table) else rows.select(*columns or ["*"]).toArrow()
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats approximately."""

    def mask_floats(row: tuple) -> tuple:
        return tuple(float if isinstance(value, float) else value for value in row)

    def extract_floats(rows: list[tuple]) -> list[float]:
        sorted_rows = sorted(
            rows, key=lambda row: repr(mask_floats(row)).replace("Etc/", "")
        )
        return [
            value for row in sorted_rows for value in row if isinstance(value, float)
        ]

    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"unexpected: {extra[:3]}; missing: {missing[:3]}"
    if any(float in row for row in expected_counts):
        assert extract_floats(actual) == pytest.approx(
            extract_floats(expected), rel=1e-9, abs=1e-6
        )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql).arrow())


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(tuples(result), tuples(expected))


def read_tree(root: str | Path) -> dict[str, bytes]:
    """Read all files under ``root``, including dotfiles, into a dict keyed by relative path."""
    root = Path(root)
    return {
        path.relative_to(root).as_posix(): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def make_tar(
    *entries: tuple[str, bytes | str | None], layout: int = tarfile.PAX_FORMAT
) -> bytes:
    """Build a tar archive of files (bytes), symlinks (target path) and directories (None)."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w", format=layout) as archive:
        for name, content in entries:
            member = tarfile.TarInfo(name)
            if isinstance(content, bytes):
                member.size = len(content)
            elif content is None:
                member.type = tarfile.DIRTYPE
            else:
                member.type, member.linkname = tarfile.SYMTYPE, content
            archive.addfile(member, io.BytesIO(content) if member.isreg() else None)
    return buffer.getvalue()


def write_tree(root: Path, files: dict[str, bytes], mtime: datetime) -> Path:
    mtime_ns = round(mtime.timestamp() * 1000) * 1_000_000
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
        os.utime(root / name, ns=(mtime_ns, mtime_ns))
    return root


def get_physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()
