from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, isnull, lit

from filefeed import scratch, storage
from filefeed.sinks.tables import KeyedTable
from filefeed.sources.tables import SCHEMAS, read_table
from tests.helpers import frame, sample_dir, tuples


@pytest.mark.parametrize("name", SCHEMAS)
def test_declared_schemas_match_sample_tables(spark, name):
    folder = sample_dir("sf0.001")
    inferred_df = spark.read.parquet(f"{folder}/{name}.parquet")
    assert read_table(spark, folder, name).dtypes == inferred_df.dtypes


def test_append_is_idempotent_per_load(spark, run):
    table = run.table("numbers", "id bigint")
    assert tuples(table.read()) == []
    table.append(spark.range(2), "a")
    assert sorted(tuples(table.append(spark.range(9), "a"))) == [(0,), (1,)]
    table.append(spark.range(5, 6), "b")
    assert table.loads() == ["a", "b"]
    assert sorted(tuples(spark.read.parquet(table.path))) == [
        (0, "a"),
        (1, "a"),
        (5, "b"),
    ]


def test_failed_load_exposes_no_partial_data(spark, run):
    table = run.table("numbers")
    table.append(spark.range(1), "a")
    with pytest.raises(PySparkException):
        table.append(spark.range(8).filter(assert_true(col("id") < 7).isNull()), "b")
    assert tuples(spark.read.parquet(table.path)) == [(0, "a")]
    table.append(spark.range(1, 2), "b")
    assert sorted(tuples(table.read())) == [(0,), (1,)]


def test_empty_partitioned_load_preserves_columns(spark, run):
    table = run.table("routed")
    schema = "route string, id int"
    assert table.append(frame(spark, schema, []), "a", ["route"]).columns == [
        "route",
        "id",
    ]
    table.append(frame(spark, schema, [("not.found", 1)]), "b", ["route"])
    assert tuples(table.read()) == [("not.found", 1)]


def test_rejects_path_traversal_in_load_name(spark, run):
    with pytest.raises(ValueError):
        run.table("numbers").append(spark.range(1), "../a")


def test_upserts_and_deletes_persist_across_compactions(spark, run):
    schema = "key int, value int"
    table, expected = (
        KeyedTable(spark, run.path("keyed"), ["key"], schema, compact_every=3),
        {},
    )
    for load in range(7):
        changes = {load: load, load // 2: -load if load % 2 else None}
        for _ in range(2):
            table.upsert(
                frame(spark, schema, list(changes.items())), f"l{load}", isnull("value")
            )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert sorted(tuples(table.read())) == sorted(expected.items())
    assert table.loads() == [f"l{load}" for load in range(7)]


def test_merge_reaggregates_only_affected_keys(spark, run, monkeypatch):
    table = KeyedTable(spark, run.path("keyed"), ["id"], "id bigint, total bigint")
    agg_exprs = [F.sum("total").alias("total")]
    observation = Observation()
    original_read = table.read
    table.merge(spark.range(50_000).withColumn("total", lit(1)), "history", agg_exprs)
    monkeypatch.setattr(
        table,
        "read",
        lambda keys: original_read(keys).observe(observation, F.count("*")),
    )
    table.merge(spark.range(-3, 3).withColumn("total", lit(1)), "batch", agg_exprs)
    assert list(observation.get.values()) == [3]
    assert tuples(original_read().agg(F.count("*"), F.sum("total"))) == [
        (50_003, 50_006)
    ]


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        inner_df, count = scratch.materialize_and_count(outer_df, col("id") > 0)
        inner_file, *_ = inner_df.inputFiles()
    assert count == 2
    assert not storage.exists(spark, inner_file)
    assert outer_df.count() == 3
    assert inner_file.replace("///", "/").startswith(scratch.get_shared_root(spark))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_get_mounted_path_rejects_non_file_uris():
    assert storage.get_mounted_path("file:///mnt/out/") == "/mnt/out"
    with pytest.raises(ValueError, match="mounted"):
        storage.get_mounted_path("hdfs:///out")
