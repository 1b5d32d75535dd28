"""Skewed join keys are split across tasks, even when neither side can be broadcast."""

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from filefeed.operators.joins import join_summary
from filefeed.operators.manifests import lookup_files
from tests.helpers import tuples

# Scale a large cluster's thresholds down to the size of the test data.
LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.shuffle.partitions": "64",
}
NUM_ROWS = 90_000


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    original_conf = {name: spark.conf.get(name) for name in LOW_THRESHOLD_CONF}
    for name, value in LOW_THRESHOLD_CONF.items():
        spark.conf.set(name, value)
    skewed_key = expr("IF(id % 3 = 0, 0, id % 5000)")
    yield spark.range(NUM_ROWS, numPartitions=12).withColumn("key", skewed_key)
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def max_partition_fraction(df) -> float:
    partition_ids = [
        partition_id for *_, partition_id in tuples(df, "*", spark_partition_id())
    ]
    assert len(partition_ids) == NUM_ROWS
    return max(map(partition_ids.count, set(partition_ids))) / NUM_ROWS


def test_join_summary_splits_skewed_key(rows):
    assert (
        max_partition_fraction(join_summary(rows, rows.groupBy("key").count(), ["key"]))
        < 0.1
    )


def test_lookup_files_splits_skewed_key(rows):
    requests_df = rows.selectExpr(
        "id", "'h' || key % 2 AS host", "'/' || key AS remote_path"
    )
    entries_df = rows.selectExpr(
        "id AS entry_id",
        "'h' || id % 2 AS host",
        "IF(id < 0, '', '/') AS parent",
        "string(id) AS name",
    )
    assert max_partition_fraction(lookup_files(requests_df, entries_df)) < 0.1
