"""Check that physical plans scale: no Python UDFs, single partitions, or extra scans or shuffles."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from filefeed.queries.catalog import find_queries
from filefeed.settings import with_settings
from tests.helpers import configured, get_physical_plan

QUERIES = find_queries()

WITHOUT_SHUFFLE = [
    "content_messages",
    "late_files",
    "notice_messages",
    "permission_modes",
    "pickup_verdicts",
    "tag_file_times",
    "update_attributes",
]
WITHOUT_PAYLOADS = [
    "approx_step_durations",
    "chunk_offsets",
    "classify_file_names",
    "cycle_completeness",
    "hourly_topic_arrivals",
    "late_files",
    "listing_changes",
    "lookup_remote_files",
    "merge_listings",
    "new_files",
    "next_batch",
    "notice_messages",
    "remote_folder_usage",
    "retry_outcomes",
    "station_gaps",
    "stuck_files",
]


@pytest.mark.parametrize("name", sorted({*WITHOUT_SHUFFLE, *WITHOUT_PAYLOADS}))
def test_plan_avoids_expensive_operations(spark, data_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, data_dir))
    assert not re.search(
        "Python|Arrow|SinglePartition|CartesianProduct|NestedLoopJoin", plan
    )
    if name in WITHOUT_SHUFFLE:
        assert "partitioning(" not in plan
    if name in WITHOUT_PAYLOADS:
        assert not re.search("ReadSchema: .*binary", plan)


@contextmanager
def written_plans(spark) -> Iterator[list[str]]:
    """Capture the physical plan of each Parquet write, with automatic broadcast joins disabled."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            yield plans


@pytest.mark.parametrize(
    "name", ["bundle_closed_hours", "deliver_files", "extract_archives", "ftp_put"]
)
def test_jobs_write_payloads_without_shuffling_them(spark, data_dir, name):
    with written_plans(spark) as plans:
        QUERIES[name](spark, data_dir)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", "".join(plans))
    assert shuffle_inputs and not any(
        re.search(r"\bcontent#", columns) for columns in shuffle_inputs
    )


def test_streaming_delivery_shuffles_payloads_only_once(spark, data_dir):
    with written_plans(spark) as plans:
        QUERIES["stream_deliver_files"](spark, data_dir)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", "".join(plans))
    assert (
        sum(bool(re.search(r"\bcontent#", columns)) for columns in shuffle_inputs) == 1
    )


def test_size_filter_is_pushed_down_to_scan(spark, data_dir):
    plan = get_physical_plan(QUERIES["hourly_topic_arrivals"](spark, data_dir))
    assert "GreaterThanOrEqual(size,1)" in plan


def test_broadcast_hint_applies_only_to_small_settings_tables(spark, data_dir):
    def make_feeds_df(count: int):
        return spark.range(count).selectExpr("string(id) AS feed")

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        small_table_plan, large_table_plan = (
            get_physical_plan(with_settings(make_feeds_df(9), make_feeds_df(n)))
            for n in (50, 50_000)
        )
        multi_join_plan = get_physical_plan(QUERIES["new_files"](spark, data_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Broadcast" in small_table_plan and "Broadcast" not in large_table_plan
    (broadcast_input,) = re.findall(r"\) BroadcastExchange\nInput .*", multi_join_plan)
    assert "keep_source" in broadcast_input
