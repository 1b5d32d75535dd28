"""Per-file processing cost must not grow with the total number of files."""

import os
import re

from filefeed.plans import delivery
from filefeed.streaming.relay import FeedRelay
from tests.helpers import assert_same_rows, at, frame, tuples, write_tree


def test_delivery_fully_lists_only_folders_with_quota(spark, tmp_path):
    existing_paths = ["open/taken", "open/other", "open/sub/a", "limited/other"]
    root = str(
        write_tree(tmp_path, dict.fromkeys(existing_paths, b""), at("2024-03-01"))
    )
    rows = [
        ("open", name, None)
        for name in ("taken", "taken", "sub", "sub/a", "free", None)
    ]
    rows += [("limited", "free", 5), ("missing", "free", None), (None, "free", None)]
    manifest_df = frame(spark, "folder string, filename string, max_files int", rows)
    assert_same_rows(
        tuples(delivery._list_relevant_entries(manifest_df, root)),
        [
            ("open", None, None),
            ("open", "taken", False),
            ("open", "sub", True),
            ("limited", None, None),
            ("limited", "other", False),
        ],
    )


def test_relay_batch_avoids_full_scan(spark):
    arrivals_df = spark.range(120_000, numPartitions=1).selectExpr(
        "id AS file_id", "timestamp_seconds(id % 3) AS arrived_at"
    )
    relay = FeedRelay(None, "", "", None, batch_size=40_000)
    batches = list(relay._in_batches(arrivals_df))
    assert len(batches) == 3
    for index, batch_df in enumerate(batches):
        assert sorted(row.file_id for row in batch_df.collect()) == list(
            range(index, 120_000, 3)
        )
        scan = batch_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() <= 80_000
