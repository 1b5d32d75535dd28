"""Verify the files in a destination against their delivery receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull

from filefeed.functions.columns import first_matching_label
from filefeed.functions.paths import without_last_slash
from filefeed.operators.ordering import last_row_per_group
from filefeed.plans.delivery import is_delivered
from filefeed.sinks.tables import Run
from filefeed.sources import folders

_ENTRY_KEY = ["feed", "target_dir", "name"]


def verify_destination(run: Run, receipts: DataFrame, destination: str) -> DataFrame:
    """Audit ``destination/FEED/target_dir`` without modifying it; store and return ``findings``.

    Each file is compared with the latest successful delivery receipt for its path and may be
    ``missing``, ``unreadable``, or ``changed`` in size or checksum. A file without such a receipt
    is ``foreign``. Checksums are computed while streaming each file, so only metadata is shuffled.
    """
    expected = receipts.filter(is_delivered() & isnotnull("target_dir")).selectExpr(
        "feed",
        "target_dir",
        "filename AS name",
        "finished_at",
        "receipt_id",
        "size AS expected_size",
        "md5 AS expected_md5",
    )
    finding = first_matching_label(
        {
            "foreign": isnull("receipt_id"),
            "missing": isnull("filename"),
            "unreadable": isnull("md5"),
            "changed": expr("size <> expected_size OR md5 <> expected_md5"),
        }
    )

    def find_discrepancies() -> DataFrame:
        listing = folders.spread_files(folders.list_feed_files(run.spark, destination))
        actual = folders.digest_files(listing).withColumns(
            {"target_dir": without_last_slash("path"), "name": col("filename")}
        )
        return (
            last_row_per_group(expected, _ENTRY_KEY, "finished_at", "receipt_id")
            .join(actual, _ENTRY_KEY, "full")
            .select(*_ENTRY_KEY, finding.alias("finding"), "receipt_id", "size", "md5")
            .filter("finding IS NOT NULL")
        )

    return run.once("findings", find_discrepancies)
