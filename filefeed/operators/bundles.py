"""Assign files to hourly bundles.

Feeds whose ``time_type`` is ``times`` are bundled by modification time. All others are bundled by
observation cycle: the timestamp in the filename, which must be exactly on the hour.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, date_format, date_trunc, lit, when

from filefeed import payloads
from filefeed.functions import names
from filefeed.functions.columns import ColumnOrName, with_columns_evaluated_once
from filefeed.functions.times import (
    HOUR,
    COMPACT_TIME_FORMAT,
    millis_between,
    start_of_hour,
)
from filefeed.settings import with_settings

BUNDLE_KEY = ["feed", "zip_name"]


def uses_file_time() -> Column:
    return col("time_type") == "times"


def zip_name(hour: ColumnOrName) -> Column:
    return concat(date_format(hour, COMPACT_TIME_FORMAT), lit(".zip"))


def previous_hour(now: datetime) -> Column:
    return lit(start_of_hour(now) - HOUR)


def is_before_current_hour(now: datetime) -> Column:
    """Return whether a file was last modified at any time before the current hour."""
    return col("mtime") < lit(start_of_hour(now))


def is_in_last_cycle(now: datetime) -> Column:
    """Return whether the filename's timestamp equals the start of the previous hour."""
    return names.extract_cycle_stamp("filename") == date_format(
        previous_hour(now), COMPACT_TIME_FORMAT
    )


def is_due(now: datetime) -> Column:
    """Return whether a file is due in the hourly run at ``now``, given its feed's ``time_type``."""
    return when(uses_file_time(), is_before_current_hour(now)).otherwise(
        is_in_last_cycle(now)
    )


def select_due_files(files: DataFrame, feeds: DataFrame, now: datetime) -> DataFrame:
    """Return the readable files due in the hourly run at ``now``, with their ``zip_name``."""
    return (
        with_settings(files, feeds, "time_type")
        .filter(is_due(now) & payloads.is_present(files))
        .select(*files.columns, zip_name(previous_hour(now)).alias("zip_name"))
    )


def with_bundle_hour(files: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add each file's ``time_type``, ``hour`` and ``zip_name``, dropping files with a null hour."""
    hour = when(uses_file_time(), date_trunc("hour", "mtime")).otherwise(
        names.parse_cycle_hour("filename")
    )
    return (
        with_columns_evaluated_once(
            with_settings(files, feeds, "time_type"), {"hour": hour}
        )
        .filter("hour IS NOT NULL")
        .withColumn("zip_name", zip_name("hour"))
    )


def late_files(files: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return the files that arrived after their bundle hour ended, and how each is handled.

    Files bundled by modification time go into the bundle for their arrival hour. Files bundled by
    cycle are skipped.
    """
    late_ms = millis_between(col("hour") + lit(HOUR), "arrived_at")
    next_zip = zip_name(date_trunc("hour", "arrived_at"))
    return (
        with_bundle_hour(files, feeds)
        .filter(late_ms >= 0)
        .select(
            "file_id",
            "feed",
            col("zip_name").alias("due_zip"),
            late_ms.alias("late_ms"),
            when(uses_file_time(), "next_bundle")
            .otherwise("left_behind")
            .alias("fate"),
            when(uses_file_time(), next_zip).alias("actual_zip"),
        )
    )
