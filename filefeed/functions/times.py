"""Parse, format and compare timestamps in the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    floor,
    lit,
    make_dt_interval,
    sequence,
    timestamp_add,
    try_to_timestamp,
    unix_millis,
    unix_seconds,
    when,
)

from filefeed.functions.columns import ColumnOrName, column, regexp_full_match

HOUR = timedelta(hours=1)

# Timestamp formats for file names and FTP, message keys, monitoring records and file attributes.
COMPACT_TIME_FORMAT = "yyyyMMddHHmmss"
SECONDS = "yyyy-MM-dd HH:mm:ss"
MILLIS_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
FILE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssZ"

_YEAR_PATTERN = "(?:197[1-9]|19[89][0-9]|20[0-9]{2}|2100)"
_UTC_OFFSET_PATTERN = "[+-](?:(?:0[0-9]|1[0-7])[0-5][0-9]|1800)"


def parse_timestamp_strict(
    text: ColumnOrName, fmt: str = COMPACT_TIME_FORMAT
) -> Column:
    """Parse a timestamp that exactly matches ``fmt``, without field rollover, or return null."""
    pattern = "".join("[0-9]" if char.isalpha() else char for char in fmt)
    return when(
        regexp_full_match(text, f"(?!0000){pattern}"), try_to_timestamp(text, lit(fmt))
    )


def format_file_time(timestamp: ColumnOrName, fmt: str = FILE_TIME_FORMAT) -> Column:
    """Format a timestamp for file attributes, or for FTP servers with ``COMPACT_TIME_FORMAT``."""
    return date_format(timestamp, fmt)


def parse_file_time(text: ColumnOrName) -> Column:
    """Parse ``format_file_time`` output; null if invalid or outside the years 1971 to 2100."""
    pattern = rf"{_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d:\d\d{_UTC_OFFSET_PATTERN}"
    return when(
        regexp_full_match(text, pattern), try_to_timestamp(text, lit(FILE_TIME_FORMAT))
    )


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_millis(end) - unix_millis(start)


def period_index(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, counted from the epoch."""
    return floor(unix_seconds(timestamp) / duration.total_seconds())


def start_of_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


def infer_local_time(
    timestamp: ColumnOrName,
    now: datetime,
    threshold_hours: int = 6,
    shift_hours: int = 8,
) -> Column:
    """Add ``shift_hours`` to timestamps that are more than ``threshold_hours`` whole hours old.

    Stations use either UTC or local time in file names, without indicating which. A newly arrived
    file whose timestamp is many hours old is assumed to use UTC.
    """
    timestamp = column(timestamp)
    is_old = timestamp <= lit(now - (threshold_hours + 1) * HOUR)
    return timestamp_add("HOUR", when(is_old, shift_hours).otherwise(0), timestamp)


def timestamp_sequence(
    start: datetime, end: datetime, step_minutes: Column | int
) -> Column:
    """Return an array of timestamps from ``start`` to ``end`` inclusive, ``step_minutes`` apart."""
    return sequence(lit(start), lit(end), make_dt_interval(mins=lit(step_minutes)))
