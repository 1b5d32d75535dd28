"""Extract metadata from file names such as ``Z_TYPE_I_STATION_yyyyMMddHHmmss_O_PRODUCT-CCA.EXT``.

Malformed names produce an empty or null result, never an error.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    date_format,
    get,
    left,
    lit,
    make_date,
    regexp_extract,
    regexp_replace,
    split,
    substring,
    timestamp_millis,
    translate,
    unix_date,
    when,
)

from filefeed.functions.columns import ColumnOrName, column
from filefeed.functions.times import parse_timestamp_strict

_MIN_YEAR = 1600
_MIN_EPOCH_SECONDS = int(datetime(_MIN_YEAR, 1, 1, tzinfo=UTC).timestamp())
_MAX_EPOCH_SECONDS = int(datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC).timestamp())

# Output is truncated to the precision of the file name's timestamp. Note the colon before SSS.
_FILENAME_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss:SSS"


def _get_token(name: ColumnOrName, index: int) -> Column:
    return coalesce(get(split(name, "_", index + 2), index), lit(""))


def station(name: ColumnOrName) -> Column:
    """Return the station ID (the fourth ``_``-separated token), or an empty string."""
    return _get_token(name, 3)


def parse_observation_time(name: ColumnOrName) -> Column:
    """Parse the fifth token's ``yyyyMMddHHmmss`` prefix, returning null if it is invalid."""
    return parse_timestamp_strict(substring(_get_token(name, 4), 1, 14))


def observation_text(name: ColumnOrName) -> Column:
    """Format the fifth token's first 14 characters as a timestamp string, without validation.

    Return an empty string if the token is too short.
    """
    raw_timestamp = substring(_get_token(name, 4), 1, 14)
    formatted = regexp_replace(
        raw_timestamp, "(?s)(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    return when(F.length(raw_timestamp) == 14, formatted).otherwise("")


def is_correction(name: ColumnOrName) -> Column:
    """Check whether the name contains ``-CC`` (case-insensitive)."""
    return column(name).rlike("(?i)-CC")


def correction_tag(name: ColumnOrName) -> Column:
    """Extract up to three characters after the dash of the first ``-CC``, preserving case.

    Return an empty string if there is no match.
    """
    return regexp_extract(name, "(?is)-(CC.?)", 1)


def extract_cycle_stamp(name: ColumnOrName) -> Column:
    """Return the first 14 consecutive digits, or an empty string."""
    return regexp_extract(name, "[0-9]{14}", 0)


def parse_cycle_hour(name: ColumnOrName) -> Column:
    """Parse the result of ``extract_cycle_stamp``; null unless valid and exactly on the hour."""
    raw_timestamp = extract_cycle_stamp(name)
    return when(raw_timestamp.endswith("0000"), parse_timestamp_strict(raw_timestamp))


def _extract_time_digits(name: ColumnOrName) -> Column:
    return regexp_extract(name, "[0-9]{10,}", 0)


def parse_filename_timestamp(name: ColumnOrName) -> Column:
    """Parse the first run of ten or more digits as a timestamp, or return null.

    Ten digits give hour precision, 12 minute and 17 millisecond. For other lengths from 13 to 21,
    all digits after the minute are seconds. Out-of-range fields roll over into the next unit.
    """
    digits = _extract_time_digits(name)
    num_digits = F.length(digits)

    def parse_field(start: int, length: int) -> Column:
        return concat(lit("0"), substring(digits, start, length)).cast("int")

    year = parse_field(1, 4)
    month_start = add_months(make_date(year, lit(1), lit(1)), parse_field(5, 2) - 1)
    days = unix_date(month_start).cast("bigint") + parse_field(7, 2) - 1
    minutes = (days * 24 + parse_field(9, 2)) * 60 + parse_field(11, 2)
    millis = minutes * 60_000 + parse_field(13, 9).cast("bigint") * when(
        num_digits == 17, 1
    ).otherwise(1000)
    is_parseable = (year >= _MIN_YEAR) & (num_digits != 11) & (num_digits <= 21)
    in_range = millis.between(
        _MIN_EPOCH_SECONDS * 1000, _MAX_EPOCH_SECONDS * 1000 + 999
    )
    return when(is_parseable & in_range, timestamp_millis(millis))


def filename_time(name: ColumnOrName, lenient: bool = True) -> Column:
    """Format the result of ``parse_filename_timestamp`` at the precision used in the name.

    If ``lenient`` is false, out-of-range fields produce null instead of rolling over.
    """
    digits = _extract_time_digits(name)
    num_digits = F.length(digits)
    full_text = date_format(parse_filename_timestamp(name), _FILENAME_TIME_FORMAT)
    length = (
        when(num_digits == 10, 13)
        .when(num_digits == 12, 16)
        .when(num_digits == 17, 23)
        .otherwise(19)
    )
    text = left(full_text, length)
    if lenient:
        return text
    # A rollover always changes a digit at or before the minute.
    return when(
        translate(full_text, "-: ", "").startswith(substring(digits, 1, 12)), text
    )
