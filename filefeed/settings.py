"""Validate the ``feeds`` table (one row of settings per feed) and join it to file records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    try_reflect,
    when,
)

from filefeed.formats.codecs import CODECS
from filefeed.functions.paths import is_plain_name

CONFLICT_STRATEGIES = ("replace", "ignore", "fail")

_MAX_REPORTED_ERRORS = 20
_MAX_BROADCAST_ROWS = 20_000


class SettingsError(ValueError):
    """Raised for invalid feed settings, before a job processes any files."""


def _is_valid_regex(name: str) -> Column:
    result = try_reflect(lit("java.util.regex.Pattern"), lit("matches"), name, lit(""))
    return result.isNotNull()


def _is_non_negative(name: str) -> Column:
    return isnull(name) | (col(name) >= 0)


def _is_positive(name: str) -> Column:
    return isnull(name) | (col(name) > 0)


_VALIDATION_RULES = {
    "feed": ("a plain folder name", is_plain_name),
    "topic": ("a topic name", lambda name: col(name) != ""),
    "cycle_minutes": ("positive", _is_positive),
    "file_regex": ("a valid pattern", _is_valid_regex),
    "path_regex": (
        "a valid pattern",
        lambda name: isnull(name) | _is_valid_regex(name),
    ),
    "min_size": ("zero or more", _is_non_negative),
    "max_size": ("zero or more", _is_non_negative),
    "min_age_ms": ("zero or more", _is_non_negative),
    "max_age_ms": ("zero or more", _is_non_negative),
    "batch_size": ("positive", _is_positive),
    "codec": ("a known codec", lambda name: col(name).isin(*CODECS)),
    "on_conflict": (
        "replace, ignore or fail",
        lambda name: col(name).isin(*CONFLICT_STRATEGIES),
    ),
    "max_files": ("positive", _is_positive),
}


def validate_feeds(feeds: DataFrame) -> DataFrame:
    """Return ``feeds`` if all settings present are valid, otherwise raise ``SettingsError``."""
    error_exprs = [
        when(is_valid(name), None).otherwise(f"{name} must be {requirement}")
        for name, (requirement, is_valid) in _VALIDATION_RULES.items()
        if name in feeds.columns
    ]
    failures = (
        feeds.select("feed", concat_ws(", ", *error_exprs).alias("complaints"))
        .groupBy("feed")
        .agg(
            F.max("complaints").alias("complaints"),
            when(count("*") > 1, "listed more than once").alias("repeated"),
        )
        .filter("complaints != '' OR repeated IS NOT NULL")
        .orderBy("feed")
        .take(_MAX_REPORTED_ERRORS)
    )
    if failures:
        raise SettingsError(
            "; ".join(
                f"feed {row.feed!r}: {row.complaints or row.repeated}"
                for row in failures
            )
        )
    return feeds


def broadcast_if_small(settings: DataFrame) -> DataFrame:
    """Add a broadcast hint to a feeds or sites table if its row count is within the limit.

    Spark broadcasts small files automatically but cannot estimate the size of a database table or
    a list. Without the hint it would shuffle all payloads by feed, giving at most one task per feed.
    """
    rows = settings.select().take(_MAX_BROADCAST_ROWS + 1)
    return broadcast(settings) if len(rows) <= _MAX_BROADCAST_ROWS else settings


def with_settings(files: DataFrame, feeds: DataFrame, *setting_cols: str) -> DataFrame:
    """Add the given settings columns to ``files`` with an inner join on ``feed``."""
    return files.join(broadcast_if_small(feeds.select("feed", *setting_cols)), "feed")


def with_optional_settings(
    files: DataFrame, feeds: DataFrame, *setting_cols: str
) -> DataFrame:
    """Like ``with_settings``, but with a left join. ``configured`` is null for unmatched files."""
    settings_df = feeds.select("feed", *setting_cols, lit(True).alias("configured"))
    return files.join(broadcast_if_small(settings_df), "feed", "left")
