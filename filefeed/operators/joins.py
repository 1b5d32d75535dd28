"""Join helpers that mitigate key skew and avoid unnecessary payload shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from filefeed.scratch import materialize_and_count

# For rows of a few numbers or short strings, this gives a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def counted_side(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> tuple[DataFrame, int]:
    """Materialize the narrow side of a join and return it with its row count.

    Adds a broadcast hint if it has at most ``max_rows`` rows. Larger inputs fall back to a shuffle
    join, with the same result.
    """
    materialized, count = materialize_and_count(df)
    return (
        materialized.hint("broadcast") if count <= max_rows else materialized
    ), count


def join_summary(
    df: DataFrame, summary: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``summary`` grouped by the join keys, allowing skewed keys to be split.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    The summary is already partitioned by its keys and would not be reshuffled, leaving all rows of
    a hot key in one task. Forcing another shuffle is cheap, as it has a single row per key.
    """
    return df.join(summary.hint("rebalance"), list(join_keys), how)


def join_exceptions(
    payloads: DataFrame, exceptions: DataFrame, join_key: str
) -> DataFrame:
    """Inner join ``payloads`` to a typically small set of ``exceptions``, such as failures.

    The exceptions are materialized first, so their size is known at planning time. Spark then skips
    the payload scan if there are none, and shuffles payloads only if there are too many exceptions
    to broadcast.
    """
    materialized, count = counted_side(exceptions)
    return payloads.join(materialized if count else materialized.limit(0), join_key)
