"""Column helpers for inline and spilled file payloads.

Payloads that fit in a row are stored inline in ``content``. Larger ones are spilled to a file in
shared storage, described by ``spilled`` (see ``spool``). Size affects only which representation is
used. Both columns are null for an unreadable file. The ``spilled`` column is optional.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit, sha2, substring_index

from filefeed.functions.columns import byte_length

SPILLED_TYPE = "struct<location: string, size: bigint, md5: string, crc32: bigint>"
SCHEMA = f"content binary, spilled {SPILLED_TYPE}"
COLUMNS = ["content", "spilled"]


def has_spilled_column(df: DataFrame) -> bool:
    return "spilled" in df.columns


def get_payload_columns(df: DataFrame) -> list[str]:
    """Return the names of the payload columns in ``df``."""
    return COLUMNS if has_spilled_column(df) else COLUMNS[:1]


def with_spilled(df: DataFrame) -> DataFrame:
    return (
        df
        if has_spilled_column(df)
        else df.withColumn("spilled", lit(None).cast(SPILLED_TYPE))
    )


def is_present(df: DataFrame) -> Column:
    is_inline = isnotnull("content")
    return is_inline | isnotnull("spilled") if has_spilled_column(df) else is_inline


def size(df: DataFrame) -> Column:
    return _payload_property(df, byte_length("content"), "size")


def md5(df: DataFrame, content_col: str = "content") -> Column:
    return _payload_property(df, F.md5(content_col), "md5")


def crc32(df: DataFrame) -> Column:
    return _payload_property(df, F.crc32("content"), "crc32")


def sha256(df: DataFrame) -> Column:
    """Return the payload's SHA-256 digest, taken from the spill file's name if it is spilled."""
    inline_digest = sha2("content", 256)
    if not has_spilled_column(df):
        return inline_digest
    return coalesce(inline_digest, substring_index("spilled.location", "/", -1))


def _payload_property(df: DataFrame, inline_value: Column, name: str) -> Column:
    value = (
        coalesce(inline_value, f"spilled.{name}")
        if has_spilled_column(df)
        else inline_value
    )
    return value.alias(name)
