"""Helpers for normalizing operator input and filtering out rejected documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from filefeed.operators.joins import counted_side


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(col("doc_id").isNotNull())


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null IDs and treating null text as empty."""
    text = coalesce("text", lit("")).alias("text")
    return drop_null_ids(docs).select(col("doc_id").cast("bigint"), text)


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Like ``select_texts``, but with ``text`` encoded as UTF-8 bytes."""
    return select_texts(docs).withColumn("text", col("text").cast("binary"))


def exclude_documents(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    """Drop documents whose ID is null or in ``rejected_docs``, leaving all columns unchanged.

    No text is shuffled unless there are too many rejected IDs to broadcast.
    """
    rejected_ids, _ = counted_side(rejected_docs.select("doc_id"))
    return drop_null_ids(docs).join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )
