"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input schema.
Every stage drops rows with a null ``doc_id``, treats duplicate rows identically, and returns an
empty result for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filefeed.llm import language_id
from filefeed.llm.batches import configure_arrow_batch_size
from filefeed.llm.corpus import drop_null_ids, exclude_documents
from filefeed.llm.decontamination import find_contamination
from filefeed.llm.queries import read_table, build_sequence_layout
from filefeed.llm.secret_scan import find_secrets, redact
from filefeed.llm.simhash_dedup import find_near_duplicates
from filefeed.scratch import materialize_result

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop those it cannot identify.

    Drops null texts, texts without letters, and texts where no language is more likely than all
    others combined. If there are no labelled documents to train on, every document is dropped.
    """
    configure_arrow_batch_size(spark)
    prediction = language_id.fit(docs).predict(spark, col("text"))
    return drop_null_ids(docs).filter(prediction["score"] > MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate group. Texts without words form one group."""
    configure_arrow_batch_size(spark)
    groups = find_near_duplicates(docs, shingle_words=3, max_distance=2)
    return exclude_documents(docs, groups.filter(col("doc_id") != col("component_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return exclude_documents(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each text and recompute ``n_chars`` for the texts that changed."""
    return redact(
        docs,
        find_secrets(docs),
        length="n_chars" if "n_chars" in docs.columns else None,
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences. A null text contributes only its end token."""
    configure_arrow_batch_size(spark)
    return build_sequence_layout(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
