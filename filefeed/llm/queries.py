"""Predefined queries that run each corpus operator on a full table in a data directory."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    max_by,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    zeroifnull,
)

from filefeed.llm import language_id, language_model, secret_scan, warc_reader
from filefeed.llm.corpus import drop_null_ids
from filefeed.llm.decontamination import find_contamination
from filefeed.llm.embedding_dedup import find_near_duplicate_vectors
from filefeed.llm.packing import pack
from filefeed.llm.paragraph_dedup import remove_duplicate_paragraphs
from filefeed.llm.simhash_dedup import find_near_duplicates
from filefeed.llm.suffix_dedup import remove_duplicate_substrings
from filefeed.llm.tokens import tokenize_documents
from filefeed.llm.warc_writer import write_packages
from filefeed.scratch import materialize, make_scratch_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and report per-document removal stats.

    If a removal splits a character, the invalid bytes become U+FFFD in ``text``. The counts and
    digest are computed from the raw bytes.
    """
    cleaned = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=400
    )
    text = make_valid_utf8(col("kept").cast("string")).alias("text")
    return cleaned.select(
        *_removal_stats_columns(), sha2("kept", 256).alias("kept_sha256"), text
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and smallest connected ID (Hamming distance <= 2)."""
    clusters = find_near_duplicates(
        read_table(spark, data_dir, "documents"), 3, max_distance=2
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs and passages across the corpus, keeping the first occurrence."""
    cleaned = remove_duplicate_paragraphs(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        *_removal_stats_columns(), col("kept").cast("string").alias("text")
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors per label at cosine similarity 0.93 and flag each cluster representative."""
    clusters = find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )
    return clusters.withColumn("kept", col("vec_id") == col("component_id"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_sequence_layout(read_table(spark, data_dir, "documents"))


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with per-chunk token checksums. The directory defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_documents(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding one of seven folds out of training."""
    held_out = _assign_fold(7) == 2
    model, scores = language_model.train(
        read_table(spark, data_dir, "documents"), ~held_out
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.layout.frequencies.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def decontaminate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and best match."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    match_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        max_by("item_id", struct("similarity", -col("item_id"))).alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    return _left_join_to_documents(docs, match_stats).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "item_id",
        zeroifnull("similarity").alias("similarity"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive pages in ZIP packages, read the records back by byte range, and summarize each."""
    pages = read_table(spark, data_dir, "pages")
    packages = write_packages(
        pages, make_scratch_path(spark, "archives"), datetime.now(UTC)
    )
    records = warc_reader.read_records(warc_reader.read_index(packages)).select(
        "record_id",
        "record_type",
        "refers_to",
        col("headers")["page-id"].cast("bigint").alias("page_id"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        substring_index(col("headers")["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "error",
    )
    return warc_reader.with_originals(
        materialize(records), "page_id", "payload_bytes"
    ).select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
        "error",
    )


WARC_ROUND_TRIP_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (('0x' || substr(digits, n // 4 * 5 + 1, 5))::INT >> (15 - n % 4 * 5)) % 32]
        FOR n IN range(32)
    ], '') AS payload_digest,
    IF(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to, NULL::TEXT AS error
FROM (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digits,
        max(page_id) OVER (PARTITION BY payload) AS original
    FROM pages
)
"""


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of five folds out of training."""
    docs = drop_null_ids(read_table(spark, data_dir, "documents"))
    held_out = _assign_fold(5) == 0
    prediction = language_id.fit(docs.filter(~held_out)).predict(spark, col("text"))
    predicted = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predicted.select("doc_id", "held_out", "prediction.*")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end`` and count them by kind.

    Spans cover the full match, so an assignment's span starts at the key name. ``base_sha256`` is
    a digest of the spans found by pattern matching alone, without the randomness tests.
    """
    docs = read_table(spark, data_dir, "documents")
    rule_order = array_position(lit(list(secret_scan.RULES)), col("kind"))
    label = concat_ws(":", "kind", "match_start", "end").alias("label")
    span = struct("match_start", rule_order, "kind", label)
    findings = (
        secret_scan.find_secrets(docs)
        .groupBy("doc_id")
        .agg(collect_list(span).alias("all"))
    )
    spans = sort_array(coalesce("all", array()))

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(spans, lambda s: s.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter(spans, lambda s: s.kind != secret_scan.RANDOM_KIND)
    return _left_join_to_documents(docs, findings).select(
        "doc_id",
        *map(count_spans, ["assign", "access", "hex"]),
        sha2(array_join(pattern_spans["label"], ","), 256).alias("base_sha256"),
        array_join(spans["label"], ",").alias("spans"),
        count_spans(secret_scan.RANDOM_KIND),
    )


def _removal_stats_columns() -> list[Column]:
    return [
        col("doc_id"),
        col("n_bytes"),
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
    ]


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _left_join_to_documents(docs: DataFrame, findings: DataFrame) -> DataFrame:
    return drop_null_ids(docs).select("doc_id").join(findings, "doc_id", "left")
