"""Extract, replace and remove half-open byte spans ``[start, end)`` in text using Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from filefeed.llm.corpus import select_text_bytes


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return a sorted ``spans`` array per document."""
    window = Window.partitionBy("doc_id").orderBy("start")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        spans.withColumn("opens", col("start") > previous_max_end)
        .withColumn("stretch", count_if("opens").over(window))
        .groupBy("doc_id", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return collect_spans_by_document(merged.select("doc_id", "start", "end"))


def collect_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect narrow span rows into one sorted array per document, for joining to the texts."""
    span = struct(*(name for name in spans.columns if name != "doc_id"))
    return spans.groupBy("doc_id").agg(sort_array(collect_list(span)).alias("spans"))


def slice_bytes(data: Column, starts: Column, ends: Column) -> Column:
    """Return an array of byte slices, one for each pair of start and end offsets."""

    # Bind the data to a lambda argument so it is evaluated once rather than once per slice.
    def extract_slices(value: Column) -> Column:
        return zip_with(
            starts, ends, lambda start, end: value.substr(start + 1, end - start)
        )

    return transform(array(data), extract_slices)[0]


def with_span_text(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each span's bytes as ``text``. A document is shuffled at most once, not once per span."""
    fields = [
        col("spans")[name].alias(name) for name in spans.columns if name != "doc_id"
    ]
    slices = slice_bytes(col("text"), col("spans.start"), col("spans.end")).alias(
        "text"
    )
    exploded = inline(arrays_zip(*fields, slices))
    return (
        select_text_bytes(docs)
        .join(collect_spans_by_document(spans), "doc_id")
        .select("doc_id", exploded)
    )


def replace_spans(data: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each span in ``data`` with ``replacement``. ``spans`` must already be merged."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], octet_length(data))
    return array_join(
        slice_bytes(data, starts, ends).cast("array<string>"), replacement
    ).cast("binary")


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each document's original ``n_bytes``, merged ``removed`` spans and ``kept`` bytes."""
    text, removed = col("text"), col("spans")
    return (
        select_text_bytes(docs)
        .join(merge_spans(spans), "doc_id", "left")
        .select(
            "doc_id",
            octet_length(text).cast("bigint").alias("n_bytes"),
            coalesce(removed, array()).alias("removed"),
            when(removed.isNull(), text)
            .otherwise(replace_spans(text, removed))
            .alias("kept"),
        )
    )
