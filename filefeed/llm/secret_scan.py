"""Detect and redact credentials using known patterns and randomness tests on long tokens.

Implemented entirely in Spark SQL. Detection shuffles only the matches, not the document text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    inline,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from filefeed.llm.corpus import drop_null_ids, select_texts
from filefeed.llm.randomness import filter_random_strings
from filefeed.llm.spans import merge_spans, replace_spans
from filefeed.operators.joins import MAX_BROADCAST_ROWS
from filefeed.scratch import materialize, materialize_and_count


class Rule(NamedTuple):
    """A regex whose trailing capture ``group`` is a secret of at least ``shortest`` characters."""

    pattern: str
    group: int = 0
    shortest: int = 0


RANDOM_KIND = "random"
# Rule order breaks ties between spans with the same start. The last rule only yields candidates.
RULES = {
    "assign": Rule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=12,
    ),
    "access": Rule("AKIA[A-Z0-9]{14,}"),
    "hex": Rule("[0-9a-f]{16,}"),
    RANDOM_KIND: Rule("[A-Za-z0-9+/_-]{20,}"),
}


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Return one row per secret with its ``doc_id``, ``kind`` and offsets, but never its value.

    ``start`` and ``end`` are zero-based code point offsets, and ``byte_start`` and ``byte_end`` are
    UTF-8 byte offsets; ends are exclusive. The full match runs from code point ``match_start`` to
    ``end`` and, for an assignment, includes the key name before the secret.

    Matches of the same kind never overlap, but those of different kinds may. The ``random`` kind
    marks tokens that pass ``randomness.filter_random_strings``. Null and empty texts produce no
    rows, and secrets in duplicate rows are reported once.
    """
    matches = materialize(_find_rule_matches(select_texts(docs)))
    is_candidate = col("kind") == RANDOM_KIND
    random_matches = filter_random_strings(
        matches.filter(is_candidate), false_discovery_rate
    ).select(*matches.columns)
    return matches.filter(~is_candidate).unionByName(random_matches).drop("value")


def redact(
    docs: DataFrame,
    secrets: DataFrame,
    mask: str = "[REDACTED]",
    length: str | None = None,
) -> DataFrame:
    """Merge overlapping ``secrets`` in each document and replace each merged span with ``mask``.

    If ``length`` names a column, it is updated to the new character count of each redacted text.
    Other columns and rows without secrets are unchanged, and nulls are preserved.
    """
    byte_ranges = secrets.selectExpr("doc_id", "byte_start AS start", "byte_end AS end")
    spans, span_count = materialize_and_count(byte_ranges)
    redactions = merge_spans(spans).hint(
        "broadcast" if span_count <= MAX_BROADCAST_ROWS else "merge"
    )
    text = replace_spans(docs["text"].cast("binary"), redactions["spans"], mask).cast(
        "string"
    )
    row = struct(docs["*"])
    redacted = row.withField("text", text)
    if length:
        redacted = redacted.withField(
            length, F.length(text).cast(docs.schema[length].dataType)
        )
    return (
        drop_null_ids(docs)
        .join(redactions, docs["doc_id"] == redactions["doc_id"], "left")
        .select(
            when(redactions["spans"].isNull(), row).otherwise(redacted).alias("row")
        )
        .select("row.*")
    )


def _find_rule_matches(docs: DataFrame) -> DataFrame:
    """Find each rule's matches, deriving offsets from running sums of match and gap lengths."""
    matches_by_kind = {
        kind: regexp_extract_all("text", lit(rule.pattern), 0)
        for kind, rule in RULES.items()
    }
    match_structs = concat(*(_steps(kind, rule) for kind, rule in RULES.items()))
    window = Window.partitionBy("doc_id", "kind").orderBy("number")
    end, byte_end = (
        F.sum(column).over(window).cast("int") for column in ("chars", "bytes")
    )
    return (
        docs.withColumns(matches_by_kind)
        .select("doc_id", inline(match_structs))
        .repartition("doc_id")
        .distinct()
        .withColumns({"end": end, "byte_end": byte_end})
        .filter(F.length("value") >= col("shortest"))
        .select(
            "doc_id",
            "kind",
            (col("end") - F.length("value")).alias("start"),
            "end",
            (col("byte_end") - octet_length("value")).alias("byte_start"),
            "byte_end",
            (col("end") - col("match_chars")).alias("match_start"),
            "value",
        )
    )


def _steps(kind: str, rule: Rule) -> Column:
    def build_match_struct(pair: Column, index: Column) -> Column:
        match, gap = pair["match"], pair["gap"]
        value = regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        return struct(
            lit(kind).alias("kind"),
            index.alias("number"),
            (F.length(gap) + F.length(match)).alias("chars"),
            (octet_length(gap) + octet_length(match)).alias("bytes"),
            F.length(match).alias("match_chars"),
            value.alias("value"),
            lit(rule.shortest).alias("shortest"),
        )

    matches = col(kind)
    preceding_texts = F.slice(split("text", rule.pattern), 1, size(matches))
    gaps = when(size(matches) > 0, preceding_texts).otherwise(matches)
    return transform(
        arrays_zip(matches.alias("match"), gaps.alias("gap")), build_match_struct
    )
