"""Exact substring deduplication (Lee et al., 2022): find every long substring that is duplicated.

The suffix index produces candidate spans (``stretches``) that may contain duplicates. Candidates
are grouped by key, and their suffixes are ranked to the full window length to verify each window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from filefeed.llm.batches import (
    Columns,
    to_flat_bytes,
    map_groups,
    concat_ranges,
    run_boundaries,
)
from filefeed.llm.corpus import select_text_bytes
from filefeed.llm.spans import collect_spans_by_document, remove_spans, slice_bytes
from filefeed.llm.suffix_index import SuffixIndex, hash_prefixes, sample_suffixes
from filefeed.llm.windows import window_ranks
from filefeed.operators.joins import join_summary
from filefeed.operators.rowwise import task_count
from filefeed.scratch import (
    materialize,
    materialize_and_count,
    materialize_result,
    make_scratch_path,
)

# Rows with null text are confirmed duplicate spans. The others are candidates for the next pass.
_OUTCOME_SCHEMA = "doc_id bigint, start int, end int, key bigint, text binary"
_NARROWING_FACTOR = 8
_RANKED_BYTES = 1 << 15


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    depth: int = 48,
    batches: int = 4,
    group_rows: int = 128,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    Returns ``doc_id, n_bytes, removed, kept`` (see ``spans.remove_spans``). All occurrences are
    removed, so no tie-breaking is needed. Matches may overlap or occur within one document, but
    never cross document boundaries. A removal may split a multi-byte character. Nothing is removed
    from null or short texts; a duplicate row counts as a second document. The other parameters do
    not affect the result.
    """
    spark = docs.sparkSession

    def compute_spans() -> DataFrame:
        index_path = make_scratch_path(spark, "suffixes")
        index = SuffixIndex(spark, index_path, task_count(spark), min_bytes, depth)
        for batch_id, batch in enumerate(_split_by_id_range(docs, batches)):
            index.add(batch, str(batch_id))
        return find_duplicate_spans(index, docs, group_rows)

    return remove_spans(docs, materialize_result(spark, compute_spans))


def find_duplicate_spans(
    index: SuffixIndex, docs: DataFrame, group_rows: int = 128
) -> DataFrame:
    """Return spans (``doc_id, start, end``) covering exactly the duplicate windows in ``docs``.

    ``docs`` must be the indexed documents. A key with more than ``group_rows`` candidates is salted
    across tasks. Each task resolves exact duplicates, then splits one candidate per distinct text
    into narrower spans with longer prefixes for the next pass. Identical windows get the same key
    in every pass, so no duplicate is missed.
    """
    if group_rows < 2:
        raise ValueError("group_rows must be at least 2")
    min_bytes, depth = index.min_bytes, index.depth
    matches = materialize(index.matches())
    candidates = _with_span_text(
        _assign_candidate_groups(matches, group_rows), docs, min_bytes
    )
    span_dfs = []
    while True:
        depth = min_bytes - (min_bytes - depth) // _NARROWING_FACTOR
        checked = map_groups(
            candidates,
            "group",
            partial(_find_duplicate_spans, min_bytes, depth),
            _OUTCOME_SCHEMA,
        )
        outcomes, num_unresolved = materialize_and_count(
            checked, col("text").isNotNull()
        )
        span_dfs.append(
            outcomes.filter(col("key").isNull()).select("doc_id", "start", "end")
        )
        if not num_unresolved:
            return reduce(DataFrame.unionByName, span_dfs)
        refined = outcomes.filter(col("key").isNotNull()).withColumn("suffixes", lit(1))
        candidates = _assign_candidate_groups(refined, group_rows)


def _split_by_id_range(docs: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split documents into id ranges of similar size. Tables sorted by id are still read once."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        docs.agg(percentile_approx("doc_id", quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    batches = []
    for bound in sorted(set(bounds or ())):
        batches.append(docs.filter(col("doc_id") <= bound))
        docs = docs.filter(col("doc_id") > bound)
    return [*batches, docs]


def _assign_candidate_groups(stretches: DataFrame, group_rows: int) -> DataFrame:
    """Drop single-suffix keys, assign a salted ``group``, and flag skewed keys as ``crowded``."""
    num_salts = ceil(count("*") / group_rows).alias("parts")
    key_stats = stretches.groupBy("key").agg(
        num_salts, F.sum("suffixes").alias("suffixes")
    )
    candidates = join_summary(
        stretches, key_stats.filter("suffixes > 1").drop("suffixes"), ["key"]
    )
    salt = pmod(xxhash64("doc_id", "start"), col("parts"))
    group_columns = {"group": xxhash64("key", salt), "crowded": col("parts") > 1}
    return candidates.withColumns(group_columns).drop("key", "parts", "suffixes")


def _with_span_text(stretches: DataFrame, docs: DataFrame, min_bytes: int) -> DataFrame:
    end = (col("start") + col("windows") + (min_bytes - 1)).alias("end")
    doc_spans = collect_spans_by_document(
        stretches.select("doc_id", "start", end, "group", "crowded")
    )
    span_texts = slice_bytes(col("text"), col("spans.start"), col("spans.end")).alias(
        "text"
    )
    return (
        select_text_bytes(docs)
        .join(doc_spans, "doc_id")
        .select("doc_id", inline(arrays_zip("spans", span_texts)))
        .select("doc_id", "spans.*", "text")
    )


def _find_duplicate_spans(
    min_bytes: int, next_depth: int, stretches: pa.Table
) -> Iterator[Columns]:
    duplicate_spans, distinct = _split_exact_duplicates(stretches)
    yield duplicate_spans
    for batch in _iter_unresolved_groups(
        distinct.filter(pc.invert(distinct["crowded"]))
    ):
        yield _find_repeated_windows(batch, min_bytes)
    for refined in _refine_candidates(
        distinct.filter(distinct["crowded"]), min_bytes, next_depth
    ):
        duplicate_spans, next_candidates = _split_exact_duplicates(refined)
        yield duplicate_spans
        yield {
            name: next_candidates[name].combine_chunks()
            for name in refined.column_names
        }


def _split_exact_duplicates(stretches: pa.Table) -> tuple[Columns, pa.Table]:
    """Return the spans of candidates with duplicate text, and one candidate per distinct text."""
    text_ids = stretches["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(
        text_ids, return_index=True, return_counts=True
    )
    is_duplicate = counts[text_ids] > 1
    spans = _spans(
        *(
            stretches[name].to_numpy()[is_duplicate]
            for name in ("doc_id", "start", "end")
        )
    )
    return spans, stretches.take(first_indices).append_column(
        "open", pa.array(counts == 1)
    )


def _iter_unresolved_groups(distinct: pa.Table) -> Iterator[pa.Table]:
    """Yield groups in which some candidate has no exact duplicate, batched to fit the CPU cache."""
    unresolved_ids = distinct["group"].filter(distinct["open"]).combine_chunks()
    candidates = distinct.filter(pc.is_in(distinct["group"], unresolved_ids))
    bounds = run_boundaries(candidates["group"].to_numpy())
    offsets = np.append(0, np.cumsum(pc.binary_length(candidates["text"]).to_numpy()))[
        bounds[:-1]
    ]
    for start, end in pairwise(bounds[run_boundaries(offsets // _RANKED_BYTES)]):
        yield candidates[start:end]


def _find_repeated_windows(stretches: pa.Table, min_bytes: int) -> Columns:
    data, offsets = to_flat_bytes(stretches["text"].combine_chunks())
    window_counts = np.diff(offsets) - min_bytes + 1
    ranks = window_ranks(data, min_bytes)[concat_ranges(offsets[:-1], window_counts)]
    is_duplicate = np.bincount(ranks)[ranks] > 1
    doc_ids = np.repeat(stretches["doc_id"].to_numpy(), window_counts)[is_duplicate]
    starts = concat_ranges(stretches["start"].to_numpy(), window_counts)[is_duplicate]
    return _spans(doc_ids, starts, starts + min_bytes)


def _refine_candidates(
    stretches: pa.Table, min_bytes: int, depth: int
) -> Iterator[pa.Table]:
    texts = stretches["text"].combine_chunks()
    full_texts = texts.to_pylist()
    for suffixes in filter(len, sample_suffixes(texts, min_bytes, depth)):
        rows = suffixes["doc_id"]
        starts = suffixes["start"]
        ends = starts + suffixes["windows"] + (min_bytes - 1)
        base_offsets = stretches["start"].to_numpy()[rows]
        slices = zip(rows.tolist(), starts.tolist(), ends.tolist())
        yield pa.table(
            {
                "doc_id": stretches["doc_id"].to_numpy()[rows],
                "start": base_offsets + starts,
                "end": base_offsets + ends,
                "key": hash_prefixes(suffixes),
                "text": [full_texts[row][start:end] for row, start, end in slices],
            }
        )


def _spans(doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Columns:
    """Build output rows, merging each span into the previous one if it extends it without a gap."""
    extends_previous = (doc_ids == np.roll(doc_ids, 1)) & (ends > np.roll(ends, 1))
    extends_previous &= (starts >= np.roll(starts, 1)) & (starts <= np.roll(ends, 1))
    extends_previous[:1] = False
    is_span_start = ~extends_previous
    nulls = pa.nulls(len(starts) - extends_previous.sum())
    return {
        "doc_id": doc_ids[is_span_start],
        "start": starts[is_span_start],
        "end": ends[np.roll(is_span_start, -1)],
        "key": nulls,
        "text": nulls,
    }
