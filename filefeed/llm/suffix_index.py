"""Incremental suffix arrays, maintained with the logarithmic method (Bentley and Saxe, 1980).

Each batch of documents gets a suffix array, which is merge-scanned against the existing levels.
Levels of equal size are then merged, like carries in a binary counter. After n batches there are
at most log2(n) + 1 levels, and no suffix has been rewritten more often than that.

The arrays are sparse: every window of ``min_bytes`` selects one suffix starting inside it (its
minimizer) based on content, so copies of a long string select the same one. Suffixes are sorted by
their ``depth``-byte prefix (``head``) and hash-partitioned on it, so shards can be scanned and
merged independently. All suffixes that share a prefix are reported but only one is retained, so
frequently repeated text cannot skew a shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from filefeed.llm.batches import (
    LARGE_ROW_PARQUET_OPTIONS,
    Batches,
    Columns,
    from_flat_bytes,
    to_flat_bytes,
    map_batches,
    map_each_group,
    run_boundaries,
    run_start_mask,
)
from filefeed.llm.corpus import select_text_bytes
from filefeed.llm.windows import minimizers, window_hashes
from filefeed.sinks.tables import Table

_BLOCK_SCHEMA = "shard int, suffixes binary, role string"
_LEVEL, _MATCHES = "level", "matches"
_TEXT_BATCH_BYTES = 1 << 15
_SUFFIXES_PER_RUN = 1 << 18
_MAX_SPAN_LENGTH = 1 << 10


class SuffixIndex:
    """A suffix index in a shared directory, which must always be opened with the same parameters.

    Allow roughly one shard per 30 MB of text to be indexed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        shards: int,
        min_bytes: int = 400,
        depth: int = 48,
    ):
        if not 0 < depth <= min_bytes:
            raise ValueError("depth must be from 1 to min_bytes")
        self.shards = shards
        self.min_bytes = min_bytes
        self.depth = depth
        self._steps = Table(spark, path, _BLOCK_SCHEMA)

    def level_sizes(self) -> list[int]:
        """Return the number of batches in each level, newest first."""
        num_batches = len(self._steps.loads())
        return [
            1 << bit
            for bit in range(num_batches.bit_length())
            if num_batches >> bit & 1
        ]

    def add(self, docs: DataFrame, name: str) -> None:
        """Index a batch atomically. This is a no-op if a batch with this name already exists."""
        load_ids = self._steps.loads()
        if name in (load_id.partition("-")[2] for load_id in load_ids):
            return
        build_runs = partial(
            _build_sorted_runs, self.shards, self.min_bytes, self.depth
        )
        runs = map_batches(select_text_bytes(docs), build_runs, _BLOCK_SCHEMA)
        blocks = runs.withColumn("age", lit(0))
        num_newer = 0
        levels_to_merge = 0
        for age, size in enumerate(self.level_sizes(), 1):
            level = self._steps.read([load_ids[-1 - num_newer]]).filter(
                col("role") == _LEVEL
            )
            blocks = blocks.unionByName(level.withColumn("age", lit(age)))
            levels_to_merge += size == num_newer + 1
            num_newer += size
        merged = map_each_group(
            blocks,
            "shard",
            partial(_scan_and_merge_shard, self.depth, levels_to_merge),
            _BLOCK_SCHEMA,
        )
        self._steps.append(
            merged, f"{len(load_ids):09d}-{name}", ["role"], **LARGE_ROW_PARQUET_OPTIONS
        )

    def matches(self) -> DataFrame:
        """Return candidate spans: runs of windows whose suffix shares its prefix with another.

        Each row has ``doc_id``, the ``start`` of its first window, the number of ``windows``, the
        prefix hash (``key``), and the number of sampled ``suffixes`` with that prefix in the span.
        Every duplicate window is covered by a row, and all its occurrences have the same key.
        """
        blocks = self._steps.read().filter(col("role") == _MATCHES).select("suffixes")
        schema = "doc_id bigint, start int, windows int, key bigint, suffixes int"
        return map_batches(blocks, partial(_matches_to_spans, self.depth), schema)


def sample_suffixes(
    texts: pa.Array, min_bytes: int, depth: int
) -> Iterator[np.ndarray]:
    """Yield the windows' minimizer suffixes in text order, using row indices as ``doc_id``."""
    data, offsets = to_flat_bytes(texts)
    # Positions where windows start or stop fitting entirely within a single text.
    edges = np.sort(np.concatenate([offsets, offsets - min_bytes + 1]))
    for base in range(0, len(data) - min_bytes + 1, _TEXT_BATCH_BYTES):
        chunk = data[base : base + _TEXT_BATCH_BYTES + min_bytes - 1]
        positions = minimizers(window_hashes(chunk, depth), min_bytes - depth + 1)
        is_start = run_start_mask(positions)
        is_start[
            edges[slice(*np.searchsorted(edges, [base, base + len(positions)]))] - base
        ] = True
        starts = np.flatnonzero(is_start)
        rows = np.searchsorted(offsets, base + starts, "right") - 1
        suffixes = np.zeros(len(starts), _suffix_dtype(depth))
        suffixes["head"] = sliding_window_view(chunk, depth)[positions[starts]].view(
            f"S{depth}"
        )[:, 0]
        suffixes["doc_id"] = rows
        suffixes["start"] = base + starts - offsets[rows]
        suffixes["windows"] = np.diff(starts, append=len(positions))
        yield suffixes[base + starts + min_bytes <= offsets[rows + 1]]


def hash_prefixes(suffixes: np.ndarray) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, suffixes["head"].tolist()), np.uint64).view(
        np.int64
    )


def _suffix_dtype(depth: int) -> np.dtype:
    """Return the dtype for a suffix's prefix, its windows, and whether it was reported as a match."""
    span_fields = [("doc_id", "<i8"), ("start", "<i4"), ("windows", "<i4")]
    return np.dtype([("head", f"S{depth}"), *span_fields, ("reported", "?")])


def _build_sorted_runs(
    shards: int, min_bytes: int, depth: int, batches: Batches
) -> Iterator[Columns]:
    """Sort a task's suffixes in runs of bounded size, and report duplicates within each run."""

    def flush_run(run: list[np.ndarray]) -> Iterator[Columns]:
        suffix_array, duplicates = _sort_and_deduplicate(np.concatenate(run))
        yield _blocks(_LEVEL, suffix_array, hash_prefixes(suffix_array) % shards)
        # Matches only pass through the shards, so any uniform partitioning works.
        shard_keys = duplicates["doc_id"] + duplicates["start"] // _MAX_SPAN_LENGTH
        yield _blocks(
            _MATCHES, duplicates, (window_hashes(shard_keys, 1) % shards).view(np.int64)
        )

    run, run_size = [], 0
    for batch in batches:
        for suffixes in sample_suffixes(batch["text"], min_bytes, depth):
            suffixes["doc_id"] = batch["doc_id"].to_numpy()[suffixes["doc_id"]]
            run.append(suffixes)
            run_size += len(suffixes)
            if run_size >= _SUFFIXES_PER_RUN:
                yield from flush_run(run)
                run, run_size = [], 0
    if run_size:
        yield from flush_run(run)


def _scan_and_merge_shard(
    depth: int, merging: int, blocks: pa.Table
) -> Iterator[Columns]:
    """Scan a new batch's shard against all levels, then merge it with the newest ``merging`` ones."""
    by_age = {0: [np.empty(0, _suffix_dtype(depth))]}
    matches = []
    for block in blocks.to_pylist():
        target = (
            matches
            if block["role"] == _MATCHES
            else by_age.setdefault(block["age"], [])
        )
        target.append(np.frombuffer(block["suffixes"], _suffix_dtype(depth)))
    suffix_array, duplicates = _sort_and_deduplicate(np.concatenate(by_age.pop(0)))
    matches.append(duplicates)
    levels = [(age, level) for age, (level,) in sorted(by_age.items())]

    # If two levels share a prefix, the newer level's scan has already reported both suffixes.
    unmatched = np.ones(len(suffix_array), bool)
    for _, level in levels:
        positions, found = _merge_scan(suffix_array, level)
        matched = np.concatenate(
            [suffix_array[found & unmatched], level[positions[found & unmatched]]]
        )
        matches.append(matched[~matched["reported"]])
        unmatched &= ~found
    suffix_array["reported"] |= ~unmatched

    for level in (level.copy() for age, level in levels if age <= merging):
        positions, found = _merge_scan(suffix_array, level)
        level["reported"][positions[found]] = True
        suffix_array = np.insert(level, positions[~found], suffix_array[~found])

    shard = blocks["shard"][0].as_py()
    for role, suffixes in ((_LEVEL, suffix_array), (_MATCHES, np.concatenate(matches))):
        yield _blocks(role, suffixes, np.full(len(suffixes), shard))


def _sort_and_deduplicate(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a suffix array deduplicated by prefix, and the duplicates not yet reported."""
    sorted_suffixes = suffixes[np.argsort(suffixes["head"], kind="stable")]
    is_first = run_start_mask(sorted_suffixes["head"])
    is_duplicate = ~(is_first & np.roll(is_first, -1))
    duplicates = sorted_suffixes[is_duplicate & ~sorted_suffixes["reported"]]
    sorted_suffixes["reported"] |= is_duplicate
    return sorted_suffixes[is_first], duplicates


def _merge_scan(newer: np.ndarray, older: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each ``newer`` suffix's insertion point in ``older`` and whether the prefix matches."""
    positions = np.searchsorted(older["head"], newer["head"])
    return positions, older["head"].take(positions, mode="clip") == newer["head"]


def _blocks(role: str, suffixes: np.ndarray, shards: np.ndarray) -> Columns:
    order = np.argsort(shards, kind="stable")
    bounds = run_boundaries(shards[order])
    return {
        "shard": shards[order][bounds[:-1]],
        "suffixes": from_flat_bytes(
            suffixes[order].view(np.uint8), bounds * suffixes.itemsize
        ),
        "role": [role] * (len(bounds) - 1),
    }


def _matches_to_spans(depth: int, batches: Batches) -> Iterator[Columns]:
    """Unpack matches into spans, merging adjacent matches with the same prefix.

    Without merging, periodic text would produce a separate match for every byte.
    """
    for block in (block for batch in batches for block in batch["suffixes"]):
        suffixes = np.frombuffer(block.as_buffer(), _suffix_dtype(depth))
        starts = suffixes["start"]
        windows = suffixes["windows"]
        is_first = run_start_mask(suffixes["head"]) | run_start_mask(suffixes["doc_id"])
        is_first |= run_start_mask(starts // _MAX_SPAN_LENGTH) | (
            starts != np.roll(starts + windows, 1)
        )
        first_indices = np.flatnonzero(is_first)
        yield {
            "doc_id": suffixes["doc_id"][first_indices],
            "start": starts[first_indices],
            "windows": np.add.reduceat(windows, first_indices),
            "key": hash_prefixes(suffixes[first_indices]),
            "suffixes": np.diff(first_indices, append=len(suffixes)),
        }
