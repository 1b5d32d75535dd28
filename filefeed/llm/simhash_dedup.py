"""Near-duplicate document detection using SimHash (Charikar, 2002) and Golay-code fuzzy keys.

Each fingerprint is split into three segments. A bucket key uses a segment verbatim (exact match),
uses the indices of its nearby Golay codewords (up to two bits may differ), or omits it. By the
pigeonhole principle, every pair within the maximum Hamming distance shares a key under some
rotation of the corresponding pattern below.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    col,
    explode,
    expr,
    lit,
    xxhash64,
)
from xxhash import xxh64_intdigest

from filefeed.llm import golay
from filefeed.llm.batches import Batches, Columns, map_batches, map_groups
from filefeed.llm.components import EDGE_SCHEMA, build_star_edges, with_component_id
from filefeed.llm.corpus import select_text_bytes
from filefeed.operators.joins import counted_side
from filefeed.scratch import materialize

_SEED = 42
# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_EXACT, _FUZZY = "exact", "fuzzy"
# Keyed by maximum Hamming distance. With 2 differing bits, at least one segment is identical; with
# 5, at most one segment differs by more than 2 bits; with 8, at least one differs by 2 or fewer.
_PATTERNS = {2: (_EXACT, _FUZZY), 5: (_FUZZY, _FUZZY), 8: (_FUZZY,)}


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_rows: int = 1024,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id`` (the smallest connected ID).

    All fingerprint pairs within Hamming distance ``max_distance`` are linked, with no false
    negatives. Null texts and texts without words get fingerprint zero and are linked as usual.
    Duplicate input rows are preserved. To avoid task skew, fingerprints are deduplicated before the
    search, and buckets with more than ``max_bucket_rows`` distinct fingerprints are split.
    """
    if not 0 <= max_distance <= max(_PATTERNS) or max_bucket_rows < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 to 8, and bucket_rows at least 2 ** max_distance"
        )
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    edges = link_similar_fingerprints(nodes, max_distance, max_bucket_rows)
    components = with_component_id(nodes, "node", edges)
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each ``doc_id`` with its SimHash ``fingerprint`` as a signed 64-bit integer.

    Each bit is a majority vote over the shingles' XXH64 hashes; a tie leaves the bit unset. Text
    is split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``shingle_words``
    words is treated as a single shingle.
    """

    def fingerprint_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            fingerprints = [
                _compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield {"doc_id": batch["doc_id"], "fingerprint": fingerprints}

    return map_batches(
        select_text_bytes(docs),
        fingerprint_batches,
        "doc_id bigint, fingerprint bigint",
    )


def link_similar_fingerprints(
    nodes: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Return edges that connect nodes whose fingerprints are within ``max_distance`` bits."""
    pattern = next(modes for limit, modes in _PATTERNS.items() if max_distance <= limit)
    keyed = map_batches(
        nodes,
        partial(_generate_fuzzy_keys, pattern),
        "key bigint, fingerprint bigint, node bigint",
    )
    buckets = reduce(
        DataFrame.unionByName,
        _split_skewed_buckets(keyed, max_distance, max_bucket_rows),
    )
    return map_groups(
        buckets, "key", partial(_build_verified_edges, max_distance), EDGE_SCHEMA
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _generate_fuzzy_keys(
    pattern: tuple[str, ...], batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        for rotation in range(len(_SEGMENTS)):
            fingerprints = batch["fingerprint"].to_numpy()
            nodes = batch["node"].to_numpy()
            keys = np.zeros(len(fingerprints), np.int64)
            for mode, (offset, width) in zip(
                pattern, _SEGMENTS[rotation:] + _SEGMENTS[:rotation]
            ):
                key_parts = (fingerprints >> offset) & ((1 << width) - 1)
                if mode == _FUZZY:
                    rows, key_parts = golay.find_nearby_codeword_indices(key_parts)
                    keys = keys[rows]
                    fingerprints = fingerprints[rows]
                    nodes = nodes[rows]
                keys = (keys << golay.WORD_BITS) | key_parts
            yield {
                "key": keys * len(_SEGMENTS) + rotation,
                "fingerprint": fingerprints,
                "node": nodes,
            }


def _split_skewed_buckets(
    keyed: DataFrame, max_distance: int, max_bucket_rows: int
) -> Iterator[DataFrame]:
    """Split oversized buckets until none remain, keeping each matching pair in a shared bucket.

    The bits that vary within a bucket are assigned round-robin to ``max_distance + 1`` masks. Any
    two fingerprints within ``max_distance`` are equal under at least one mask.
    """
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    while True:
        keyed = materialize(keyed)
        sizes = keyed.groupBy("key").agg(F.count("*").alias("size"), varying_bits)
        masks = explode(_partition_bits("varying", max_distance + 1)).alias("mask")
        skewed_keys, skewed_count = counted_side(
            sizes.filter(col("size") > max_bucket_rows).select("key", masks)
        )
        if not skewed_count:
            yield keyed
            return
        yield keyed.join(skewed_keys, "key", "left_anti")
        subkey = xxhash64("key", "mask", col("fingerprint").bitwiseAND(col("mask")))
        keyed = keyed.join(skewed_keys, "key").select(
            subkey.alias("key"), "fingerprint", "node"
        )


def _partition_bits(column: str, num_masks: int) -> Column:
    all_bits = expr("transform(sequence(0, 63), bit -> shiftleft(1L, bit))")
    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(col(column)) != 0)

    def build_mask(mask_index: int) -> Column:
        bits = F.filter(set_bits, lambda _, index: index % num_masks == mask_index)
        return aggregate(
            bits, lit(0).cast("bigint"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return array(*map(build_mask, range(num_masks)))


def _build_verified_edges(max_distance: int, buckets: pa.Table) -> Iterator[Columns]:
    """Self-join sorted buckets one offset at a time and verify each pair's Hamming distance."""
    keys, fingerprints, nodes = (
        buckets[name].to_numpy() for name in ("key", "fingerprint", "node")
    )
    remaining = np.searchsorted(keys, keys, "right") - np.arange(len(keys))
    rows, left, right = np.arange(len(keys)), [], []
    for offset in count(1):
        rows = rows[remaining[rows] > offset]
        differing_bits = (fingerprints[rows] ^ fingerprints[rows + offset]).view(
            np.uint64
        )
        matched_rows = rows[np.bitwise_count(differing_bits) <= max_distance]
        left.append(nodes[matched_rows])
        right.append(nodes[matched_rows + offset])
        if not len(rows):
            break
    yield build_star_edges(np.concatenate(left), np.concatenate(right))
