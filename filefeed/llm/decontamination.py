"""Detect benchmark contamination in documents using only Spark SQL.

Each document window with the length of a benchmark item gets a weighted SimHash fingerprint.
Multi-index hashing (Norouzi, Punjani and Fleet, 2012) finds every item of that length within a
Hamming radius, and these candidates are verified by exact weighted shingle overlap.

Only shingles that occur in the benchmark contribute to a fingerprint. The corpus is therefore
scanned once, only those shingles are shuffled, and each window's fingerprint is computed from a
difference of prefix sums.
"""

from __future__ import annotations

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    lead,
    least,
    lit,
    log2,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from filefeed.llm.corpus import select_texts
from filefeed.operators.joins import counted_side
from filefeed.operators.rowwise import spread
from filefeed.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Weight of a shingle found in at most one item. It drops by 1 each time the item count doubles.
_FULL_WEIGHT = 8
# Counter k sums the votes for bit k in its lower half, and for bit k + 32 in its upper half.
_NUM_COUNTERS = 32
_PACKED_COUNTER_MASK = 1 | 1 << _NUM_COUNTERS
_MAJORITY_BIT = 30


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 17,
    blocks: int = 6,
) -> DataFrame:
    """Return ``doc_id, item_id, first_word, similarity`` for each matching document-item pair.

    ``benchmark`` has columns ``item_id`` and ``text``. Text is lowercased and tokenized into runs
    of letters and digits, so whitespace and punctuation are ignored. Similarity is the weight of
    the shingles shared by a window and an item, counting repeats, divided by the larger of their
    total weights. Each row reports the most similar window, with ties going to the earliest. A
    window is always found if it starts at a benchmark shingle, reaches ``min_similarity`` and is
    within Hamming distance ``radius`` of the item.

    Documents and items whose text is null or shorter than a shingle never match. Duplicate rows
    count once. ``blocks`` trades index size against selectivity and does not affect the result.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    item_texts = select_texts(
        benchmark.select(col("item_id").alias("doc_id"), "text")
    ).distinct()
    item_shingles = _extract_shingles(item_texts, shingle_words).withColumnRenamed(
        "doc_id", "item_id"
    )
    item_counts, _ = counted_side(item_shingles.groupBy("item_id", "shingle").count())
    weight = greatest(_FULL_WEIGHT - floor(log2(F.count("*"))), lit(1))
    weights, _ = counted_side(
        item_counts.groupBy("shingle").agg(weight.alias("weight"))
    )
    items = materialize(
        _compute_item_fingerprints(item_counts.join(weights, "shingle"))
    )
    min_size, max_size = items.agg(F.min("size"), F.max("size")).first()

    matched_shingles = _extract_shingles(select_texts(docs), shingle_words).join(
        weights, "shingle"
    )
    hits = materialize(matched_shingles.distinct())
    windows = materialize(
        _build_candidate_windows(hits, min_size or 1, max_size or 1, min_similarity)
    )
    sized_windows = windows.withColumn("size", explode(sequence("least", "most")))
    candidates = join_within_hamming_radius(sized_windows, items, radius, blocks)
    best_match = F.max(
        struct("similarity", (-col("first_word")).alias("earliness"))
    ).alias("best")
    return (
        _compute_similarities(candidates, hits, item_counts)
        .filter(col("similarity") >= min_similarity)
        .groupBy("doc_id", "item_id")
        .agg(best_match)
        .selectExpr(
            "doc_id", "item_id", "-best.earliness AS first_word", "best.similarity"
        )
    )


def _extract_shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    words = regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0).alias("words")
    last_start = size("words") - shingle_words
    positions = explode(when(last_start >= 0, sequence(lit(0), last_start))).alias(
        "position"
    )
    shingle = xxhash64(
        *(get("words", col("position") + offset) for offset in range(shingle_words))
    )
    return (
        docs.select("doc_id", words)
        .select("doc_id", "words", positions)
        .select("doc_id", "position", shingle.alias("shingle"))
    )


def _weighted_bit_votes(weight: Column) -> list[Column]:
    return [
        shiftrightunsigned("shingle", bit).bitwiseAND(_PACKED_COUNTER_MASK) * weight
        for bit in reversed(range(_NUM_COUNTERS))
    ]


def _majority_bits(counters: Column, total_weight: Column) -> Column:
    """Return the bits whose votes exceed half of ``total_weight``, extracting two per counter."""

    def build_fingerprint(bias: Column) -> Column:
        def append_bits(acc: Column, counter: Column) -> Column:
            bits = shiftright(counter + bias, _MAJORITY_BIT).bitwiseAND(
                _PACKED_COUNTER_MASK
            )
            return shiftleft(acc, 1).bitwiseOR(bits)

        return aggregate(counters, lit(0).cast("bigint"), append_bits)

    majority_bias = (1 << _MAJORITY_BIT) - 1 - shiftright(total_weight, 1)
    return transform(array(majority_bias * _PACKED_COUNTER_MASK), build_fingerprint)[0]


def _compute_item_fingerprints(weighted_shingles: DataFrame) -> DataFrame:
    weight = col("weight") * col("count")
    item_totals = weighted_shingles.groupBy("item_id").agg(
        F.sum("count").cast("int").alias("size"),
        F.sum(weight).alias("item_weight"),
        array(*map(F.sum, _weighted_bit_votes(weight))).alias("votes"),
    )
    fingerprint = _majority_bits(col("votes"), col("item_weight"))
    return item_totals.withColumn("item_print", fingerprint).drop("votes")


def _build_candidate_windows(
    hits: DataFrame, min_size: int, max_size: int, min_similarity: float
) -> DataFrame:
    """Build the windows of ``min_size`` to ``max_size`` shingles that start at each hit.

    Each row covers window sizes ``least`` to ``most``, which all contain the same hits. Shingles
    absent from the benchmark have the maximum weight, so a window whose fraction of hits is below
    ``min_similarity`` cannot match any item and is pruned.
    """
    doc_order = Window.partitionBy("doc_id").orderBy("position")
    running_frame = doc_order.rowsBetween(Window.unboundedPreceding, 0)
    hit_votes = _weighted_bit_votes(col("weight"))
    running_columns = {
        "votes": array(*(F.sum(votes).over(running_frame) for votes in hit_votes)),
        "total": F.sum("weight").over(running_frame),
        "next": lead("position").over(doc_order),
    }
    lookahead_hits = collect_list("hit").over(doc_order.rangeBetween(0, max_size - 1))
    window_starts = (
        spread(hits, "doc_id")
        .withColumns(running_columns)
        .withColumn("hit", struct("position", *running_columns))
        .select(
            "doc_id",
            col("position").alias("first_word"),
            zip_with(
                "votes", array(*hit_votes), lambda total, current: total - current
            ).alias("before"),
            (col("total") - col("weight")).alias("weight_before"),
            lookahead_hits.alias("ahead"),
        )
    )
    hit_count = col("earlier") + 1
    lower_bound = greatest(col("last.position") - col("first_word") + 1, lit(min_size))
    max_viable_size = floor(hit_count / min_similarity + 1e-9).cast("int")
    upper_bound = least(
        col("last.next") - col("first_word"), max_viable_size, lit(max_size)
    )
    votes = zip_with("last.votes", "before", lambda total, before: total - before)
    weight = col("last.total") - col("weight_before")
    return (
        window_starts.select("*", posexplode("ahead").alias("earlier", "last"))
        .filter(lower_bound <= upper_bound)
        .select(
            "doc_id",
            "first_word",
            lower_bound.alias("least"),
            upper_bound.alias("most"),
            (hit_count * _FULL_WEIGHT - weight).alias("discount"),
            _majority_bits(votes, weight).alias("window_print"),
        )
    )


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, radius: int, blocks: int
) -> DataFrame:
    """Join windows to items of the same size within Hamming distance ``radius``, once per pair.

    By the pigeonhole principle, a matching pair has a block that differs in at most
    ``radius // blocks`` bits. The index stores every variant of each item block within that
    distance, and each window probes it with its own blocks.
    """
    block_radius = radius // blocks
    block_bounds = list(pairwise(64 * block // blocks for block in range(blocks + 1)))

    def split_blocks(fingerprint: Column) -> list[Column]:
        return [
            shiftrightunsigned(shiftleft(fingerprint, 64 - end), 64 - end + start)
            for start, end in block_bounds
        ]

    flip_masks = array(
        *(
            lit(_bit_flip_masks(end - start, block_radius))
            for start, end in block_bounds
        )
    )
    index, _ = counted_side(
        items.select(
            "*",
            posexplode(array(*split_blocks(col("item_print")))).alias("block", "part"),
        )
        .withColumn("flip", explode(get(flip_masks, col("block"))))
        .withColumn("part", col("part").bitwiseXOR(col("flip")))
        .drop("flip")
    )
    probes = posexplode(array(*split_blocks(col("window_print")))).alias(
        "block", "part"
    )
    diff_bits = col("window_print").bitwiseXOR(col("item_print"))
    matching_blocks = (
        when(bit_count(block_diff) <= block_radius, block)
        for block, block_diff in enumerate(split_blocks(diff_bits))
    )
    return (
        windows.select("*", probes)
        .join(index, ["size", "block", "part"])
        .filter(
            (bit_count(diff_bits) <= radius)
            & (col("block") == coalesce(*matching_blocks))
        )
    )


def _bit_flip_masks(width: int, max_flips: int) -> list[int]:
    bits = [1 << bit for bit in range(width)]
    return [
        sum(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bits, count)
    ]


def _compute_similarities(
    candidates: DataFrame, hits: DataFrame, item_counts: DataFrame
) -> DataFrame:
    window_weight = col("size") * _FULL_WEIGHT - col("discount")
    positions = sequence("first_word", col("first_word") + col("size") - 1)
    pair_keys = ["doc_id", "first_word", "item_id", "heavier"]
    shared_weight = F.sum(col("weight") * least("in_window", "count"))
    return (
        candidates.withColumn("heavier", greatest(window_weight, "item_weight"))
        .select(*pair_keys, explode(positions).alias("position"))
        .join(hits, ["doc_id", "position"])
        .groupBy(*pair_keys, "shingle", "weight")
        .agg(F.count("*").alias("in_window"))
        .join(item_counts, ["item_id", "shingle"])
        .groupBy(*pair_keys)
        .agg((shared_weight / col("heavier")).alias("similarity"))
    )
