"""Remove exact and near-duplicate paragraphs, and exact duplicate passages, from a corpus.

Paragraphs that collide in a MinHash band (Broder, 1997) become candidate pairs, which are verified
by exact Jaccard similarity. Verified pairs are clustered into connected components, and the first
occurrence in each cluster is kept. Identical passages are clustered too, which removes copied text
from otherwise different lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from filefeed.functions.columns import total
from filefeed.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    run_boundaries,
)
from filefeed.llm.components import EDGE_SCHEMA, build_star_edges, with_component_id
from filefeed.llm.paragraphs import (
    ParagraphRules,
    hash_shingles,
    split_passages,
    split_units,
)
from filefeed.llm.spans import remove_spans, with_span_text
from filefeed.llm.tiles import tile_pair_mask, count_shared_items, assign_tiles
from filefeed.operators.joins import join_summary
from filefeed.scratch import materialize, materialize_and_count, materialize_result

# When sizing a bucket, a paragraph counts as one row per this many shingles, rounded up.
_SHINGLES_PER_ROW = 2048
_SPAN_COLUMNS = ("doc_id", "start", "end")


def remove_duplicate_paragraphs(
    docs: DataFrame, rules: ParagraphRules = ParagraphRules(), bucket_rows: int = 256
) -> DataFrame:
    """Return the documents with duplicate spans removed, as ``doc_id, n_bytes, removed, kept``.

    Only whole words are removed, so ``kept`` is valid UTF-8. See ``cluster_duplicates`` and
    ``spans.remove_spans``.
    """
    return remove_spans(
        docs, cluster_duplicates(docs, rules, bucket_rows).filter("NOT stays")
    )


def cluster_duplicates(
    docs: DataFrame, rules: ParagraphRules = ParagraphRules(), bucket_rows: int = 256
) -> DataFrame:
    """Return every span that has a duplicate, as ``doc_id, start, end, kind, cluster_id, stays``.

    Each cluster has one ``kind``, ``paragraph`` or ``passage``. ``stays`` marks the member to keep:
    the first by ``doc_id``, then ``start``. Null, empty and short texts produce no spans, and copies
    of the same input row are not duplicates of each other. ``bucket_rows`` limits how many rows a
    task compares at a time, without losing any matches between candidate paragraphs.
    """

    def build_clusters() -> DataFrame:
        units = materialize(split_units(docs, rules))
        paragraphs = _cluster_similar_paragraphs(
            docs, units.filter("anchor IS NULL"), rules, bucket_rows
        )
        passages = _find_duplicate_passages(
            docs, units.filter("anchor IS NOT NULL"), rules.passage_words
        )
        members = materialize(paragraphs.unionByName(passages))
        cluster_keys = ["kind", "cluster_id"]
        span = struct(*_SPAN_COLUMNS)
        agg_exprs = F.min(span).alias("first"), F.max(span).alias("last")
        summary = members.groupBy(*cluster_keys).agg(*agg_exprs).filter("first <> last")
        is_first = (span == col("first")).alias("stays")
        return join_summary(members, summary, cluster_keys).select(
            *_SPAN_COLUMNS, *cluster_keys, is_first
        )

    return materialize_result(docs.sparkSession, build_clusters)


def _cluster_similar_paragraphs(
    docs: DataFrame, paragraphs: DataFrame, rules: ParagraphRules, bucket_rows: int
) -> DataFrame:
    build_edges = partial(_build_similarity_edges, docs, paragraphs, rules, bucket_rows)
    edges = materialize_result(docs.sparkSession, build_edges)
    duplicate_nodes = (
        _find_duplicate_keys(paragraphs, "node").unionByName(_ends(edges)).distinct()
    )
    members = join_summary(
        paragraphs, with_component_id(duplicate_nodes, "node", edges), ["node"]
    )
    return members.selectExpr(
        *_SPAN_COLUMNS, "'paragraph' AS kind", "component_id AS cluster_id"
    )


def _find_duplicate_passages(
    docs: DataFrame, excerpts: DataFrame, passage_words: int
) -> DataFrame:
    """Return candidate duplicate passages, using their content hash as the ``cluster_id``.

    Identical passages share an anchor. Identical excerpts already cover all their passages, so an
    excerpt is split into passages only if it shares an anchor with a different excerpt, and then
    only at its first occurrence.
    """
    duplicate_anchors = _find_duplicate_keys(excerpts, "anchor")
    candidates = materialize(
        join_summary(excerpts.drop("bands"), duplicate_anchors, ["anchor"])
    )
    anchor_summary = candidates.groupBy("anchor").agg(
        (F.min("node") != F.max("node")).alias("differ")
    )
    variants = (
        join_summary(candidates, anchor_summary.filter("differ"), ["anchor"])
        .groupBy("node")
        .agg(F.min(struct(*_SPAN_COLUMNS)).alias("first"))
        .select("first.*")
    )
    passages = split_passages(with_span_text(docs, variants), passage_words)
    spans = candidates.drop("anchor").unionByName(passages)
    return spans.selectExpr(*_SPAN_COLUMNS, "'passage' AS kind", "node AS cluster_id")


def _find_duplicate_keys(df: DataFrame, key_col: str) -> DataFrame:
    return df.groupBy(key_col).count().filter("count > 1").select(key_col)


def _build_similarity_edges(
    docs: DataFrame, units: DataFrame, rules: ParagraphRules, bucket_rows: int
) -> DataFrame:
    """Return edges between similar paragraphs. Exact duplicates are dropped before bucketing."""
    paragraphs = materialize(units.drop("anchor").dropDuplicates(["node"]))
    postings = paragraphs.select("node", explode("bands").alias("bucket"))
    candidate_buckets = materialize(
        _deduplicate_buckets(_find_candidate_buckets(postings))
    )
    is_skewed = col("count") > bucket_rows
    members, skewed_count = materialize_and_count(
        postings.join(candidate_buckets, "bucket"), is_skewed
    )
    candidates = paragraphs.join(members, "node", "left_semi").select(
        *_SPAN_COLUMNS, "node"
    )
    shingle_sets = materialize(
        _build_shingle_sets(docs, candidates, rules.shingle_words)
    )
    edges = _build_verified_edges(
        members.filter(~is_skewed).join(shingle_sets, "node"), rules, bucket_rows
    )
    if not skewed_count:
        return edges
    return edges.unionByName(
        _build_skewed_bucket_edges(
            members.filter(is_skewed), shingle_sets, rules, bucket_rows
        )
    )


def _find_candidate_buckets(postings: DataFrame) -> DataFrame:
    """Return buckets with multiple paragraphs, with a ``count`` and a membership hash (``who``)."""
    agg_exprs = count("*").alias("count"), bit_xor("node").alias("who")
    return postings.groupBy("bucket").agg(*agg_exprs).filter("count > 1")


def _deduplicate_buckets(buckets: DataFrame) -> DataFrame:
    """Keep one bucket per distinct set of paragraphs, as the others would yield the same edges."""
    return (
        buckets.groupBy("who", "count").agg(F.min("bucket").alias("bucket")).drop("who")
    )


def _build_skewed_bucket_edges(
    members: DataFrame, shingle_sets: DataFrame, rules: ParagraphRules, bucket_rows: int
) -> DataFrame:
    """Return edges within skewed buckets, avoiding an all-pairs comparison.

    Members that share a rare shingle are compared in a small bucket keyed by that shingle. Members
    that share only common shingles have exactly the same similarity as their profiles.
    """
    rare_postings, profiles = _split_skewed_buckets(
        shingle_sets.join(members, "node", "left_semi"), bucket_rows
    )
    bucket_profiles = members.join(profiles, "node").selectExpr(
        "bucket", "profile AS node", "size", "shingles"
    )
    with_leaders = materialize(
        _assign_bucket_leaders(
            bucket_profiles.dropDuplicates(["bucket", "node"]), rules
        )
    )
    leader_edges = with_leaders.filter("root IS NOT NULL").select("node", "root")
    profile_edges = materialize(
        leader_edges.unionByName(
            _build_verified_edges(with_leaders, rules, bucket_rows, isnotnull("root"))
        )
    )

    # Connect paragraphs to their profile if it has an edge or its self-similarity is high enough.
    self_similarity = _jaccard(F.size("shingles"), col("size"), col("size"))
    self_similar_profiles = profiles.filter(
        self_similarity >= rules.min_similarity
    ).select("profile")
    matched_profiles = self_similar_profiles.union(_ends(profile_edges)).distinct()
    membership_edges = join_summary(profiles, matched_profiles, ["profile"]).selectExpr(
        "node", "profile AS root"
    )
    rare_shingle_edges = _build_verified_edges(
        rare_postings.join(shingle_sets, "node"), rules, bucket_rows
    )
    return rare_shingle_edges.unionByName(profile_edges).unionByName(membership_edges)


def _assign_bucket_leaders(profiles: DataFrame, rules: ParagraphRules) -> DataFrame:
    """Set ``root`` to the bucket's leader for every profile similar to it.

    The leader is the profile with the highest fraction of common shingles. Profiles assigned to it
    need not be compared with each other. Profiles with too few common shingles to match even the
    bucket's smallest profile are filtered out.
    """
    size = col("size")
    num_common = F.size("shingles")
    threshold = rules.min_similarity
    leader = max_by(
        struct("node", "size", "shingles"), struct(num_common / size, "node")
    )
    summary = profiles.groupBy("bucket").agg(
        leader.alias("leader"), F.min(size).alias("smallest")
    )
    overlap = F.size(array_intersect("shingles", "leader.shingles"))
    root = when(
        _jaccard(overlap, size, col("leader.size")) >= threshold, col("leader.node")
    )
    return (
        join_summary(profiles, summary, ["bucket"])
        .filter(
            _jaccard(num_common, size, greatest(num_common, "smallest")) >= threshold
        )
        .select(*profiles.columns, root.alias("root"))
    )


def _build_shingle_sets(
    docs: DataFrame, paragraphs: DataFrame, shingle_words: int
) -> DataFrame:
    def compute_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            shingle_sets = [
                hash_shingles(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield {
                "node": batch["node"],
                "size": list(map(len, shingle_sets)),
                "shingles": shingle_sets,
            }

    schema = "node bigint, size int, shingles array<bigint>"
    return map_batches(
        with_span_text(docs, paragraphs).dropDuplicates(["node"]),
        compute_shingles,
        schema,
    )


def _split_skewed_buckets(
    shingle_sets: DataFrame, bucket_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the paragraphs bucketed by shared rare shingle, and each paragraph's profile.

    A profile consists of a paragraph's shingle count and its set of common shingles. All variants
    of a template have the same profile.
    """
    postings = shingle_sets.select("node", "size", explode("shingles").alias("bucket"))
    shingle_counts = materialize(_find_candidate_buckets(postings))
    is_common = col("count") > bucket_rows
    rare_buckets = _deduplicate_buckets(shingle_counts.filter(~is_common))
    common_shingles = sort_array(
        collect_list(when(col("count").isNotNull(), col("bucket")))
    )
    profiles = (
        postings.join(shingle_counts.filter(is_common), "bucket", "left")
        .groupBy("node", "size")
        .agg(common_shingles.alias("shingles"))
        .withColumn("profile", xxhash64("size", "shingles"))
    )
    rare_postings = join_summary(postings, rare_buckets, ["bucket"]).select(
        "bucket", "node"
    )
    return materialize(rare_postings), materialize(profiles)


def _build_verified_edges(
    members: DataFrame,
    rules: ParagraphRules,
    bucket_rows: int,
    is_assigned: Column | bool = False,
) -> DataFrame:
    """Return edges connecting each bucket's similar pairs, skipping pairs of assigned members."""
    flagged = members.select(
        "bucket", "node", "size", "shingles", lit(is_assigned).alias("settled")
    )
    is_assigned = col("settled")
    row_weight = ceil(col("size") / _SHINGLES_PER_ROW)
    partition_counts = flagged.groupBy("bucket").agg(
        ceil(total(when(~is_assigned, row_weight)) / bucket_rows).alias("parts"),
        ceil(total(when(is_assigned, row_weight)) / bucket_rows).alias("settled_parts"),
    )
    tiles = assign_tiles(
        join_summary(flagged, partition_counts, ["bucket"]),
        is_assigned,
        col("settled_parts"),
    )
    return map_groups(
        tiles, "tile", partial(_find_similar_pairs, rules.min_similarity), EDGE_SCHEMA
    )


def _find_similar_pairs(min_similarity: float, tiles: pa.Table) -> Iterator[Columns]:
    nodes = tiles["node"].to_numpy()
    sizes = tiles["size"].to_numpy()
    shingle_sets = tiles["shingles"].combine_chunks()
    shingles = pc.list_flatten(shingle_sets).to_numpy()
    row_indices = pc.list_parent_indices(shingle_sets).to_numpy()
    row_bounds = run_boundaries(tiles["tile"].to_numpy())
    shingle_bounds = np.searchsorted(row_indices, row_bounds)
    pairs = []
    for row_start, row_end, start, end in zip(
        row_bounds, row_bounds[1:], shingle_bounds, shingle_bounds[1:]
    ):
        overlap = count_shared_items(
            row_indices[start:end] - row_start, shingles[start:end], row_end - row_start
        )
        is_similar = (
            _jaccard(overlap, sizes[row_start:row_end, None], sizes[row_start:row_end])
            >= min_similarity
        )
        pairs.append(
            np.argwhere(is_similar & tile_pair_mask(tiles[row_start:row_end]))
            + row_start
        )
    yield build_star_edges(*nodes[np.concatenate(pairs)].T)


def _jaccard(
    overlap: Column | np.ndarray,
    left_size: Column | np.ndarray,
    right_size: Column | np.ndarray,
):
    return overlap / (left_size + right_size - overlap)


def _ends(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("node", "root")).alias("node"))
