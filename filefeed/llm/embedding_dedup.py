"""Find near-duplicate embeddings with a pivot-permutation index.

A vector's signature is the ordered list of its nearest pivots from a fixed set. Similar vectors
tend to share their nearest pivots (Chávez, Figueroa and Navarro, 2008). Each vector is added to the
inverted lists of its pivots, and pairs that share enough pivots are verified by cosine similarity.

The pivots are seeded random directions, so recall depends only on the angle between two vectors and
not on the data distribution. Pivots sampled from the data would concentrate in large clusters and
make the signatures there less reliable.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    min_by,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from filefeed.llm.batches import Batches, Columns, map_batches, map_each_group
from filefeed.llm.components import build_star_edges, with_component_id
from filefeed.llm.tiles import tile_pair_mask, count_shared_items, assign_tiles
from filefeed.operators.joins import counted_side, join_summary
from filefeed.scratch import materialize

_MAX_SCORE_MATRIX_CELLS = 1 << 21
_COMPARISON_BLOCK_ROWS = 1 << 10
# Every task holds all pivots. This limit covers 2.6 billion vectors per label; tiling handles more.
_MAX_PIVOTS = 1 << 15


@dataclass(frozen=True)
class PivotIndex:
    """Parameters of the pivot-permutation index.

    Each vector keeps its ``nearest`` pivots out of ``pivots`` in total, and candidate pairs share
    at least ``min_shared``. The defaults give over 99% recall at a cosine similarity of 0.93, and
    more for closer pairs. Inverted lists longer than ``list_rows`` are split without losing links.
    """

    pivots: int = 1024
    nearest: int = 10
    min_shared: int = 2
    list_rows: int = 512
    seed: int = 0

    @classmethod
    def sized_for(cls, num_vectors: int) -> PivotIndex:
        """Return the smallest index that fits ``num_vectors`` per label, up to the pivot limit.

        Each doubling of ``pivots`` increments ``nearest`` to maintain recall.
        """
        index = cls()
        while index.pivots < _MAX_PIVOTS and num_vectors > index.capacity:
            index = replace(index, pivots=2 * index.pivots, nearest=index.nearest + 1)
        return index

    @property
    def capacity(self) -> int:
        """The number of uniformly distributed vectors that fit when every list is fully split."""
        num_lists, lists_per_vector = (
            math.comb(count, self.min_shared) for count in (self.pivots, self.nearest)
        )
        return self.list_rows * num_lists // lists_per_vector


def find_near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = 0.93, index: PivotIndex | None = None
) -> DataFrame:
    """Return each ``vec_id`` with ``n_links`` and ``component_id``, its component's smallest id.

    Two ``embedding`` arrays are linked if they have the same ``label`` and dimension and their
    cosine similarity, in double precision, is at least ``min_cosine``. A vector has no links if it
    or its label is null, if it is empty or all zeros, or if it has a null or non-finite element.
    Rows with a null id are dropped. Duplicate rows count as one vector but are preserved in the
    output. Identical vectors are indexed once. By default, ``index`` is sized for the label with
    the most vectors.
    """
    rows = embeddings.filter(col("vec_id").isNotNull()).select(
        "vec_id", "embedding", "label"
    )
    valid_rows = rows.filter(
        _is_valid_embedding(col("embedding")) & col("label").isNotNull()
    ).withColumn(
        "content",
        struct(xxhash64("label", "embedding"), xxhash64("embedding", "label")),
    )
    content_hashes = materialize(valid_rows.select("vec_id", "content").distinct())
    node_id = F.min("vec_id").cast("bigint").alias("node")
    nodes = materialize(
        content_hashes.groupBy("content").agg(node_id, F.count("*").alias("copies"))
    )
    space_key = xxhash64("label", size("embedding")).alias("space")
    vectors = materialize(
        valid_rows.dropDuplicates(["content"])
        .join(nodes, "content")
        .select("node", "copies", "embedding", space_key)
    )

    if index is None:
        max_vector_count = (
            vectors.groupBy("space").count().agg(F.max("count")).first()[0]
        )
        index = PivotIndex.sized_for(max_vector_count or 0)
    signatures = map_batches(
        vectors.select("node", "space", "embedding"),
        partial(_find_nearest_pivots, index),
        "node bigint, space bigint, pivots array<int>",
    )
    postings = reduce(
        DataFrame.unionByName, _build_inverted_lists(materialize(signatures), index)
    )
    matches = materialize(
        _search_inverted_lists(
            materialize(postings), vectors.drop("space"), index, min_cosine
        )
    )

    link_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    edges = matches.filter("node <> root").select("node", "root")
    node_results = with_component_id(nodes, "node", edges).join(
        link_counts, "node", "left"
    )
    return (
        rows.select("vec_id")
        .join(content_hashes.join(node_results, "content"), "vec_id", "left")
        .select(
            "vec_id",
            (zeroifnull(col("copies") - 1) + zeroifnull("partners")).alias("n_links"),
            coalesce("component_id", "vec_id").alias("component_id"),
        )
    )


def _is_valid_embedding(embedding: Column) -> Column:
    is_finite = forall(embedding, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(embedding, lambda value: value != 0)


def _find_nearest_pivots(index: PivotIndex, batches: Batches) -> Iterator[Columns]:
    """Yield each vector's permutation prefix: its nearest pivots, sorted by distance."""
    for batch in _split_by_dimension(
        batches, max(_MAX_SCORE_MATRIX_CELLS // index.pivots, 1)
    ):
        vectors = _to_scaled_matrix(batch["embedding"])
        distances = -(vectors @ _generate_pivots(index, vectors.shape[1]).T)
        nearest = np.argpartition(distances, index.nearest - 1)[:, : index.nearest]
        order = np.argsort(np.take_along_axis(distances, nearest, 1))
        pivots = np.take_along_axis(nearest, order, 1).tolist()
        yield {"node": batch["node"], "space": batch["space"], "pivots": pivots}


def _split_by_dimension(batches: Batches, max_rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = pc.list_value_length(batch["embedding"])
        for dimension in pc.unique(dimensions):
            group = batch.filter(pc.equal(dimensions, dimension))
            yield from (
                group.slice(start, max_rows) for start in range(0, len(group), max_rows)
            )


@lru_cache(maxsize=4)
def _generate_pivots(index: PivotIndex, dimension: int) -> np.ndarray:
    points = np.random.default_rng(index.seed).standard_normal(
        (index.pivots, dimension)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack the vectors as rows, scaling each by a power of two to avoid overflow when squaring."""
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _build_inverted_lists(
    signatures: DataFrame, index: PivotIndex
) -> Iterator[DataFrame]:
    """Yield postings with their list key (``bucket``) and an ``is_long`` flag for oversized lists.

    A list is keyed by ``depth`` ascending pivot ids ending in ``last``. Candidates share several
    pivots, so splitting an oversized list by another pivot loses none of them. A list is split if
    that shuffles fewer rows than tiling would, which holds unless it is a single tight cluster.
    """

    def split_by_next_pivot(postings: DataFrame) -> DataFrame:
        next_pivot = explode(F.filter("pivots", lambda pivot: pivot > col("last")))
        return postings.select(
            "node",
            "pivots",
            col("bucket").alias("parent"),
            "depth",
            next_pivot.alias("last"),
        ).withColumns({"bucket": xxhash64("parent", "last"), "depth": col("depth") + 1})

    def estimate_costs(postings: DataFrame) -> DataFrame:
        num_parts = ceil(F.count("*") / index.list_rows)
        aggregates = num_parts.alias("parts"), (num_parts * F.count("*")).alias("cost")
        return postings.groupBy("parent", "bucket").agg(*aggregates)

    root_columns = {"bucket": col("space"), "depth": lit(0), "last": lit(-1)}
    postings = split_by_next_pivot(signatures.withColumns(root_columns))
    for depth in range(1, index.min_shared + 1):
        long_buckets, num_splits = counted_side(
            estimate_costs(postings).filter("parts > 1").drop("parent")
        )
        if num_splits and depth < index.min_shared:
            child_costs = estimate_costs(
                split_by_next_pivot(postings.join(long_buckets, "bucket", "left_semi"))
            )
            split_costs = (
                child_costs.groupBy("parent")
                .sum("cost")
                .toDF("bucket", "cost_if_split")
            )
            cheaper_splits = split_costs.join(long_buckets, "bucket").filter(
                "cost_if_split < cost"
            )
            split_buckets, num_splits = counted_side(cheaper_splits.select("bucket"))
        else:
            split_buckets = long_buckets.limit(0)
            num_splits = 0
        leaf_postings = postings.join(split_buckets, "bucket", "left_anti").join(
            long_buckets, "bucket", "left"
        )
        yield leaf_postings.withColumn("is_long", isnotnull("cost")).drop(
            "parent", "parts", "cost"
        )
        if not num_splits:
            return
        postings = split_by_next_pivot(
            postings.join(split_buckets, "bucket", "left_semi")
        )


def _search_inverted_lists(
    postings: DataFrame, vectors: DataFrame, index: PivotIndex, min_cosine: float
) -> DataFrame:
    """Return rows of ``node``, a connected ``root`` and a partial link count (``partners``).

    The largest clique in an oversized list is compared only with the list's other members, so the
    cost of a near-duplicate cluster scales with its size rather than its number of links.
    """
    long_postings = postings.filter("is_long")
    cliques = materialize(_find_cliques(long_postings, vectors, min_cosine))
    largest_clique = F.max(when(isnotnull("clique"), struct("count", "clique")))
    largest_clique_size = zeroifnull(largest_clique["count"])
    clique_counts = (
        long_postings.join(cliques, "node", "left").groupBy("bucket", "clique").count()
    )
    tiling_plans, _ = counted_side(
        clique_counts.groupBy("bucket").agg(
            largest_clique["clique"].alias("largest"),
            ceil(largest_clique_size / index.list_rows).alias("settled_parts"),
            ceil((F.sum("count") - largest_clique_size) / index.list_rows).alias(
                "parts"
            ),
        )
    )
    members = (
        postings.join(tiling_plans, "bucket", "left")
        .fillna({"parts": 1, "settled_parts": 0})
        .join(vectors.join(cliques.drop("copies"), "node", "left"), "node")
    )
    tiles = assign_tiles(members, col("clique") == col("largest"), col("settled_parts"))
    verify = partial(_verify_candidates, index.min_shared, min_cosine)
    tile_matches = map_each_group(
        tiles, "tile", verify, "node bigint, root bigint, partners bigint"
    )
    clique_sizes = cliques.groupBy("clique").agg(F.sum("copies").alias("size"))
    clique_members = join_summary(cliques, clique_sizes, ["clique"])
    return tile_matches.union(
        clique_members.select("node", "clique", col("size") - col("copies"))
    )


def _find_cliques(
    long_postings: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Group vectors within half the threshold angle of a list's leader into a ``clique``.

    The clique id is the leader's node id. By the triangle inequality, any two members are linked.
    """
    min_leader_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9

    def filter_near_leader(batches: Batches) -> Iterator[Columns]:
        for batch in _split_by_dimension(batches, _COMPARISON_BLOCK_ROWS):
            node_matrix = _to_scaled_matrix(batch["embedding"])
            leader_matrix = _to_scaled_matrix(batch["leader"])
            norm_products = np.linalg.norm(node_matrix, axis=1) * np.linalg.norm(
                leader_matrix, axis=1
            )
            matches = batch.filter(
                np.vecdot(node_matrix, leader_matrix)
                >= min_leader_cosine * norm_products
            )
            yield dict(zip(matches.column_names, matches.columns))

    leaders = long_postings.groupBy("bucket").agg(
        min_by("node", xxhash64("node")).alias("clique")
    )
    candidates = (
        join_summary(long_postings, leaders, ["bucket"])
        .select("node", "clique")
        .distinct()
    )
    leader_vectors = vectors.selectExpr("node AS clique", "embedding AS leader")
    vector_pairs = candidates.join(vectors, "node").join(leader_vectors, "clique")
    members = map_batches(
        vector_pairs, filter_near_leader, "node bigint, copies bigint, clique bigint"
    )
    return members.groupBy("node", "copies").agg(F.min("clique").alias("clique"))


def _verify_candidates(
    min_shared: int, min_cosine: float, tile: pa.Table
) -> Iterator[Columns]:
    """Yield each linked vector's link count and connected component root within the tile.

    A pair is checked only in the list of its smallest shared pivots, so it is counted exactly once.
    """
    num_rows = len(tile)
    depth = tile["depth"][0].as_py()
    last_pivot = tile["last"][0].as_py()
    pivots = pc.list_flatten(tile["pivots"]).to_numpy()
    rows = np.repeat(np.arange(num_rows), len(pivots) // num_rows)
    candidates = tile_pair_mask(tile) & (
        count_shared_items(rows, pivots, num_rows) >= min_shared
    )
    candidates &= (
        count_shared_items(
            rows[pivots <= last_pivot], pivots[pivots <= last_pivot], num_rows
        )
        == depth
    )
    if tile["clique"].null_count < num_rows:
        cliques = tile["clique"].fill_null(0).to_numpy()
        has_clique = tile["clique"].is_valid().to_numpy()
        candidates &= ~(
            (cliques[:, None] == cliques) & has_clique[:, None] & has_clique
        )
    if not candidates.any():
        return
    vectors = _to_scaled_matrix(tile["embedding"])
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    left, right = np.nonzero(candidates)
    cosines = (vectors @ vectors.T)[left, right] / np.sqrt(
        squared_norms[left] * squared_norms[right]
    )
    left = left[cosines >= min_cosine]
    right = right[cosines >= min_cosine]
    if not len(left):
        return
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], num_rows) + np.bincount(
        right, copies[left], num_rows
    )
    roots = np.arange(num_rows)
    star_edges = build_star_edges(left, right)
    roots[star_edges["node"]] = star_edges["root"]
    has_links = link_counts > 0
    yield {
        "node": nodes[has_links],
        "root": nodes[roots[has_links]],
        "partners": link_counts[has_links],
    }
