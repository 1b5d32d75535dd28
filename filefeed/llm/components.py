"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from filefeed.llm.batches import Batches, Columns, map_batches
from filefeed.scratch import materialize, materialize_and_count

EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame, edges_per_task: int = 1 << 20) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the same two columns and is undirected. In each iteration, tasks reduce their
    partition of the edges to star graphs, each node is merged into its smallest candidate root, and
    edges between different roots carry over. The number of nodes with edges at least halves every
    two iterations.
    """
    edges, num_edges = materialize_and_count(edges)
    components = edges.limit(0)
    while num_edges:
        num_tasks = -(-num_edges // edges_per_task)
        star_edges = materialize(
            map_batches(
                edges.repartition(num_tasks), _build_partition_star_edges, EDGE_SCHEMA
            )
        )
        if num_tasks == 1:
            return _replace_with_roots(components, "root", star_edges).unionByName(
                star_edges
            )
        roots = _compress_paths(
            star_edges.groupBy("node").agg(F.min("root").alias("root"))
        )
        components = materialize(
            _replace_with_roots(components, "root", roots).unionByName(roots)
        )
        contracted = _replace_with_roots(
            _replace_with_roots(star_edges, "node", roots), "root", roots
        )
        edges, num_edges = materialize_and_count(
            contracted.filter("node <> root").distinct()
        )
    return components


def with_component_id(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``: the smallest node in the same connected component as ``node_col``."""
    labelled_df = df.withColumn("component_id", col(node_col))
    return _replace_with_roots(labelled_df, "component_id", connected_components(edges))


def build_star_edges(left: np.ndarray, right: np.ndarray) -> Columns:
    """Reduce node pairs to star graphs with the same connectivity, one edge per non-root node."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    src, dst = np.split(node_indices, 2)
    roots = np.arange(len(nodes))
    while (is_unmerged := src != dst).any():
        src, dst = np.maximum(src, dst)[is_unmerged], np.minimum(src, dst)[is_unmerged]
        np.minimum.at(roots, src, dst)
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    is_non_root = roots != np.arange(len(nodes))
    return {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}


def _build_partition_star_edges(batches: Batches) -> Iterator[Columns]:
    if buffered_batches := list(batches):
        edges = pa.Table.from_batches(buffered_batches)
        yield build_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())


def _replace_with_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its root, leaving unmatched nodes unchanged."""
    lookup_df = roots.select(col("node").alias(node_col), col("root").alias("_root"))
    resolved_df = df.join(lookup_df, node_col, "left").withColumn(
        node_col, coalesce("_root", node_col)
    )
    return resolved_df.select(*df.columns)


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node in a forest directly at its root, using pointer jumping."""
    parents, num_updated = materialize_and_count(parents)
    while num_updated:
        grandparents = _replace_with_roots(
            parents.withColumn("_before", col("root")), "root", parents
        )
        materialized_df, num_updated = materialize_and_count(
            grandparents, col("root") != col("_before")
        )
        parents = materialized_df.drop("_before")
    return parents
