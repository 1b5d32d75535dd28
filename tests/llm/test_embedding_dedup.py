import math

import numpy as np
import pytest

from filefeed.llm import queries
from filefeed.llm.embedding_dedup import PivotIndex, find_near_duplicate_vectors
from tests.helpers import assert_same_rows, frame, sample_dir, read_sample_rows, tuples
from tests.llm.corpora import find_connected_components, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def embeddings(spark, vectors: np.ndarray):
    return frame(
        spark,
        VECTORS_SCHEMA,
        [(vec_id, row.tolist(), 0) for vec_id, row in enumerate(vectors)],
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_duplicate_groups(
    vectors: np.ndarray, labels: np.ndarray
) -> list[tuple]:
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    groups = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, group)
        for vec_id, group in groups.items()
    ]


def test_pivot_count_scales_with_sqrt_of_vector_count():
    indexes = [
        PivotIndex.sized_for(num_vectors)
        for num_vectors in (0, 10**6, 10**7, 10**9, 10**12)
    ]
    assert [index.pivots for index in indexes] == [1024, 1024, 2048, 32768, 32768]


@pytest.mark.parametrize("index", [None, PivotIndex.sized_for(10**9)])
def test_recall_at_similarity_threshold(spark, index):
    rng = np.random.default_rng(7)
    anchors = l2_normalize(rng.standard_normal((1000, 64)))
    noise = rng.standard_normal((1000, 64))
    orthogonal = l2_normalize(
        noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
    )
    cosines = np.repeat([0.930001, 0.929999], [800, 200])[:, None]
    vectors = np.vstack(
        [anchors, cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    result = find_near_duplicate_vectors(embeddings(spark, vectors), index=index)
    neighbor_counts = dict(tuples(result, "vec_id", "n_links"))
    assert sum(neighbor_counts[vec_id] for vec_id in range(800)) >= 0.99 * 800
    assert not any(neighbor_counts[vec_id] for vec_id in range(800, 1000))


@pytest.mark.parametrize("list_rows", [20, 10_000])
def test_large_inverted_lists_and_dense_clusters_yield_each_edge_once(spark, list_rows):
    rng = np.random.default_rng(8)
    base_vectors = rng.standard_normal((1200, 16))
    near_duplicates = base_vectors[:200] + 0.1 * rng.standard_normal((200, 16))
    clusters = [
        base_vectors[i] + stddev * rng.standard_normal((150, 16))
        for i, stddev in enumerate([0.02, 0.11])
    ]
    vectors = np.vstack(
        [base_vectors, near_duplicates, *clusters, *[base_vectors[:3]] * 40]
    )
    index = PivotIndex(pivots=48, nearest=6, list_rows=list_rows)
    result = find_near_duplicate_vectors(embeddings(spark, vectors), index=index)
    assert_same_rows(
        tuples(result), brute_force_duplicate_groups(vectors, np.zeros(len(vectors)))
    )


def test_invalid_or_incomparable_vectors_have_no_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    singletons = [(row[0], 0, row[0]) for row in rows]
    rows += [
        (31, [1e300, 2e300], 1),
        (32, [1e-320, 2e-320], 1),
        *[(30, [1.0, 2.0], 1)] * 2,
    ]
    df = with_conflicting_columns(
        frame(spark, VECTORS_SCHEMA, [*rows, (None, [1.0, 2.0], 1)])
    )
    duplicates = [(vec_id, 2, 30) for vec_id in (30, 30, 31, 32)]
    assert_same_rows(tuples(find_near_duplicate_vectors(df)), singletons + duplicates)
    assert find_near_duplicate_vectors(df.limit(0)).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark):
    data_dir = sample_dir("sf0.001")
    rows = sorted(
        read_sample_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    expected = [
        (*row, row[0] == row[2])
        for row in brute_force_duplicate_groups(vectors, labels)
    ]
    assert_same_rows(tuples(queries.embedding_dedup(spark, data_dir)), expected)
