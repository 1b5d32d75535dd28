import random

import pytest

from filefeed.llm.components import EDGE_SCHEMA, connected_components
from tests.helpers import frame, tuples
from tests.llm.corpora import find_connected_components


@pytest.mark.parametrize("links_per_task", [250, 10_000])
def test_finds_components_in_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(0)
    nodes = rng.sample(range(-(2**62), 2**62 - 1), 900)
    edges = list(zip(nodes[:300], nodes[1:300]))
    edges += [(nodes[300], node) for node in nodes[300:600]]
    edges += [tuple(rng.sample(nodes[600:], 2)) for _ in range(120)] * 2
    result = connected_components(frame(spark, EDGE_SCHEMA, edges), links_per_task)
    expected = [
        pair
        for pair in find_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    ]
    assert sorted(tuples(result, "node", "root")) == sorted(expected)


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(frame(spark, EDGE_SCHEMA, [])).isEmpty()
