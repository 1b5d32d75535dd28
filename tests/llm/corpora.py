"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import frame

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    node root key start end length offset size count kind value spans row hash chunk shard score
    component_id fingerprint position assign hex training sequence_id content bucket original
""".split()

_WORDS = [
    a + b + c
    for a in "bdfgklmnprstvz"
    for b in "aeiou"
    for c in ("n", "ra", "sté", "lo", "")
]
_CUMULATIVE_WEIGHTS = list(accumulate(1 / (rank + 20) for rank in range(len(_WORDS))))


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(_WORDS, cum_weights=_CUMULATIVE_WEIGHTS, k=num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with out-of-vocabulary tokens."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with conflicting columns and a null-id row."""
    rows = list(rows)
    null_id_rows = [(None, text) for _, text in rows[:1]]
    docs = frame(spark, "doc_id bigint, text string", rows + null_id_rows)
    return with_conflicting_columns(docs)


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
