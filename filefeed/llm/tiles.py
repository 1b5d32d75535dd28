"""Tiled all-pairs comparison, the fallback for buckets that cannot be split by any key.

No pairs are missed and task size stays bounded, but total work is quadratic in the bucket size.
Tasks emit only counts and spanning edges, never the full set of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    when,
    xxhash64,
)

_PRODUCT_COLUMNS = 1 << 12


def assign_tiles(
    members: DataFrame,
    is_resolved: Column | bool = False,
    resolved_parts: Column | int = 0,
) -> DataFrame:
    """Split each ``bucket`` into ``parts`` partitions and replicate each ``node`` to its tiles.

    There is one ``tile`` per pair of partitions, each on its own ``side``, and one per partition by
    itself, so a single-partition bucket is one tile. Members already resolved against each other
    (``is_resolved``) go in extra partitions, which are paired only with the unresolved ones.
    """
    parts = col("parts")
    other = col("other")
    node_hash = xxhash64("node")
    own_part = when(
        lit(is_resolved), parts + pmod(node_hash, resolved_parts)
    ).otherwise(pmod(node_hash, parts))
    num_tiles = when(lit(is_resolved), parts).otherwise(parts + resolved_parts)
    tile_columns = {
        "tile": xxhash64("bucket", least(own_part, other), greatest(own_part, other)),
        "side": signum(other - own_part).cast("tinyint"),
    }
    other_parts = explode(when(num_tiles > 0, sequence(lit(0), num_tiles - 1)))
    return (
        members.withColumn("other", other_parts)
        .withColumns(tile_columns)
        .drop("bucket", "parts", "other")
    )


def tile_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a mask of the row pairs to compare. Each pair appears once, in exactly one tile."""
    sides = tile["side"].to_numpy()
    return np.triu(sides[:, None] == -sides, 1)


def count_shared_items(
    rows: np.ndarray, items: np.ndarray, num_rows: int
) -> np.ndarray:
    """Count the items shared by each pair of rows, given distinct (row, item) pairs."""
    _, item_ids, item_counts = np.unique(items, return_inverse=True, return_counts=True)
    is_shared = item_counts > 1
    rows = rows[is_shared[item_ids]]
    columns = (np.cumsum(is_shared) - 1)[item_ids[is_shared[item_ids]]]
    counts = np.zeros((num_rows, num_rows))
    for start in range(0, is_shared.sum(), _PRODUCT_COLUMNS):
        in_block = (columns >= start) & (columns < start + _PRODUCT_COLUMNS)
        incidence = np.zeros(
            (num_rows, min(is_shared.sum() - start, _PRODUCT_COLUMNS)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        counts += incidence @ incidence.T
    return counts
