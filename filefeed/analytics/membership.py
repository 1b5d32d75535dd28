"""A table-backed Bloom filter for name membership tests, using a few bytes per name."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, call_function, col, count, lit, pmod, xxhash64

from filefeed.sinks.tables import Table

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]

# At this load factor, each layer has a false positive rate of about 1 in 2,500.
_NAMES_PER_BLOCK = 28
_GROWTH_FACTOR = 4


class NameBloomFilter:
    """A scalable Bloom filter of names, with rare false positives and no false negatives.

    Each name sets one bit in each of the eight words of one block, and a block is a table row (a
    blocked Bloom filter: Putze, Sanders and Singler, 2007). Inserts are aggregations and lookups
    are joins, so the filter never has to fit on one machine. When a layer reaches capacity, a
    larger one is added, which keeps the false positive rate low as the filter grows.
    """

    def __init__(self, spark: SparkSession, path: str):
        columns = ["blocks", "block", "names", *_WORD_COLUMNS]
        self._table = Table(
            spark, path, ", ".join(f"{name} bigint" for name in columns)
        )

    def add(self, df: DataFrame, name_col: str, load_id: str) -> None:
        """Insert the values of ``name_col``. Does nothing if ``load_id`` is already stored."""
        if self._table.has(load_id):
            return
        names = df.select(name_col).dropna()
        new_count = names.count()
        num_blocks, stored_count = max(self._layers().items(), default=(0, 0))
        if not num_blocks or stored_count + new_count > num_blocks * _NAMES_PER_BLOCK:
            num_blocks = max(
                _GROWTH_FACTOR * num_blocks, math.ceil(new_count / _NAMES_PER_BLOCK), 1
            )
        word_aggs = [
            bit_or(_bit_mask(name_col, word)).alias(word) for word in _WORD_COLUMNS
        ]
        layer = names.groupBy(
            lit(num_blocks).cast("bigint").alias("blocks"),
            _block_index(name_col, num_blocks).alias("block"),
        )
        self._table.append(layer.agg(count("*").alias("names"), *word_aggs), load_id)

    def unseen(self, df: DataFrame, name_col: str) -> DataFrame:
        """Return the rows whose ``name_col`` value is definitely not in the filter."""
        all_bits_set = reduce(
            and_,
            (
                col(word).bitwiseAND(_bit_mask(name_col, word)) != 0
                for word in _WORD_COLUMNS
            ),
        )
        for num_blocks in self._layers():
            layer = (
                self._table.read()
                .filter(col("blocks") == num_blocks)
                .groupBy("block")
                .agg(*(bit_or(word).alias(word) for word in _WORD_COLUMNS))
            )
            probed = df.withColumn("block", _block_index(name_col, num_blocks)).join(
                layer, "block", "left"
            )
            df = probed.filter(~all_bits_set.eqNullSafe(True)).select(*df.columns)
        return df

    def _layers(self) -> dict[int, int]:
        """Map each layer's block count to its name count. Layers grow fourfold, so few exist."""
        return dict(self._table.read().groupBy("blocks").agg(F.sum("names")).collect())


def _block_index(name_col: str, num_blocks: int) -> Column:
    return pmod(xxhash64(name_col), lit(num_blocks))


def _bit_mask(name_col: str, word: str) -> Column:
    position = xxhash64(xxhash64(name_col), lit(word)).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), position)
