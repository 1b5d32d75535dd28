"""Bin-pack document pieces into training sequences, aiming to minimize the sequence count.

One packing plan is computed for the whole corpus from its length histogram (see ``packing_plan``).
Each piece then gets a row number within its length, which determines its slot in the plan.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from filefeed.llm.packing_plan import Pattern, plan_sequences
from filefeed.operators.ordering import with_preceding_aggregates
from filefeed.operators.rowwise import task_count
from filefeed.scratch import materialize

_SLOT_COLUMNS = (
    "length",
    "first_number",
    "pieces",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Existing ``sequence_id`` and ``offset`` columns are overwritten,
    and other columns pass through. Duplicate rows each get their own position. Pieces of equal
    length are interchangeable and are assigned by a hash of their ID.
    """
    spark = pieces.sparkSession
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length")).alias(
        "length"
    )
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every length must be from 1 to {capacity}")
    slots = _build_slots(spark, plan_sequences(histogram, capacity))

    numbered = with_preceding_aggregates(
        materialized.select("doc_id", "piece", "length", struct("*").alias("row")),
        ["length"],
        ["doc_id", "piece"],
        sums={"number": lit(1)},
        slice_by=pmod(xxhash64("doc_id", "piece"), lit(task_count(spark))),
    )
    index_in_slot = col("number") - col("first_number")
    sequence_id = col("first_sequence") + call_function(
        "div", index_in_slot, col("copies")
    )
    offset = col("first_offset") + index_in_slot % col("copies") * col("length")
    # Safe to broadcast: the plan has a few slots per length, so its size depends only on capacity.
    return (
        numbered.join(slots.hint("broadcast"), "length")
        .filter((index_in_slot >= 0) & (index_in_slot < col("pieces")))
        .select("row.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``offsets`` and ``doc_ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id")))
    return packed.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
        sorted_pieces["doc_id"].alias("doc_ids"),
    )


def _build_slots(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Return the row number range, first sequence and first offset for each pattern and length."""
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, copies in sorted(pattern.pieces.items(), reverse=True):
            num_pieces = pattern.sequences * copies
            slot = (
                length,
                assigned_counts[length],
                num_pieces,
                copies,
                sequence_id,
                offset,
            )
            rows.append(dict(zip(_SLOT_COLUMNS, slot)))
            assigned_counts[length] += num_pieces
            offset += copies * length
        sequence_id += pattern.sequences
    schema = pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))
