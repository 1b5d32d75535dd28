"""Skew-tolerant window operations for groups that may be too large for one task.

A plain window sends a whole group to one task. These operators split each group into range
buckets, process the buckets in parallel, and combine them using one summary row per bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    greatest,
    lit,
    log1p,
    pmod,
    row_number,
    signum,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from filefeed.functions.columns import ColumnOrName, column
from filefeed.scratch import materialize

_NUM_SALTS = 64
_BUCKET_RESOLUTION = 256


def value_bucket(value: ColumnOrName, width: int = 4096) -> Column:
    """Return an order-preserving, log-scale bucket index for a numeric value.

    Buckets span ``width`` near zero and 1/256 of their magnitude far from it, so values of any
    scale spread over many buckets while the bucket count stays within the thousands.
    """
    log_magnitude = log1p(F.abs(column(value) / (width * _BUCKET_RESOLUTION)))
    return floor(signum(value) * log_magnitude * _BUCKET_RESOLUTION)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, ColumnOrName] | None = None,
    maxima: Mapping[str, ColumnOrName] | None = None,
    slice_by: Column | None = None,
) -> DataFrame:
    """Add running sums and maxima within each group, excluding the current row.

    A group's first row has sums of 0 and null maxima. Summing ones gives a row index, and the
    maximum of a struct that starts with ``order_by`` gives the previous row. Keys must not be null.

    Rows are ordered by ``slice_by`` and then ``order_by``. ``slice_by`` should bucket rows evenly,
    for example the ``value_bucket`` of a unique number. If omitted, the data is range partitioned,
    which suits any distribution but costs an extra shuffle and a materialized copy.
    """
    sums, maxima = sums or {}, maxima or {}
    if slice_by is None:
        range_partitioned = df.repartitionByRange(*keys, *order_by)
        bucketed = materialize(
            range_partitioned.withColumn("_slice", spark_partition_id())
        )
    else:
        bucketed = df.withColumn("_slice", slice_by)
    bucket_keys = [*keys, "_slice"]
    measures = [(name, F.sum, value) for name, value in sums.items()]
    measures += [(name, F.max, value) for name, value in maxima.items()]

    preceding_buckets = _before(Window.partitionBy(*keys).orderBy("_slice"))
    prefix_columns = {
        f"_carried_{name}": agg(name).over(preceding_buckets)
        for name, agg, _ in measures
    }
    prefix_aggregates = (
        bucketed.groupBy(*bucket_keys)
        .agg(*(agg(value).alias(name) for name, agg, value in measures))
        .withColumns(prefix_columns)
        .select(*bucket_keys, *prefix_columns)
        .dropna(how="all", subset=list(prefix_columns))
    )

    preceding_rows = _before(Window.partitionBy(*bucket_keys).orderBy(*order_by))
    totals = {name: zeroifnull(name) + zeroifnull(f"_carried_{name}") for name in sums}
    totals |= {name: greatest(name, f"_carried_{name}") for name in maxima}
    return (
        bucketed.withColumns(
            {name: agg(value).over(preceding_rows) for name, agg, value in measures}
        )
        .join(prefix_aggregates, bucket_keys, "left")
        .withColumns(totals)
        .select(*df.columns, *totals)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: Column | int,
    max_limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based ``position``.

    The limit is first applied to salted subgroups, so the final task sees few rows. ``max_limit``
    is the largest limit of any group; as a constant, it lets Spark drop rows before the shuffle.
    """

    def rank_and_limit(candidates: DataFrame, *partition_by: ColumnOrName) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        ranked = candidates.withColumn("position", position)
        return ranked.filter(
            (col("position") <= max_limit) & (col("position") <= limit)
        )

    salt = pmod(xxhash64(*order_by), lit(_NUM_SALTS))
    return rank_and_limit(rank_and_limit(df, *keys, salt), *keys)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the first row of each group.

    Spark keeps one candidate per input task, so hot keys are cheap.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", position).filter("_position = 1").drop("_position")
    )


def last_row_per_group(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the last row of each group."""
    return first_row_per_group(df, keys, *map(desc, order_by))


def compute_order_statistics(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Column],
) -> DataFrame:
    """Compute each group's size ``n`` and exact order statistics without collecting its values.

    ``histogram`` holds the ``count`` of each integer in ``value_col`` per group. ``ranks`` are
    1-based expressions over the group size ``n``. Per-bucket counts identify the buckets that
    contain those ranks, and only those buckets are sorted.
    """
    bucket_keys = [*keys, "_slice"]
    bucketed = histogram.withColumn("_slice", value_bucket(value_col))
    window = Window.partitionBy(*keys)
    count_below = col("_below")
    bucket_size = col("_held")
    target_buckets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum("count").alias("_held"))
        .withColumn(
            "_below", F.sum(bucket_size).over(window.orderBy("_slice")) - bucket_size
        )
        .withColumn("n", F.sum(bucket_size).over(window))
        .filter(
            reduce(
                or_,
                (
                    (rank - count_below).between(1, bucket_size)
                    for rank in ranks.values()
                ),
            )
        )
    )
    offset_in_bucket = F.sum("count").over(
        _before(Window.partitionBy(*bucket_keys).orderBy(value_col))
    )
    stats = [
        F.max(when(count_below < rank, col(value_col))).alias(name)
        for name, rank in ranks.items()
    ]
    return (
        bucketed.join(target_buckets, bucket_keys)
        .withColumn("_below", count_below + zeroifnull(offset_in_bucket))
        .groupBy(*keys)
        .agg(F.max("n").alias("n"), *stats)
    )


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
