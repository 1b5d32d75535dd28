import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lit,
    size,
    spark_partition_id,
    when,
)

from filefeed.operators import rowwise
from filefeed.operators.manifests import number_batches
from filefeed.operators.ordering import (
    top_n_per_group,
    value_bucket,
    compute_order_statistics,
    with_preceding_aggregates,
)
from tests.helpers import assert_same_rows, frame, tuples

SCHEMA = "key string, place int, value bigint"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return skewed data in which one hot key accounts for about half of the rows."""
    rng = random.Random(3)
    keys = ["hot"] * 20 + [f"key{i}" for i in range(20)]
    sort_keys = rng.sample(range(-2000, 2000), 3000)
    return [
        (rng.choice(keys), sort_key, rng.randint(-300_000, 300_000))
        for sort_key in sort_keys
    ]


def group_by_key(rows: list[tuple]) -> dict[str, list[tuple]]:
    grouped = defaultdict(list)
    for row in sorted(rows):
        grouped[row[0]].append(row)
    return grouped


@pytest.mark.parametrize("slice_by", [None, "floor(place / 100)"])
def test_running_aggregates_accumulate_across_slices(spark, rows, slice_by):
    result_df = with_preceding_aggregates(
        frame(spark, SCHEMA, rows),
        ["key"],
        ["place"],
        sums={"total": "value"},
        maxima={"greatest": "value"},
        slice_by=expr(slice_by) if slice_by else None,
    )
    expected = []
    for group in group_by_key(rows).values():
        values = [value for _, _, value in group]
        for index, row in enumerate(group):
            expected.append(
                (*row, sum(values[:index]), max(values[:index], default=None))
            )
    rows_with_partition_id = tuples(result_df, "*", spark_partition_id())
    assert_same_rows([row[:-1] for row in rows_with_partition_id], expected)
    assert len({row[-1] for row in rows_with_partition_id if row[0] == "hot"}) > 1


def test_value_buckets_are_monotonic_and_bounded(spark):
    boundaries = {
        sign * (2**n + offset)
        for n in range(63)
        for offset in (-1, 0, 1)
        for sign in (1, -1)
    }
    values_df = frame(spark, "value bigint", [(value,) for value in sorted(boundaries)])
    buckets = [bucket for (bucket,) in tuples(values_df, value_bucket("value"))]
    assert buckets == sorted(buckets) and buckets[-1] < 10_000


def test_top_n_per_group(spark, rows):
    limit = when(col("key") == "hot", 9).otherwise(2)
    result_df = top_n_per_group(
        frame(spark, SCHEMA, rows), ["key"], ["place"], limit, 9
    )
    expected = [
        (*row, position)
        for key, group in group_by_key(rows).items()
        for position, row in enumerate(group[: 9 if key == "hot" else 2], 1)
    ]
    assert_same_rows(tuples(result_df), expected)


def test_order_statistics_are_exact(spark, rows):
    histogram_df = (
        frame(spark, SCHEMA, rows + rows[:500]).groupBy("key", "value").count()
    )
    ranks = {"least": lit(1), "middle": expr("n div 2"), "most": col("n")}
    expected = []
    for key, group in group_by_key(rows + rows[:500]).items():
        values = sorted(value for _, _, value in group)
        expected.append(
            (key, len(values), values[0], values[len(values) // 2 - 1], values[-1])
        )
    assert_same_rows(
        tuples(compute_order_statistics(histogram_df, ["key"], "value", ranks)),
        expected,
    )


def test_batches_are_numbered_in_order(spark, rows):
    result_df = number_batches(frame(spark, SCHEMA, rows), ["key"], ["place"], 50)
    expected = [
        (*row, index // 50 + 1)
        for group in group_by_key(rows).values()
        for index, row in enumerate(group)
    ]
    assert_same_rows(tuples(result_df), expected)


def test_expand_rows_preserves_columns_across_output_batches(spark):
    def generate_rows(count):
        return ((number,) for number in range(count))

    input_df = frame(
        spark, "tags array<string>, times int", [(["a"], 25_000), (None, 0), ([], 2)]
    )
    expanded_df = rowwise.expand_rows(
        input_df, generate_rows, ["times"], "number int", drop=["times"]
    )
    counts_df = expanded_df.groupBy(size("tags")).agg(count_distinct("number"))
    assert sorted(tuples(counts_df)) == [(0, 2), (1, 25_000)]
