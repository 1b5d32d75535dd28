"""Estimates stay within their error bounds, and models beat their baselines on held-out data."""

import math
from datetime import date

import numpy as np
from pyspark.sql.functions import col, sha2

from filefeed.analytics import listings, models
from filefeed.analytics.membership import NameBloomFilter
from filefeed.queries import estimates
from filefeed.queries import sql_parts as sql
from filefeed.queries.common import read_table
from tests.helpers import (
    assert_same_rows,
    read_tree,
    frame,
    run_sql,
    sample_dir,
    tuples,
)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_distinct_files(spark, data_dir):
    daily_sql = "SELECT feed, polled_at::DATE, list(path || filename) FROM poll_listings GROUP BY ALL"
    daily_files = {
        (feed, day): files for feed, day, files in tuples(run_sql(daily_sql, data_dir))
    }

    def count_distinct(feed: str, start: date, end: date) -> int:
        file_lists = [
            daily_files[name, day]
            for name, day in daily_files
            if name == feed and start <= day <= end
        ]
        return len(set().union(*file_lists))

    result = tuples(estimates.approx_distinct_files(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in result],
        [(*key, len(daily_files[key])) for key in daily_files],
    )
    for feed, day, _, daily_estimate, cumulative_estimate in result:
        assert is_close(daily_estimate, count_distinct(feed, day, day))
        assert is_close(cumulative_estimate, count_distinct(feed, date.min, day))

    summaries_df = listings.build_daily_file_summaries(
        read_table(spark, data_dir, "poll_listings")
    )
    date_range = date(2024, 2, 28), date(2024, 2, 29)
    for feed, estimate in tuples(
        listings.count_distinct_files_between(summaries_df, *date_range)
    ):
        assert is_close(estimate, count_distinct(feed, *date_range))


def test_approx_step_durations(spark, data_dir):
    durations_sql = """
        SELECT feed, kind, list(duration_ms ORDER BY duration_ms)
        FROM (SELECT DISTINCT * FROM flow_events) WHERE duration_ms IS NOT NULL GROUP BY ALL
    """
    durations = {
        (feed, kind): values
        for feed, kind, values in tuples(run_sql(durations_sql, data_dir))
    }
    result = tuples(estimates.approx_step_durations(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in result], [(*k, len(v), v[-1]) for k, v in durations.items()]
    )
    for feed, kind, count, _, *quantiles in result:
        for q, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = math.floor((q - 0.005) * count)
            max_rank = math.ceil((q + 0.005) * count)
            assert value in durations[feed, kind][max(min_rank, 1) - 1 : max_rank]


def test_approx_busy_folders(spark, data_dir):
    exact_sql = """
        SELECT absolute_path, count(*), sum(count(*)) OVER ()::BIGINT AS total
        FROM poll_listings GROUP BY 1 QUALIFY count(*) * 100 >= total
    """
    result_df = estimates.approx_busy_folders(spark, data_dir)
    assert_same_rows(tuples(result_df), tuples(run_sql(exact_sql, data_dir)))


def test_finds_frequent_folder_at_one_percent_threshold_in_high_cardinality_data(spark):
    folder_expr = "IF(id % 100 = 0, 'busy', IF(id % 101 = 0, 'nearly', string(id))) AS absolute_path"
    listings_df = spark.range(200_000, numPartitions=7).selectExpr(folder_expr)
    assert tuples(listings.find_frequent_folders(listings_df)) == [
        ("busy", 2000, 200_000)
    ]


def test_approx_new_files(spark, data_dir):
    exact_sql = """
        SELECT 'file:' || absolute_path || filename AS uri, min(polled_at) FROM poll_listings
        WHERE uri NOT IN (SELECT uri FROM flow_events WHERE kind = 'RECEIVE' AND uri IS NOT NULL)
        GROUP BY ALL
    """
    expected = set(tuples(run_sql(exact_sql, data_dir)))
    result = set(tuples(estimates.approx_new_files(spark, data_dir)))
    assert result <= expected and len(expected - result) <= max(3, 0.01 * len(expected))


def test_bloom_filter_stays_compact_and_accurate_as_it_grows(spark, tmp_path):
    def make_names_df(start: int, end: int):
        return spark.range(start, end).select(
            sha2(col("id").cast("string"), 256).alias("name")
        )

    for start, end in [(0, 1000), (1000, 1500), (1500, 2000), (2000, 200_000)]:
        bloom_filter = NameBloomFilter(spark, str(tmp_path))
        bloom_filter.add(make_names_df(start, end), "name", f"from-{start}")
    assert bloom_filter.unseen(make_names_df(0, 200_000), "name").isEmpty()
    assert bloom_filter.unseen(make_names_df(200_000, 300_000), "name").count() > 99_700
    assert sum(map(len, read_tree(tmp_path).values())) < 4 * 200_000


def test_learn_transfer_time(spark, data_dir):
    transfers_sql = """
        SELECT split_part(split_part(uri[7:], '/', 1), ':', 1), list([size / 1e6, duration_ms])
        FROM (SELECT DISTINCT * FROM flow_events)
        WHERE kind IN ('FETCH', 'SEND') AND uri LIKE 'ftp://%' AND size + duration_ms IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT size) >= 2
    """
    expected = []
    for host, points in tuples(run_sql(transfers_sql, data_dir)):
        megabytes, durations = np.array(points).T
        slope, intercept = np.polyfit(megabytes, durations, 1)
        rmse = np.sqrt(np.mean((intercept + slope * megabytes - durations) ** 2))
        expected.append(
            (host, len(points), float(intercept), float(slope), float(rmse))
        )
    model_df = estimates.learn_transfer_time(spark, data_dir)
    assert_same_rows(tuples(model_df), expected)

    host, _, intercept, slope, _ = expected[0]
    files_df = frame(
        spark, "host string, size bigint", [(host, 2_000_000), ("never seen", 1)]
    )
    predictions = tuples(
        models.predict_transfer_times(files_df, model_df), "host", "expected_ms"
    )
    assert_same_rows(predictions, [(host, intercept + 2 * slope), ("never seen", None)])


def test_learn_late_reports(spark):
    data_dir = sample_dir("sf0.01")
    labels_sql = f"""
        SELECT file_id, arrived_at - obs_time > INTERVAL 15 MINUTE, obs_time < DATE '2024-03-01'
        FROM {sql.REPORTS} WHERE NOT {sql.IS_CORRECTION}
    """
    reports = tuples(run_sql(labels_sql, data_dir))
    base_rate = np.mean([is_late for _, is_late, is_training in reports if is_training])
    scores = tuples(estimates.learn_late_reports(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in scores], [row[:2] for row in reports if not row[2]]
    )
    labels, predictions = np.array([row[1:] for row in scores], float).T
    assert ((predictions >= 0) & (predictions <= 1)).all()
    assert np.mean((predictions - labels) ** 2) <= 0.9 * np.mean(
        (base_rate - labels) ** 2
    )


def test_unseen_stations_fall_back_to_feed_rate_then_global_rate(spark):
    schema = "feed string, station string, late boolean"
    train_df = frame(
        spark, schema, [("slow", "a", True)] * 20 + [("fast", "a", False)] * 60
    )
    test_df = frame(spark, schema, [("slow", "a"), ("slow", "new"), ("new", "new")])
    scored_df = models.predict_lateness(test_df, models.fit_lateness(train_df))
    p_late = {row[:2]: row[2] for row in tuples(scored_df, "feed", "station", "p_late")}
    assert p_late["slow", "a"] > p_late["slow", "new"] > p_late["new", "new"] == 0.25


def test_forecast_feed_volume(spark):
    data_dir = sample_dir("sf0.01")
    hourly_sql = "SELECT feed, date_trunc('hour', arrived_at), count(*) FROM feed_files GROUP BY ALL"
    counts = {
        (feed, hour): count
        for feed, hour, count in tuples(run_sql(hourly_sql, data_dir))
    }
    mean_sql = "SELECT feed, count(*) / 72 FROM feed_files WHERE arrived_at < '2024-03-01' GROUP BY 1"
    means = dict(tuples(run_sql(mean_sql, data_dir)))
    rows = tuples(estimates.forecast_feed_volume(spark, data_dir))
    assert len(rows) == 24 * len(means) and {row[1].date() for row in rows} == {
        date(2024, 3, 1)
    }
    assert all(actual == counts.get((feed, hour), 0) for feed, hour, actual, _ in rows)
    error = sum(abs(forecast - actual) for _, _, actual, forecast in rows)
    assert error <= 0.8 * sum(abs(means[feed] - actual) for feed, _, actual, _ in rows)
