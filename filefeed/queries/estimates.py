"""Queries that return approximate results or predictions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filefeed.analytics import flows, listings
from filefeed.analytics.membership import NameBloomFilter
from filefeed.functions.paths import file_uri
from filefeed.operators.lineage import RECEIVE, of_kind
from filefeed.plans import learning
from filefeed.queries.common import START, new_run, read_table, read_tables

_NUM_TRAINING_DAYS = 3


def approx_distinct_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct listed files per feed from stored daily summaries."""
    summaries = listings.build_daily_file_summaries(
        read_table(spark, data_dir, "poll_listings")
    )
    return listings.count_distinct_files_by_day(
        new_run(spark, "summaries").store("daily", summaries)
    )


def approx_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail durations per feed and step type."""
    return flows.compute_step_durations(read_table(spark, data_dir, "flow_events"))


def approx_busy_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source folders that each account for at least 1% of all poll listing rows."""
    return listings.find_frequent_folders(read_table(spark, data_dir, "poll_listings"))


def approx_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed files that are definitely absent from a stored Bloom filter of received files."""
    poll_listings, events = read_tables(spark, data_dir, "poll_listings", "flow_events")
    run = new_run(spark, "screening")
    bloom_filter = NameBloomFilter(spark, run.path("received"))
    bloom_filter.add(of_kind(events, RECEIVE), "uri", run.name)
    listings_by_uri = poll_listings.groupBy(
        file_uri("absolute_path", "filename").alias("uri")
    )
    return bloom_filter.unseen(
        listings_by_uri.agg(F.min("polled_at").alias("first_seen")), "uri"
    )


def learn_transfer_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each remote site's fixed latency and transfer time per megabyte."""
    events = read_table(spark, data_dir, "flow_events")
    return learning.train_transfer_time_model(new_run(spark, "transfer-times"), events)


def learn_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of late arrival for each report after the first three days."""
    files = read_table(spark, data_dir, "feed_files")
    cutoff = START + timedelta(_NUM_TRAINING_DAYS)
    scores = learning.train_lateness_model(new_run(spark, "lateness"), files, cutoff)
    return scores.select("file_id", "late", "p_late")


def forecast_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each feed's hourly arrivals on the fourth day from the first three days."""
    files = read_table(spark, data_dir, "feed_files")
    forecasts = learning.forecast_volume(
        new_run(spark, "volume"), files, START, _NUM_TRAINING_DAYS
    )
    return forecasts.drop("baseline")
