"""Station reporting metrics: volume, delay, completeness, gaps, size anomalies and resends."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_trunc,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    to_date,
    unix_millis,
    unix_seconds,
    when,
)

from filefeed import payloads
from filefeed.functions import names
from filefeed.functions.columns import first_matching_label, integer_divide
from filefeed.functions.times import HOUR, millis_between, timestamp_sequence
from filefeed.operators.filters import filter_size
from filefeed.operators.joins import join_summary
from filefeed.operators.messages import destination_topic
from filefeed.operators.ordering import (
    compute_order_statistics,
    with_preceding_aggregates,
)
from filefeed.operators.reports import select_original_reports, select_station_reports
from filefeed.scratch import materialize
from filefeed.settings import with_settings

LATE_AFTER = timedelta(minutes=15)

_STATION_KEY = ["feed", "station"]


def hourly_topic_arrivals(files: DataFrame, feeds: DataFrame) -> DataFrame:
    """Count non-empty reports, stations and bytes per destination topic and observation hour."""
    return (
        with_settings(
            select_station_reports(filter_size(files, min_size=1)), feeds, "topic"
        )
        .groupBy(
            destination_topic().alias("topic"),
            date_trunc("hour", "obs_time").alias("obs_hour"),
        )
        .agg(
            count("*").alias("files"),
            count_distinct("station").alias("stations"),
            F.sum("size").alias("total_bytes"),
        )
    )


def compute_arrival_delays(
    files: DataFrame, late_after: timedelta = LATE_AFTER
) -> DataFrame:
    """Summarize observation-to-arrival delays of original reports per feed and day.

    Quantiles are exact.
    """
    keys = ["feed", "obs_date"]
    histogram = materialize(
        select_original_reports(files)
        .groupBy(
            "feed",
            to_date("obs_time").alias("obs_date"),
            millis_between("obs_time", "arrived_at").alias("delay"),
        )
        .count()
    )

    def count_reports_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    delay = col("delay")
    totals = histogram.groupBy(*keys).agg(
        F.sum("count").alias("reports"),
        count_reports_if(delay < 0).alias("ahead"),
        count_reports_if(delay > late_after // timedelta(milliseconds=1)).alias("late"),
        F.max(delay).alias("max_ms"),
    )
    ranks = {
        f"p{percent}_ms": expr(f"({percent} * n + 99) div 100") for percent in (50, 95)
    }
    return totals.join(
        compute_order_statistics(histogram, keys, "delay", ranks), keys
    ).select(*keys, "reports", "ahead", "late", *ranks, "max_ms")


def cycle_completeness(
    files: DataFrame, feeds: DataFrame, first_cycle: datetime, last_cycle: datetime
) -> DataFrame:
    """Count reporting stations per feed and cycle, in total and within an hour of cycle start."""
    periodic_feeds = feeds.filter("cycle_minutes IS NOT NULL")
    obs_seconds = unix_seconds("obs_time")
    cycle_offset = pmod(
        obs_seconds - int(first_cycle.timestamp()),
        col("cycle_minutes").cast("bigint") * 60,
    )
    first_arrivals = materialize(
        with_settings(select_station_reports(files), periodic_feeds, "cycle_minutes")
        .groupBy(
            *_STATION_KEY,
            "cycle_minutes",
            timestamp_seconds(obs_seconds - cycle_offset).alias("cycle_start"),
        )
        .agg(F.min("arrived_at").alias("arrived_at"))
    )
    station_counts = first_arrivals.groupBy("feed", "cycle_start").agg(
        count("*").alias("reported"),
        count_if(col("arrived_at") < col("cycle_start") + lit(HOUR)).alias("in_time"),
    )
    cycle_starts = explode(
        timestamp_sequence(first_cycle, last_cycle, col("cycle_minutes"))
    )
    return (
        first_arrivals.groupBy("feed", "cycle_minutes")
        .agg(count_distinct("station").alias("expected"))
        .select("feed", cycle_starts.alias("cycle_start"), "expected")
        .join(station_counts, ["feed", "cycle_start"], "left")
        .fillna(0)
        .withColumn("completeness", col("reported") / col("expected"))
    )


def station_gaps(files: DataFrame, feeds: DataFrame) -> DataFrame:
    """Find gaps of at least two cycles between a station's consecutive reports.

    A gap cannot fall within one cycle, so reports are pre-aggregated to the first and last of each
    cycle. This limits a station's window partition to one row per cycle regardless of volume.
    """
    periodic_feeds = feeds.filter("cycle_minutes IS NOT NULL")
    cycle_ms = col("cycle_minutes").cast("bigint") * 60_000
    missed_cycles = (
        integer_divide(millis_between("last_before", "first_after"), cycle_ms) - 1
    )
    station_window = Window.partitionBy(*_STATION_KEY).orderBy("first_after")
    return (
        with_settings(select_station_reports(files), periodic_feeds, "cycle_minutes")
        .groupBy(
            *_STATION_KEY, "cycle_minutes", floor(unix_millis("obs_time") / cycle_ms)
        )
        .agg(F.min("obs_time").alias("first_after"), F.max("obs_time").alias("last"))
        .withColumn("last_before", lag("last").over(station_window))
        .select(
            *_STATION_KEY, "last_before", "first_after", missed_cycles.alias("missed")
        )
        .filter("missed >= 1")
    )


def find_size_anomalies(
    files: DataFrame, min_files: int = 5, mad_threshold: float = 5
) -> DataFrame:
    """Find files whose size is an outlier for their station.

    An outlier differs from the station's median by more than ``mad_threshold`` median absolute
    deviations (MAD) and by more than half the median.
    """
    file_sizes = files.select(
        "file_id", "feed", names.station("filename").alias("station"), "size"
    )
    histogram = materialize(
        file_sizes.groupBy(*_STATION_KEY, "size").count().filter("station != ''")
    )
    medians = _compute_doubled_median(histogram, "size", "median_x2").filter(
        col("n") >= min_files
    )
    # A median may lie halfway between two sizes. Doubling keeps the deviations as integers.
    deviations = materialize(
        join_summary(histogram, medians.drop("n"), _STATION_KEY).withColumn(
            "deviation_x2", expr("abs(2 * size - median_x2)")
        )
    )
    scaled_mads = _compute_doubled_median(deviations, "deviation_x2", "spread_x4")
    size_diff = col("size") - col("median_size")
    outlier_sizes = (
        join_summary(deviations, scaled_mads, _STATION_KEY)
        .withColumns(
            {"median_size": col("median_x2") / 2, "spread": col("spread_x4") / 4}
        )
        .filter(
            F.abs(size_diff)
            > greatest(mad_threshold * col("spread"), col("median_size") / 2)
        )
        .withColumn("direction", when(size_diff < 0, "small").otherwise("large"))
    )
    flagged = file_sizes.join(outlier_sizes, [*_STATION_KEY, "size"])
    return flagged.select(*file_sizes.columns, "median_size", "spread", "direction")


def _compute_doubled_median(
    histogram: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    middle_ranks = {"low": expr("(n + 1) div 2"), "high": expr("n div 2 + 1")}
    middle_values = compute_order_statistics(
        histogram, _STATION_KEY, value_col, middle_ranks
    )
    return middle_values.select(
        *_STATION_KEY, "n", expr("low + high").alias(output_col)
    )


def find_resent_files(files: DataFrame) -> DataFrame:
    """Find repeat arrivals of a filename in a feed and compare each to the previous by SHA-256."""
    keys = ["feed", "filename"]
    duplicate_keys = files.groupBy(*keys).count().filter("count > 1")
    arrivals = files.select(
        *keys, "arrived_at", "file_id", payloads.sha256(files).alias("digest")
    )
    ordered = with_preceding_aggregates(
        materialize(join_summary(arrivals, duplicate_keys, keys, "left_semi")),
        keys,
        ["arrived_at", "file_id"],
        sums={"earlier": lit(1)},
        maxima={"previous": struct("arrived_at", "file_id", "digest")},
    )
    is_identical = col("digest") == col("previous.digest")
    return ordered.filter("earlier > 0").select(
        "file_id",
        *keys,
        (col("earlier") + 1).cast("int").alias("copy_no"),
        col("previous.file_id").alias("previous_id"),
        millis_between("previous.arrived_at", "arrived_at").alias("after_ms"),
        first_matching_label(
            {"identical": is_identical, "changed": ~is_identical}, "unknown"
        ).alias("verdict"),
    )
