"""Lightweight planning models for transfer time, station lateness and next-day volume.

Each is fitted by aggregation and stored as a table, so there can be one per host, station or feed.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_trunc,
    explode,
    expr,
    greatest,
    lit,
    median,
    min_by,
    pmod,
    regexp_extract,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    timestamp_diff,
    when,
)

from filefeed.analytics.stations import LATE_AFTER
from filefeed.functions.times import HOUR, period_index, timestamp_sequence
from filefeed.operators.lineage import FETCH, SEND, of_kind
from filefeed.operators.reports import select_original_reports
from filefeed.scratch import materialize
from filefeed.settings import broadcast_if_small

_BYTES_PER_MB = 1_000_000

# Pseudo-counts for smoothing feed rates towards the overall rate and station rates towards the
# feed rate.
_FEED_PRIOR, _STATION_PRIOR = 20, 2

# Candidate seasonal periods, in hours, that divide a day evenly.
_SEASONAL_PERIODS = (1, 2, 3, 4, 6, 8, 12, 24)


def fit_transfer_times(events: DataFrame, min_transfers: int = 10) -> DataFrame:
    """Fit ``duration_ms = wait_ms + ms_per_mb * megabytes`` per FTP host by least squares."""
    transfers = (
        of_kind(events, FETCH, SEND)
        .filter(col("uri").startswith("ftp://"))
        .select(
            "event_id",
            regexp_extract("uri", r"\Aftp://([^:/]*)", 1).alias("host"),
            (col("size") / _BYTES_PER_MB).alias("megabytes"),
            "duration_ms",
        )
        .dropna()
        .distinct()
    )
    regr_cols = ("duration_ms", "megabytes")
    residual_sum_sq = regr_syy(*regr_cols) - regr_slope(*regr_cols) * regr_sxy(
        *regr_cols
    )
    return (
        transfers.groupBy("host")
        .agg(
            count("*").alias("transfers"),
            regr_intercept(*regr_cols).alias("wait_ms"),
            regr_slope(*regr_cols).alias("ms_per_mb"),
            sqrt(greatest(residual_sum_sq, lit(0.0)) / count("*")).alias("rmse_ms"),
            (F.min("megabytes") < F.max("megabytes")).alias("sizes_vary"),
        )
        .filter(col("sizes_vary") & (col("transfers") >= min_transfers))
        .drop("sizes_vary")
    )


def predict_transfer_times(files: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``expected_ms``, predicted from ``host`` and ``size``; null for hosts without a model."""
    expected_ms = col("wait_ms") + col("ms_per_mb") * col("size") / _BYTES_PER_MB
    joined = files.join(broadcast_if_small(models), "host", "left")
    return joined.select(*files.columns, expected_ms.alias("expected_ms"))


def label_late_reports(
    files: DataFrame, late_after: timedelta = LATE_AFTER
) -> DataFrame:
    """Return the original reports with a boolean ``late`` label."""
    is_late = col("arrived_at") > col("obs_time") + lit(late_after)
    reports = select_original_reports(files)
    return reports.select(
        "file_id", "feed", "station", "obs_time", is_late.alias("late")
    )


def fit_lateness(reports: DataFrame) -> DataFrame:
    """Estimate each station's probability of being late, using hierarchical smoothing.

    Station rates are shrunk towards the feed rate, and feed rates towards the overall rate. Rows
    with a null ``station`` hold feed rates, and the row with a null ``feed`` holds the overall rate.
    """

    def smooth_rate(prior: Column | float, weight: int) -> Column:
        return (col("late") + weight * prior) / (col("reports") + weight)

    sums = [F.sum(name).alias(name) for name in ("late", "reports")]
    station_counts = materialize(
        reports.groupBy("feed", "station").agg(
            count_if("late").alias("late"), count("*").alias("reports")
        )
    )
    overall_rate = station_counts.agg(*sums).select(
        expr("coalesce(late / reports, 0.5)").alias("p_late")
    )
    feed_rates = (
        station_counts.groupBy("feed")
        .agg(*sums)
        .select(
            "feed",
            smooth_rate(overall_rate.first().p_late, _FEED_PRIOR).alias("p_late"),
        )
    )
    return (
        station_counts.join(feed_rates, "feed")
        .select(
            "feed",
            "station",
            smooth_rate(col("p_late"), _STATION_PRIOR).alias("p_late"),
        )
        .unionByName(feed_rates, allowMissingColumns=True)
        .unionByName(overall_rate, allowMissingColumns=True)
    )


def predict_lateness(reports: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``p_late`` from the most specific model row, and the overall rate as ``baseline``."""
    overall_rate = lit(model.filter("feed IS NULL").first().p_late)
    feed_rates = model.filter("station IS NULL").select(
        "feed", col("p_late").alias("p_feed")
    )
    return (
        reports.join(model, ["feed", "station"], "left")
        .join(broadcast_if_small(feed_rates), "feed", "left")
        .select(
            *reports.columns,
            coalesce("p_late", "p_feed", overall_rate).alias("p_late"),
            overall_rate.alias("baseline"),
        )
    )


def forecast_volume(
    files: DataFrame, start: datetime, training_days: int = 3
) -> DataFrame:
    """Forecast hourly arrivals per feed for the day after the training period.

    Arrivals are seasonal, so the forecast for an hour is the median of the training hours in the
    same phase. Each feed's seasonal period is selected by leave-one-day-out cross-validation.
    Returns ``forecast``, the ``actual`` count, and the training mean as ``baseline``.
    """
    if training_days < 2:
        raise ValueError("choosing a period takes at least two training days")
    cutoff = start + timedelta(days=training_days)
    is_training = col("hour_start") < lit(cutoff)
    baseline = avg(when(is_training, col("actual"))).over(Window.partitionBy("feed"))
    hourly = materialize(
        _count_hourly_arrivals(files, start, cutoff + timedelta(days=1))
        .withColumns(
            {"baseline": baseline, "hour_no": period_index("hour_start", HOUR)}
        )
        .filter("baseline > 0")
    )
    periods = _select_best_periods(hourly.filter(is_training), start, training_days)
    with_phase = hourly.join(periods, "feed").withColumn(
        "phase", pmod("hour_no", "period")
    )
    seasonal_profile = (
        with_phase.filter(is_training)
        .groupBy("feed", "phase")
        .agg(median("actual").alias("forecast"))
    )
    return (
        with_phase.filter(~is_training)
        .join(seasonal_profile, ["feed", "phase"])
        .select("feed", "hour_start", "actual", "forecast", "baseline")
    )


def compute_prediction_errors(
    scored: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return one row with the mean absolute and squared errors of the model and ``baseline``."""
    errors = {
        name: col(col_name) - col(label_col).cast("double")
        for name, col_name in (("model", prediction_col), ("baseline", "baseline"))
    }
    return scored.agg(
        count("*").alias("rows"),
        *(
            avg(F.abs(error)).alias(f"{name}_absolute_error")
            for name, error in errors.items()
        ),
        *(
            avg(error * error).alias(f"{name}_squared_error")
            for name, error in errors.items()
        ),
    )


def _count_hourly_arrivals(
    files: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count files per feed and hour in ``[start, end)`` as ``actual``, zero-filling empty hours."""
    counts = (
        files.filter((col("arrived_at") >= lit(start)) & (col("arrived_at") < lit(end)))
        .groupBy("feed", date_trunc("hour", "arrived_at").alias("hour_start"))
        .agg(count("*").alias("actual"))
    )
    return (
        counts.select("feed")
        .distinct()
        .withColumn("hour_start", explode(timestamp_sequence(start, end - HOUR, 60)))
        .join(counts, ["feed", "hour_start"], "left")
        .fillna(0)
    )


def _select_best_periods(training: DataFrame, start: datetime, days: int) -> DataFrame:
    """Select the ``period`` with the lowest leave-one-day-out error for each feed."""
    is_holdout = timestamp_diff("DAY", lit(start), "hour_start") == col("fold")
    phase_window = Window.partitionBy(
        "feed", "period", "fold", pmod("hour_no", "period")
    )
    return (
        training.withColumn("period", explode(lit(list(_SEASONAL_PERIODS))))
        .withColumn("fold", explode(lit(list(range(days)))))
        .withColumn(
            "guess", median(when(~is_holdout, col("actual"))).over(phase_window)
        )
        .filter(is_holdout)
        .groupBy("feed", "period")
        .agg(F.sum(expr("abs(actual - guess)")).alias("error"))
        .groupBy("feed")
        .agg(min_by("period", struct("error", "period")).alias("period"))
    )
