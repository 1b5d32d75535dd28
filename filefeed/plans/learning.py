"""Train and store the planning models, and evaluate them on held-out data."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from filefeed.analytics import models
from filefeed.sinks.tables import Run

_log = logging.getLogger(__name__)


def train_transfer_time_model(run: Run, events: DataFrame) -> DataFrame:
    """Fit, store and return the per-host ``model`` used by ``predict_transfer_times``."""
    return run.store("model", models.fit_transfer_times(events))


def train_lateness_model(run: Run, files: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit on reports observed before ``cutoff``, and score the rest with the stored ``model``."""
    reports = models.label_late_reports(files)
    is_training = col("obs_time") < lit(cutoff)
    model = run.once("model", lambda: models.fit_lateness(reports.filter(is_training)))
    scores = run.store(
        "scores", models.predict_lateness(reports.filter(~is_training), model)
    )
    _report_error_metrics(run, scores, "late", "p_late")
    return scores


def forecast_volume(
    run: Run, files: DataFrame, start: datetime, training_days: int
) -> DataFrame:
    """Store and return hourly ``forecasts`` for the day after the training window."""
    forecasts = run.once(
        "forecasts", lambda: models.forecast_volume(files, start, training_days)
    )
    _report_error_metrics(run, forecasts, "actual", "forecast")
    return forecasts


def _report_error_metrics(
    run: Run, predictions: DataFrame, label_col: str, prediction_col: str
) -> None:
    """Store the model and baseline error metrics in the ``errors`` table and log them."""
    metrics = run.store(
        "errors",
        models.compute_prediction_errors(predictions, label_col, prediction_col),
    )
    _log.info("errors of %s: %s", prediction_col, metrics.first().asDict())
