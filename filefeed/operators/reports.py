"""Select and validate station reports: files whose names encode a station and observation time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from filefeed import payloads
from filefeed.functions import names
from filefeed.functions.columns import first_matching_label, with_columns_evaluated_once
from filefeed.routes import FAILURE, NOT_FOUND, SUCCESS
from filefeed.settings import with_optional_settings


def select_station_reports(files: DataFrame) -> DataFrame:
    """Parse ``station`` and ``obs_time`` from filenames and keep files where both are valid."""
    parsed_columns = {
        "station": names.station("filename"),
        "obs_time": names.parse_observation_time("filename"),
    }
    return with_columns_evaluated_once(files, parsed_columns).filter(
        "station != '' AND obs_time IS NOT NULL"
    )


def select_original_reports(files: DataFrame) -> DataFrame:
    """Return the station reports that are not corrections."""
    return select_station_reports(files.filter(~names.is_correction("filename")))


def route_records(files: DataFrame, feeds: DataFrame) -> DataFrame:
    """Validate each file as a readable report of a known feed, adding ``route`` and ``reason``."""
    reason = first_matching_label(
        {
            "unknown_feed": isnull("configured"),
            "unreadable": ~payloads.is_present(files),
            "no_station": names.station("filename") == "",
            "bad_time": names.parse_observation_time("filename").isNull(),
        },
        "ok",
    )
    route = first_matching_label(
        {SUCCESS: col("reason") == "ok", NOT_FOUND: col("reason") == "unreadable"},
        FAILURE,
    )
    return (
        with_optional_settings(files, feeds)
        .select(*files.columns, reason.alias("reason"))
        .withColumn("route", route)
    )
