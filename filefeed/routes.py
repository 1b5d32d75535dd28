"""Record routing outcomes. A bad row gets a ``route`` and an ``error``; it never fails the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

SUCCESS = "success"
FAILURE = "failure"
REFUSED = "refused"
NOT_FOUND = "not.found"
PERMISSION_DENIED = "permission.denied"
COMMS_FAILURE = "comms.failure"


def route_from_error(error: Column | str = "error") -> Column:
    """Return ``success`` if ``error`` is null, otherwise ``failure``."""
    return when(isnull(error), SUCCESS).otherwise(FAILURE)


def succeeded(records: DataFrame) -> DataFrame:
    return records.filter(col("route") == SUCCESS)


def failed(records: DataFrame) -> DataFrame:
    """Return the records whose route is not ``success``."""
    return records.filter(col("route") != SUCCESS)
