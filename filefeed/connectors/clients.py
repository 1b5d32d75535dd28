"""Client protocols used by the jobs. Clients take and return DataFrames, so each controls its own
partitioning. Transformations are lazy and preserve the input columns, except for sent payloads.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame

LOGIN_KEY = ["host", "port", "login"]


class SiteClient(Protocol):
    """Client for remote file servers, identified in each row by ``host``, ``port`` and ``login``.

    Paths are absolute, and folder paths end in ``/``.
    """

    # Directory levels a traversal may chain lazily. Above 1, a level may be recomputed.
    levels_per_pass: int

    def probe(self, sites: DataFrame) -> DataFrame:
        """Check connectivity and add ``error``, which is null if the site is reachable."""

    def subfolders(self, folders: DataFrame, follow_links: bool) -> DataFrame:
        """Return one row per subfolder of ``folder``: ``name`` and resolved ``subfolder`` path."""

    def entries(self, folders: DataFrame) -> DataFrame:
        """Return one row per entry in ``folder``: ``name``, ``kind`` (``file``, ``dir`` or
        ``link``), ``size``, ``mtime``, ``owner_name``, ``group_name`` and ``permissions``.
        """

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Download ``remote_path`` and add its payload, ``route``, ``error`` and ``duration_ms``.

        Also adds ``version``, a string that changes with the file, as far as the site can detect.
        """

    def upload(self, files: DataFrame) -> DataFrame:
        """Upload the payload to ``remote_path`` via a temporary file, and add ``error``.

        Sets ``mtime`` and ``mode`` where the site allows, and otherwise adds a ``warning``.
        """

    def move(self, moves: DataFrame) -> DataFrame:
        """Rename ``remote_path`` to ``final_path``, creating parent folders, and add ``error``.

        Reports an error if the file no longer matches the fetched ``version``.
        """

    def delete(self, files: DataFrame) -> DataFrame:
        """Delete ``remote_path`` if it matches ``version``. ``error`` is null once confirmed."""


class HttpClient(Protocol):
    """HTTP client. Both methods add ``status`` and ``reply`` (bytes), or ``error`` on failure."""

    def get(self, requests: DataFrame) -> DataFrame:
        """Send a GET request to each ``url``."""

    def send(self, requests: DataFrame) -> DataFrame:
        """Send each ``entity`` (bytes or null) to ``url`` with its ``method`` and ``content_type``.

        If a request has ``spilled`` bytes, they are inserted into the body at offset ``spilled_at``.
        """


class Brokers(Protocol):
    """Publisher for message broker clusters."""

    def send(self, messages: DataFrame, cluster: str, batch_id: str) -> None:
        """Eagerly publish rows of ``topic``, ``key`` and ``value``, raising on failure.

        ``batch_id`` is unique across jobs and stays the same when a restart replays the batch.
        """
