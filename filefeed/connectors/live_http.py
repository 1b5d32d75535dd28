"""Client for live HTTP endpoints. Requires the ``requests`` package on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from filefeed import payloads
from filefeed.operators.rowwise import map_rows, task_count
from filefeed.spool import Payload

_RESPONSE_SCHEMA = "status int, reply binary, error string"


def _create_requests_session():
    import requests

    return requests.Session()


@dataclass(frozen=True)
class _StreamedBody:
    """A streamed request body of known length, with ``file`` inserted in ``frame`` at ``offset``."""

    frame: bytes
    file: Payload
    offset: int

    def __len__(self) -> int:
        return len(self.frame) + self.file.size

    def __iter__(self) -> Iterator[bytes]:
        yield self.frame[: self.offset]
        yield from self.file.pieces()
        yield self.frame[self.offset :]


@dataclass(frozen=True)
class LiveHttpClient:
    """An ``HttpClient`` with a keep-alive session per task and up to ``tasks`` concurrent requests.

    ``new_session`` creates a ``requests.Session``; override it to add authentication or proxies.
    """

    connect_timeout: float = 30
    read_timeout: float = 180
    tasks: int | None = None
    new_session: Callable = _create_requests_session

    def get(self, requests: DataFrame) -> DataFrame:
        return map_rows(
            self._dealt(requests),
            self._call,
            ["url"],
            _RESPONSE_SCHEMA,
            resource=self.new_session,
        )

    def send(self, requests: DataFrame) -> DataFrame:
        spill_cols = (
            ["spilled", "spilled_at"] if payloads.has_spilled_column(requests) else []
        )
        return map_rows(
            self._dealt(requests),
            self._call,
            ["url", "method", "content_type", "entity", *spill_cols],
            _RESPONSE_SCHEMA,
            drop=["entity"],
            resource=self.new_session,
        )

    def _dealt(self, requests: DataFrame) -> DataFrame:
        return requests.repartition(self.tasks or task_count(requests.sparkSession))

    def _call(
        self,
        session,
        url: str | None,
        method: str = "GET",
        content_type: str | None = None,
        entity: bytes | None = None,
        spilled: dict | None = None,
        spilled_at: int | None = None,
    ) -> tuple[int | None, bytes | None, str | None]:
        headers = {"Content-Type": content_type} if content_type else {}
        timeouts = (self.connect_timeout, self.read_timeout)
        body = (
            _StreamedBody(entity, Payload(spilled=spilled), spilled_at)
            if spilled
            else entity
        )
        try:
            response = session.request(
                method, url, data=body, headers=headers, timeout=timeouts
            )
        except (OSError, ValueError) as exc:
            return None, None, f"{type(exc).__name__}: {exc}"
        return response.status_code, response.content, None
