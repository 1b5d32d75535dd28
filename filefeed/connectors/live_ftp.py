"""Client for live FTP sites. Each task keeps one connection per site and login."""

from __future__ import annotations

import ftplib
import hashlib
import netrc
import posixpath
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame

from filefeed import payloads
from filefeed.connectors.clients import LOGIN_KEY
from filefeed.connectors.ftp_listing import RemoteEntry, parse_facts, parse_ls
from filefeed.operators.rowwise import expand_rows, task_count
from filefeed.routes import COMMS_FAILURE, NOT_FOUND, PERMISSION_DENIED, SUCCESS
from filefeed.spool import Payload, Spool

_ENTRY_SCHEMA = """
    name string, kind string, size bigint, mtime timestamp,
    owner_name string, group_name string, permissions string
"""
_FETCH_RESULT_SCHEMA = (
    f"{payloads.SCHEMA}, version string, route string, error string, duration_ms bigint"
)

# ftplib raises ValueError for a name that it cannot send, such as one with a line break.
_FTP_ERRORS = (*ftplib.all_errors, ValueError)
_UNKNOWN_COMMAND_CODES = ("500", "502")
_FILE_CHANGED_ERROR = "the file has changed since it was fetched"
_PERMISSION_ERROR_KEYWORDS = ("permission", "denied", "not allowed")


def netrc_password(host: str, login: str) -> str:
    """Look up the password for this host and login in ``~/.netrc``."""
    credentials = netrc.netrc().authenticators(host)
    if credentials is None or credentials[0] != login:
        raise LookupError(f"~/.netrc has no password for {login} at {host}")
    return credentials[2]


def dot_name(filename: str) -> str:
    """Return a hidden, fixed-length temporary filename that is stable across retries."""
    return f".{hashlib.sha256(filename.encode()).hexdigest()[:32]}.part"


@dataclass(frozen=True)
class FtpSiteClient:
    """A ``SiteClient`` that opens at most ``tasks`` connections to a site.

    ``password(host, login)`` is called on the executors to keep secrets out of rows and query
    plans. Files are uploaded as ``temp_name(filename)`` and then renamed, or written directly if
    ``temp_name`` is None. ``new_connection`` creates an unconnected ``ftplib.FTP`` or compatible
    object. Fetched files too large for a row spill to ``spool``. Source files are deleted only
    through the caller's ``remove`` callback, such as ``ftplib.FTP.delete``.
    """

    password: Callable[[str, str], str]
    tasks: int | None = None
    passive: bool = True
    binary: bool = True
    encoding: str = "utf-8"
    timeout: float = 30
    buffer_bytes: int = 16 * 1024
    temp_name: Callable[[str], str] | None = dot_name
    new_connection: Callable[..., ftplib.FTP] = ftplib.FTP
    spool: Spool | None = None
    remove: Callable[[ftplib.FTP, str], object] | None = None

    levels_per_pass: ClassVar[int] = 1

    def probe(self, sites: DataFrame) -> DataFrame:
        return self._each(sites, _Session.probe, [], "error string")

    def subfolders(self, folders: DataFrame, follow_links: bool) -> DataFrame:
        list_subfolders = partial(
            _Session.subfolders, kinds=("dir", "link") if follow_links else ("dir",)
        )
        return self._each(
            folders, list_subfolders, ["folder"], "name string, subfolder string"
        )

    def entries(self, folders: DataFrame) -> DataFrame:
        return self._each(folders, _Session.entries, ["folder"], _ENTRY_SCHEMA)

    def fetch(self, requests: DataFrame) -> DataFrame:
        fetch_file = partial(
            _Session.fetch, spool=self.spool or Spool.of(requests.sparkSession)
        )
        return self._each(requests, fetch_file, ["remote_path"], _FETCH_RESULT_SCHEMA)

    def upload(self, files: DataFrame) -> DataFrame:
        input_cols = ["remote_path", "mtime", "mode", *payloads.COLUMNS]
        output_schema = "error string, warning string"
        return self._each(
            payloads.with_spilled(files), _Session.upload, input_cols, output_schema
        )

    def move(self, moves: DataFrame) -> DataFrame:
        input_cols = ["remote_path", "version", "final_path"]
        return self._each(moves, _Session.move, input_cols, "error string")

    def delete(self, files: DataFrame) -> DataFrame:
        return self._each(
            files, _Session.delete, ["remote_path", "version"], "error string"
        )

    def _each(
        self, df: DataFrame, operation: Callable, input_cols: list[str], outputs: str
    ):
        return expand_rows(
            df.repartition(self.tasks or task_count(df.sparkSession)),
            lambda session, host, port, login, *args: operation(
                session, (host, port, login), *args
            ),
            [*LOGIN_KEY, *input_cols],
            outputs,
            drop=payloads.COLUMNS,
            resource=partial(_Session, self),
        )


class _Session:
    """Per-task FTP connection cache. Each operation yields the output rows for one input row."""

    def __init__(self, options: FtpSiteClient):
        self._options = options
        self._open: dict[tuple, ftplib.FTP] = {}
        self._down: dict[tuple, str] = {}

    def __enter__(self) -> _Session:
        return self

    def __exit__(self, *_) -> None:
        for ftp in self._open.values():
            ftp.close()

    def probe(self, site: tuple) -> Iterator[tuple]:
        try:
            with self._connection(site):
                yield (None,)
        except ConnectionError as exc:
            yield (str(exc),)

    def entries(self, site: tuple, folder: str) -> Iterator[RemoteEntry]:
        """List a folder's entries, skipping the folder if the server rejects the request.

        Connection errors fail the task so that files are not silently missed.
        """
        with suppress(ftplib.error_perm), self._connection(site) as ftp:
            ftp.cwd(folder)
            ftp.voidcmd("TYPE A")
            try:
                data_socket, parse = ftp.transfercmd("MLSD"), parse_facts
            except ftplib.error_perm as exc:
                if not str(exc).startswith(_UNKNOWN_COMMAND_CODES):
                    raise
                data_socket, parse = ftp.transfercmd("LIST -a"), parse_ls
            with data_socket, data_socket.makefile("rb") as lines:
                for line in lines:
                    if entry := parse(
                        line.decode(ftp.encoding, "replace").rstrip("\r\n")
                    ):
                        yield entry
            ftp.voidresp()

    def subfolders(
        self, site: tuple, folder: str, kinds: tuple[str, ...]
    ) -> Iterator[tuple]:
        for name in [
            entry.name for entry in self.entries(site, folder) if entry.kind in kinds
        ]:
            with suppress(ftplib.error_perm), self._connection(site) as ftp:
                ftp.cwd(folder + name)
                real_path = ftp.pwd() if "link" in kinds else folder + name
                yield name, real_path.rstrip("/") + "/"

    def fetch(self, site: tuple, path: str | None, spool: Spool) -> Iterator[tuple]:
        start_time = time.monotonic()
        payload = Payload()
        version = None
        route, error = SUCCESS, None
        try:
            with self._connection(site) as ftp:
                if path:
                    version = _version(ftp, path)
                    payload = spool.fill(partial(self._download, ftp, path))
                else:
                    route, error = NOT_FOUND, "no file is named"
        except ftplib.error_perm as exc:
            # Servers return 550 for both missing files and permission errors.
            is_forbidden = any(
                word in str(exc).lower() for word in _PERMISSION_ERROR_KEYWORDS
            )
            is_missing = str(exc).startswith("550") and not is_forbidden
            route, error = NOT_FOUND if is_missing else PERMISSION_DENIED, str(exc)
        except _FTP_ERRORS as exc:
            route, error = COMMS_FAILURE, _format_error(exc)
        duration_ms = int((time.monotonic() - start_time) * 1000)
        yield *payload, version, route, error, duration_ms

    def upload(
        self, site: tuple, path: str, mtime: datetime | None, mode: int | None, *payload
    ) -> Iterator[tuple]:
        folder, filename = posixpath.split(path)
        temp_name = self._options.temp_name
        staging_path = (
            posixpath.join(folder, temp_name(filename)) if temp_name else path
        )
        error = warning = None
        try:
            with self._connection(site) as ftp, Payload(*payload).open() as source:
                _make_folders(ftp, folder)
                if self._options.binary:
                    ftp.storbinary(
                        f"STOR {staging_path}", source, self._options.buffer_bytes
                    )
                else:
                    ftp.storlines(f"STOR {staging_path}", source)
                warning = _set_file_metadata(ftp, staging_path, mtime, mode)
                if staging_path != path:
                    ftp.rename(staging_path, path)
        except _FTP_ERRORS as exc:
            error, warning = _format_error(exc), None
            if staging_path != path:
                with suppress(*_FTP_ERRORS), self._connection(site) as ftp:
                    ftp.delete(staging_path)
        yield error, warning

    def move(
        self, site: tuple, path: str, version: str | None, final_path: str
    ) -> Iterator[tuple]:
        error = None
        try:
            with self._connection(site) as ftp:
                _make_folders(ftp, posixpath.dirname(final_path))
                # If the target exists and the source does not, an earlier attempt moved the file.
                if _file_exists(ftp, final_path):
                    error = (
                        "the target path is taken" if _file_exists(ftp, path) else None
                    )
                elif _version(ftp, path) != version:
                    error = _FILE_CHANGED_ERROR
                else:
                    ftp.rename(path, final_path)
        except _FTP_ERRORS as exc:
            error = _format_error(exc)
        yield (error,)

    def delete(self, site: tuple, path: str, version: str | None) -> Iterator[tuple]:
        if self._options.remove is None:
            yield ("the client was given no remover",)
            return
        error = None
        try:
            with self._connection(site) as ftp:
                if _version(ftp, path) != version:
                    error = _FILE_CHANGED_ERROR
                else:
                    self._options.remove(ftp, path)
        except _FTP_ERRORS as exc:
            error = _format_error(exc)
        yield (error,)

    def _download(
        self, ftp: ftplib.FTP, path: str, write: Callable[[bytes], None]
    ) -> None:
        if self._options.binary:
            ftp.retrbinary(f"RETR {path}", write, self._options.buffer_bytes)
        else:
            ftp.retrlines(
                f"RETR {path}", lambda line: write(f"{line}\n".encode(ftp.encoding))
            )

    @contextmanager
    def _connection(self, site: tuple) -> Iterator[ftplib.FTP]:
        """Yield the site's cached connection, evicting it on any FTP error except a 5xx reply."""
        if site not in self._open:
            self._open[site] = self._connect(site)
        try:
            yield self._open[site]
        except ftplib.error_perm:
            raise
        except _FTP_ERRORS:
            self._open.pop(site).close()
            raise

    def _connect(self, site: tuple) -> ftplib.FTP:
        """Connect and log in. Failures are cached so a site times out once per task, not per row."""
        host, port, login = site
        if None in site:
            raise ConnectionError("the host, port or login is missing")
        if site not in self._down:
            options = self._options
            ftp = options.new_connection(
                timeout=options.timeout, encoding=options.encoding
            )
            try:
                ftp.connect(host, port)
                ftp.login(login, options.password(host, login))
                ftp.set_pasv(options.passive)
                return ftp
            except (*_FTP_ERRORS, LookupError, OverflowError) as exc:
                ftp.close()
                self._down[site] = _format_error(exc)
        raise ConnectionError(self._down[site])


def _format_error(exc: Exception) -> str:
    return str(exc) or type(exc).__name__


def _set_file_metadata(
    ftp: ftplib.FTP, path: str, mtime: datetime | None, mode: int | None
) -> str | None:
    """Set a file's mode and mtime, and return the error messages of any rejected commands."""
    commands, errors = [], []
    if mode is not None:
        commands.append(f"SITE CHMOD {mode:o} {path}")
    if mtime is not None:
        commands.append(f"MFMT {mtime.astimezone(UTC):%Y%m%d%H%M%S} {path}")
    for command in commands:
        try:
            ftp.voidcmd(command)
        except ftplib.error_perm as exc:
            errors.append(str(exc))
    return "; ".join(errors) or None


def _version(ftp: ftplib.FTP, path: str) -> str:
    """Build a version string from the file size and mtime reported by the server."""
    ftp.voidcmd("TYPE I")
    replies = []
    for command in ("SIZE", "MDTM"):
        with suppress(ftplib.error_perm):
            replies.append(ftp.sendcmd(f"{command} {path}"))
    return "; ".join(replies)


def _file_exists(ftp: ftplib.FTP, path: str) -> bool:
    try:
        ftp.voidcmd("TYPE I")
        ftp.size(path)
    except ftplib.error_perm:
        return False
    return True


def _make_folders(ftp: ftplib.FTP, folder: str) -> None:
    try:
        ftp.cwd(folder)
    except ftplib.error_perm:
        if (parent := posixpath.dirname(folder)) != folder:
            _make_folders(ftp, parent)
        # Another task may create the folder first. A real failure surfaces on the next command.
        with suppress(ftplib.error_perm):
            ftp.mkd(folder)
