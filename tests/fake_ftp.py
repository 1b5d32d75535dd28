"""A fake ``ftplib.FTP`` backed by one local directory per host. It opens no sockets.

The password is a dummy test value. Paths containing ``locked`` are denied, and the host
``old.test`` supports neither ``MLSD`` nor setting modification times and permissions.
"""

from __future__ import annotations

import ftplib
import io
import os
import stat
from contextlib import contextmanager, nullcontext
from datetime import UTC, datetime
from pathlib import Path


def password(host: str, login: str) -> str:
    return "made-up-password"


@contextmanager
def _translate_os_errors():
    try:
        yield
    except OSError as error:
        raise ftplib.error_perm(f"550 {error.strerror}") from error


class _FakeDataConnection(nullcontext):
    def __init__(self, lines: list[str]):
        super().__init__()
        self._data = "".join(f"{line}\r\n" for line in lines).encode()

    def makefile(self, mode: str) -> io.BytesIO:
        return io.BytesIO(self._data)


class FakeFtp:
    def __init__(self, hosts_dir: str, timeout: float, encoding: str):
        self._hosts = Path(hosts_dir)
        self.encoding = encoding

    def _local(self, path: str) -> Path:
        if "locked" in path:
            raise ftplib.error_perm("550 Permission denied")
        return self._root / path.lstrip("/")

    def connect(self, host: str, port: int) -> None:
        self._root = self._folder = self._hosts / host
        if not self._root.is_dir():
            raise ConnectionRefusedError("connection refused")

    def login(self, user: str, passwd: str) -> None:
        if (user, passwd) != ("relay", password("", "")):
            raise ftplib.error_perm("530 Login incorrect")

    def set_pasv(self, passive: bool) -> None:
        pass

    def close(self) -> None:
        pass

    def voidresp(self) -> None:
        pass

    def cwd(self, path: str) -> None:
        if not self._local(path).is_dir():
            raise ftplib.error_perm("550 Not a directory")
        self._folder = self._local(path).resolve()

    def pwd(self) -> str:
        return str("/" / self._folder.relative_to(self._root))

    def transfercmd(self, command: str) -> _FakeDataConnection:
        if command == "MLSD" and self._root.name == "old.test":
            raise ftplib.error_perm("500 Unknown command")
        lines = ["type=cdir; ." if command == "MLSD" else "total 0"]
        for path in self._folder.iterdir():
            stats = path.lstat()
            mode = stat.filemode(stats.st_mode)
            mtime = datetime.fromtimestamp(stats.st_mtime, UTC)
            kind = {"-": "file", "d": "dir", "l": "OS.unix=slink:x"}[mode[0]]
            lines.append(
                f"type={kind};size={stats.st_size};modify={mtime:%Y%m%d%H%M%S};"
                f"UNIX.mode={stats.st_mode & 0o777:04o};UNIX.owner=ann; {path.name}"
                if command == "MLSD"
                else f"{mode} 1 ann staff {stats.st_size} {mtime:%b %d  %Y} {path.name}"
            )
        return _FakeDataConnection(lines)

    def voidcmd(self, command: str) -> None:
        if command.startswith("TYPE"):
            return
        if self._root.name == "old.test":
            raise ftplib.error_perm("500 Unknown command")
        verb, value, path = command.removeprefix("SITE ").split(" ", 2)
        if verb == "CHMOD":
            self._local(path).chmod(int(value, 8))
        else:
            mtime = (
                datetime.strptime(value, "%Y%m%d%H%M%S").replace(tzinfo=UTC).timestamp()
            )
            os.utime(self._local(path), (mtime, mtime))

    def sendcmd(self, command: str) -> str:
        verb, path = command.split(" ", 1)
        with _translate_os_errors():
            stats = self._local(path).stat()
        return f"213 {stats.st_size if verb == 'SIZE' else stats.st_mtime}"

    def retrbinary(self, command: str, callback, blocksize: int) -> None:
        if "flaky" in command:
            raise EOFError
        with _translate_os_errors():
            callback(self._local(command.removeprefix("RETR ")).read_bytes())

    def storbinary(self, command: str, source, blocksize: int) -> None:
        with _translate_os_errors():
            self._local(command.removeprefix("STOR ")).write_bytes(source.read())

    def retrlines(self, command: str, callback) -> None:
        for line in self._local(command.removeprefix("RETR ")).read_text().splitlines():
            callback(line)

    def storlines(self, command: str, source) -> None:
        lines = [line.rstrip(b"\r\n") + b"\r\n" for line in source]
        self.storbinary(command, io.BytesIO(b"".join(lines)), 0)

    def size(self, path: str) -> int:
        with _translate_os_errors():
            return self._local(path).stat().st_size

    def mkd(self, path: str) -> None:
        with _translate_os_errors():
            self._local(path).mkdir()

    def rename(self, source: str, target: str) -> None:
        with _translate_os_errors():
            self._local(source).replace(self._local(target))

    def delete(self, path: str) -> None:
        with _translate_os_errors():
            self._local(path).unlink()
