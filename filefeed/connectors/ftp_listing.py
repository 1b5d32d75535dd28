"""Parsers for FTP listings in ``MLSD`` format or the ``ls -l`` format of older servers."""

from __future__ import annotations

import re
import stat
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

_LS_LINE = re.compile(
    r"(?P<kind>[-dl])(?P<permissions>\S{9})\S*\s+\d+\s+(?P<owner>\S+)\s+(?P<group>\S+)\s+"
    r"(?P<size>\d+)\s+(?P<day>\w{3}\s+\d+)\s+(?P<clock_or_year>[\d:]+) (?P<name>.+)"
)
_LS_ENTRY_TYPES = {"-": "file", "d": "dir", "l": "link"}


class RemoteEntry(NamedTuple):
    name: str
    kind: str
    size: int | None
    mtime: datetime | None
    owner_name: str | None
    group_name: str | None
    permissions: str | None


def parse_facts(line: str) -> RemoteEntry | None:
    """Parse an ``MLSD`` line (RFC 3659). Return None for ``.``, ``..`` and special files."""
    raw_facts, _, name = line.partition(" ")
    facts = {
        key.lower(): value
        for key, _, value in (f.partition("=") for f in raw_facts.split(";"))
    }
    kind = facts.get("type", "").lower()
    if kind.startswith(("os.unix=slink", "os.unix=symlink")):
        kind = "link"
    if kind not in _LS_ENTRY_TYPES.values() or name in (".", ".."):
        return None
    mode = facts.get("unix.mode")
    return RemoteEntry(
        name,
        kind,
        int(facts["size"]) if "size" in facts else None,
        _parse_utc_time(facts.get("modify", "")[:14], "%Y%m%d%H%M%S"),
        facts.get("unix.ownername") or facts.get("unix.owner"),
        facts.get("unix.groupname") or facts.get("unix.group"),
        stat.filemode(int(mode, 8) & 0o777)[1:] if mode else None,
    )


def parse_ls(line: str, now: datetime | None = None) -> RemoteEntry | None:
    """Parse an ``ls -l`` line. Return None for ``.``, ``..`` and unrecognized lines.

    Timestamps without a year are assumed to fall within the last 12 months.
    """
    match = _LS_LINE.fullmatch(line)
    if not match or match["name"] in (".", ".."):
        return None
    kind = _LS_ENTRY_TYPES[match["kind"]]
    name = match["name"].partition(" -> ")[0] if kind == "link" else match["name"]
    if ":" in match["clock_or_year"]:
        max_mtime = (now or datetime.now(UTC)) + timedelta(days=1)
        years = (max_mtime.year, max_mtime.year - 1)
        day_and_time = f"{match['day']} {match['clock_or_year']}"
        candidates = (
            _parse_utc_time(f"{year} {day_and_time}", "%Y %b %d %H:%M")
            for year in years
        )
        mtime = next((ts for ts in candidates if ts and ts <= max_mtime), None)
    else:
        mtime = _parse_utc_time(f"{match['clock_or_year']} {match['day']}", "%Y %b %d")
    owner, group, permissions = match.group("owner", "group", "permissions")
    return RemoteEntry(name, kind, int(match["size"]), mtime, owner, group, permissions)


def _parse_utc_time(text: str, time_format: str) -> datetime | None:
    try:
        return datetime.strptime(text, time_format).replace(tzinfo=UTC)
    except ValueError:
        return None
