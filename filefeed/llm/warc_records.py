"""Encode and parse WARC 1.1 records (ISO 28500), and format their CDXJ index lines."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Mapping

RESPONSE, REVISIT = "response", "revisit"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"

_GZIP_MAGIC, _GZIP_WINDOW = b"\x1f\x8b", 31
_BLANK_LINE = b"\r\n\r\n"
_BASE32_SHA1 = re.compile("sha1:[A-Z2-7]{32}")
_URL_PATTERN = re.compile(r"[a-z]+://(?:www\.)?([^/?#:]*)([^#]*)")


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a separate gzip member so that it can be read independently."""
    fields = {**headers, "Content-Length": len(block)}
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        _BLANK_LINE.join([header.encode(), block, b""]), level, _GZIP_WINDOW
    )


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a plain or gzipped record into its headers (with lowercase names) and payload.

    The payload of an HTTP message is its raw, undecoded body. Raises ``ValueError`` if the record
    is corrupt, including when the payload does not match its SHA-1 digest.
    """
    try:
        record = (
            zlib.decompress(data, _GZIP_WINDOW)
            if data.startswith(_GZIP_MAGIC)
            else data
        )
    except zlib.error as error:
        raise ValueError(f"damaged gzip member: {error}") from error
    header, _, rest = record.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(rest):
        raise ValueError("not a whole WARC record")
    payload = rest[:length]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    expected_digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") != REVISIT and _BASE32_SHA1.fullmatch(expected_digest):
        if expected_digest != payload_digest(payload):
            raise ValueError("the payload does not match its digest")
    return headers, payload


def format_index_line(url: str, timestamp: str, fields: Mapping[str, object]) -> str:
    """Format a CDXJ line. Its SURT-style key reverses the host so a site's pages sort together."""
    key = url.lower()
    if parts := _URL_PATTERN.match(key):
        key = f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}"
    return f"{key} {timestamp} {json.dumps({'url': url, **fields})}\n"
