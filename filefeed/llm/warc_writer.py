"""Write pages as WARC records in WACZ (ZIP) packages, each containing an archive and its index."""

from __future__ import annotations

import hashlib
import json
import string
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, unhex

from filefeed.llm import warc_records
from filefeed.llm.batches import Batches, Columns, map_batches, rebatch_by_text_size
from filefeed.llm.shared_files import new_file
from filefeed.operators.joins import counted_side
from filefeed.scratch import store
from filefeed.storage import qualify_path

_ARCHIVE_NAME = "data.warc.gz"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CHUNK_BYTES = 1 << 20


def write_packages(
    pages: DataFrame,
    output_path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    package_records: int = 100_000,
    gzip_level: int = 1,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row and return the ``package`` paths.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID gets a
    response record and the others get revisit records. Null HTML is treated as empty, a null or
    empty URL is replaced with a URN, and rows with a null ID are dropped. Duplicate rows are all
    written, with the same record ID.

    Each task attempt writes its own packages under ``output_path``, which must be a new directory.
    The returned ``manifest`` table is stored there and lists the packages from successful attempts.
    """
    output_path = qualify_path(pages.sparkSession, output_path)
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.filter(col("page_id").isNotNull()).select(
        "page_id",
        "url",
        payload.alias("text"),
        unhex(sha2(payload, 256)).alias("digest"),
    )
    originals, _ = counted_side(
        hashed_pages.filter(length("text") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("first"))
        .filter("first < original")
        .drop("first")
    )
    captured_at_utc = captured_at.astimezone(UTC)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        rows = (
            row
            for chunk in rebatch_by_text_size(batches, _CHUNK_BYTES)
            for row in chunk.to_pylist()
        )
        for first_row in rows:
            package_path = f"{output_path}/packages/{uuid.uuid4().hex}.wacz"
            package_rows = chain([first_row], islice(rows, package_records - 1))
            _write_package(package_path, package_rows, captured_at_utc, gzip_level)
            yield {"package": [package_path]}

    pages_to_write = hashed_pages.join(originals, "digest", "left").drop("digest")
    return store(
        map_batches(pages_to_write, write_partition, "package string"),
        f"{output_path}/manifest",
    )


def _write_package(
    path: str, pages: Iterable[dict], captured_at: datetime, gzip_level: int
) -> None:
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines = []
    page_entries = [{"format": "json-pages-1.0", "id": "pages"}]

    def encode_and_index_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            headers, block = _build_record(page, date)
            record = warc_records.encode_record(headers, block, gzip_level)
            is_revisit = headers["WARC-Type"] == warc_records.REVISIT
            index_fields = {
                "mime": "warc/revisit" if is_revisit else "text/html",
                "status": "200",
                "digest": headers["WARC-Payload-Digest"],
                "length": str(len(record)),
                "offset": str(offset),
                "filename": _ARCHIVE_NAME,
            }
            index_lines.append(
                warc_records.format_index_line(
                    headers["WARC-Target-URI"], timestamp, index_fields
                )
            )
            page_entries.append({"url": headers["WARC-Target-URI"], "ts": date})
            offset += len(record)
            yield record

    with new_file(path) as file, zipfile.ZipFile(file, "w") as archive:
        resources = [
            _add_zip_member(
                archive, f"archive/{_ARCHIVE_NAME}", encode_and_index_records()
            ),
            _add_zip_member(
                archive, "indexes/index.cdxj", ["".join(sorted(index_lines)).encode()]
            ),
            _add_zip_member(
                archive, "pages/pages.jsonl", map(_encode_json_line, page_entries)
            ),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_zip_member(archive, "datapackage.json", [_encode_json_line(descriptor)])


def _encode_json_line(value: dict) -> bytes:
    return f"{json.dumps(value)}\n".encode()


def _add_zip_member(
    archive: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> dict:
    """Write a member uncompressed to allow range reads, and return its resource descriptor."""
    digest = hashlib.sha256()
    member = zipfile.ZipInfo(path)
    with archive.open(member, "w", force_zip64=True) as stream:
        for chunk in chunks:
            stream.write(chunk)
            digest.update(chunk)
    name = path.rpartition("/")[2]
    checksum = f"sha256:{digest.hexdigest()}"
    return {"name": name, "path": path, "hash": checksum, "bytes": member.file_size}


def _build_record(page: dict, date: str) -> tuple[dict, bytes]:
    def make_record_id(page_id: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{date}').urn}>"

    page_id, payload = page["page_id"], page["text"]
    headers = {
        "WARC-Type": warc_records.RESPONSE,
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or f"urn:page:{page_id}", safe=string.punctuation
        ),
        "WARC-Payload-Digest": warc_records.payload_digest(payload),
        "Page-ID": page_id,
        "Content-Type": warc_records.HTTP_RESPONSE,
    }
    if page["original"] in (None, page_id):
        return headers, _HTTP_HEADER_TEMPLATE % len(payload) + payload
    revisit_headers = {
        "WARC-Type": warc_records.REVISIT,
        "WARC-Profile": warc_records.IDENTICAL_PAYLOAD,
        "WARC-Refers-To": make_record_id(page["original"]),
    }
    return headers | revisit_headers, _HTTP_HEADER_TEMPLATE % len(payload)
