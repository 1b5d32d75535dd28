"""Column expressions for URLs, form bodies and multipart uploads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    struct,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from filefeed.functions.attributes import filter_non_null_pairs
from filefeed.functions.columns import ColumnOrName, column

FORM_CONTENT_TYPE = "application/x-www-form-urlencoded"
JSON_CONTENT_TYPE = "application/json"
MULTIPART_CONTENT_TYPE = "multipart/form-data; boundary="

_BLANK_LINE = "\r\n\r\n"


def encode_form(pairs: ColumnOrName) -> Column:
    """URL-encode the non-null pairs as ``name=value&...``, returning null if there are none."""
    encoded = transform(
        filter_non_null_pairs(pairs),
        lambda pair: concat_ws(
            "=", url_encode(pair["name"]), url_encode(pair["value"])
        ),
    )
    return nullif(array_join(encoded, "&"), lit(""))


def with_query_params(url: ColumnOrName, pairs: ColumnOrName) -> Column:
    """Replace the query string of ``url`` with the non-null pairs, if there are any."""
    return coalesce(
        concat(substring_index(url, "?", 1), lit("?"), encode_form(pairs)), url
    )


def utf8_text(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(column(data).cast("string"))


def multipart_tail_length(boundary: ColumnOrName) -> Column:
    """Return the number of bytes that ``build_multipart_body`` appends after the file content."""
    return octet_length(boundary) + len("\r\n----\r\n")


def build_multipart_body(
    field_name: str,
    filename: ColumnOrName,
    content: ColumnOrName,
    boundary: ColumnOrName,
) -> Column:
    """Build a ``multipart/form-data`` body containing a single file."""
    escaped = regexp_replace(filename, r'["\\]', r"\\$0")
    # A quoted string cannot hold control characters, so such names are percent-encoded (RFC 8187).
    percent_encoded = regexp_replace(F.hex(filename), "..", "%$0")
    filename_param = when(
        column(filename).rlike(r"\p{Cntrl}"),
        concat(lit("filename*=UTF-8''"), percent_encoded),
    ).otherwise(concat(lit('filename="'), escaped, lit('"')))
    header = concat(
        lit("--"),
        boundary,
        lit(f'\r\nContent-Disposition: form-data; name="{field_name}"; '),
        filename_param,
        lit(f"\r\nContent-Type: application/octet-stream{_BLANK_LINE}"),
    )
    closing_boundary = concat(lit("\r\n--"), boundary, lit("--\r\n"))
    return concat(header.cast("binary"), content, closing_boundary.cast("binary"))


def parse_multipart(content_type: ColumnOrName, body: ColumnOrName) -> Column:
    """Parse a single-file multipart body into ``field_name``, ``filename`` and ``content``."""
    header = substring_index(column(body).cast("string"), _BLANK_LINE, 1)
    header_length = octet_length(header) + len(_BLANK_LINE)
    boundary = substring_index(content_type, "boundary=", -1)
    quoted = regexp_extract(header, r'; filename="([^\r]*)"\r', 1)
    percent_encoded = regexp_extract(header, r"; filename\*=UTF-8''([%0-9A-F]*)\r", 1)
    filename = when(quoted != "", regexp_replace(quoted, r"\\(.)", "$1")).otherwise(
        url_decode(percent_encoded)
    )
    content_length = (
        octet_length(body) - header_length - multipart_tail_length(boundary)
    )
    return struct(
        regexp_extract(header, '; name="([^"]*)"', 1).alias("field_name"),
        filename.alias("filename"),
        substring(body, header_length + 1, content_length).alias("content"),
    )
