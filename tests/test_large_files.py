"""Payload size determines where a payload is stored but must not affect routing or results."""

import random
import zipfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from filefeed.formats.errors import InvalidPayloadError
from filefeed.plans.bundles import bundle_hour
from filefeed.plans.conversion import convert_files
from filefeed.plans.relay import run_feeds
from filefeed.plans.uploads import receive_uploads, send_uploads
from filefeed.queries.catalog import find_queries
from filefeed.queries.common import NOW, read_table
from filefeed.sources.chunks import read_chunks
from filefeed.spool import INLINE_BYTES_CONF, Spool
from tests.helpers import (
    assert_same_rows,
    at,
    configured,
    read_tree,
    frame,
    md5,
    sample_dir,
    tuples,
    write_tree,
)

MODIFIED_AT = at("2024-03-02")
LARGE_PAYLOAD = random.Random(8).randbytes(700_000) * 7
INPUTS_SCHEMA = (
    "absolute_path string, filename string, target string, action string, codec string"
)


@pytest.mark.parametrize(
    "name",
    [
        "decompress_by_mime",
        "decompress_fixed_format",
        "extract_without_sidecars",
        "rebundle_archives",
        "recompress_to_gzip",
        "replay_dead_letters",
        "stream_unpack_announce",
        "unpack_nested",
        "unpack_tag_deliver",
        "untar_members",
    ],
)
def test_queries_return_same_rows_when_payloads_are_spilled(spark, name):
    query = find_queries()[name]
    data_dir = sample_dir("sf0.001")
    with configured(spark, {INLINE_BYTES_CONF: 100}):
        spilled_rows = tuples(query(spark, data_dir))
    assert_same_rows(spilled_rows, tuples(query(spark, data_dir)))


def test_truncated_payload_leaves_no_spool_files(tmp_path):
    def generate_truncated_chunks():
        yield bytes(20)
        raise InvalidPayloadError("cut short")

    with pytest.raises(InvalidPayloadError):
        Spool(str(tmp_path), 10).keep(generate_truncated_chunks())
    assert read_tree(tmp_path) == {}


def test_oversized_chunks_are_split_across_rows(spark, run, tmp_path):
    files = {"big": LARGE_PAYLOAD, "empty": b""}
    root = write_tree(tmp_path / "in", files, MODIFIED_AT)
    listing_df = frame(
        spark,
        "transfer_id bigint, filename string, location string, size bigint, received_at timestamp",
        [
            (len(data), name, str(root / name), len(data), NOW)
            for name, data in files.items()
        ],
    )
    chunks_df = run.store("carrier", read_chunks(listing_df, row_bytes=200_000))
    assert tuples(chunks_df.agg(F.max("chunk_no"), F.max("byte_count"))) == [
        (9, 200_000)
    ]
    receipts_df = receive_uploads(
        run, chunks_df, str(tmp_path / "out"), block_bytes=1 << 20
    )
    assert read_tree(tmp_path / "out") == files
    assert dict(tuples(receipts_df, "filename", "md5")) == {
        name: md5(data) for name, data in files.items()
    }
