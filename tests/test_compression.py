import gzip
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from filefeed.operators.compression import compress_files, decompress_files
from filefeed.plans import compression as jobs
from filefeed.queries import audit, compression, remote
from filefeed.queries.common import read_table, read_tables
from filefeed.routes import failed, succeeded
from filefeed.settings import SettingsError
from tests import models
from tests.helpers import (
    assert_same_rows,
    frame,
    md5,
    run_sql,
    read_sample_rows,
    tuples,
)


@pytest.fixture(scope="module")
def packed(data_dir) -> list[dict]:
    return read_sample_rows(data_dir, "packed_files")


@pytest.fixture(scope="module")
def by_mime(session, packed) -> list[dict]:
    return [models.reference_decode_by_mime(session, row) for row in packed]


@pytest.fixture(scope="module")
def feeds(data_dir) -> dict[str, dict]:
    return {row["feed"]: row for row in read_sample_rows(data_dir, "feeds")}


def summarize_output(row: dict) -> tuple:
    return (
        row["route"],
        row["filename"],
        row["mime_type"],
        len(row["content"]),
        md5(row["content"]),
    )


def test_decompress_by_mime(spark, data_dir, by_mime):
    expected = [(row["pack_id"], *summarize_output(row)) for row in by_mime]
    assert_same_rows(tuples(compression.decompress_by_mime(spark, data_dir)), expected)


def test_decompress_fixed_format(spark, data_dir, packed, feeds):
    expected = []
    for row in packed:
        if feed := feeds.get(row["feed"]):
            result = models.decoded(spark, row, feed["codec"], feed["update_filename"])
            if feed["codec"] == "snappy-hadoop":
                result["route"] = "refused"
            expected.append((row["pack_id"], feed["codec"], *summarize_output(result)))
    assert_same_rows(
        tuples(compression.decompress_fixed_format(spark, data_dir)), expected
    )


def test_compress_files(spark, data_dir, feeds):
    expected = []
    for file in read_sample_rows(data_dir, "feed_files"):
        if feed := feeds.get(file["feed"]):
            codec = feed["codec"]
            name = file["filename"]
            content = file["content"]
            outcome = ("failure", name, None, None, None)
            if content is not None:
                name += models.EXTENSIONS[codec] * feed["update_filename"]
                outcome = (
                    "success",
                    name,
                    models.CODEC_TO_MIME[codec],
                    len(content),
                    md5(content),
                )
            expected.append((file["file_id"], codec, *outcome))
    result = compression.compress_files(spark, data_dir)
    assert_same_rows(tuples(result.drop("size_out")), expected)
    assert result.filter("(size_out IS NULL) != (route = 'failure')").isEmpty()


def test_stored_compressed_records_round_trip(spark, run, data_dir):
    files, settings = read_tables(spark, data_dir, "feed_files", "feeds")
    stored = jobs.compress_by_feed(
        run, files.withColumn("plain", col("content")), settings
    )
    records = tuples(succeeded(stored), "codec", "content", "size", "plain")
    for codec, content, size, original in records:
        assert (models.decode(spark, codec, content), size) == (original, len(content))
    assert failed(stored).filter("error IS NULL").isEmpty()


def test_recompress_to_gzip(spark, run, data_dir, packed, by_mime):
    totals = defaultdict(lambda: [0] * 5)
    for row, decoded in zip(packed, by_mime):
        stats = (
            len(row["content"]),
            len(decoded["content"]),
            zlib.crc32(decoded["content"]),
        )
        metrics = (1, 0, *stats) if decoded["route"] == "success" else (1, 1, 0, 0, 0)
        mime = "(none)" if row["mime_type"] is None else row["mime_type"]
        totals[mime] = [a + b for a, b in zip(totals[mime], metrics)]
    result = compression.recompress_to_gzip(spark, data_dir).drop("bytes_out")
    assert_same_rows(
        tuples(result), [(mime, *metrics) for mime, metrics in totals.items()]
    )

    jobs.recompress(run, read_table(spark, data_dir, "packed_files"))
    columns = ["pack_id", "filename", "mime_type", "content"]
    stored = {row[0]: row[1:] for row in tuples(run.table("records").read(), *columns)}
    for decoded in by_mime:
        name, mime_type, content = stored[decoded["pack_id"]]
        if decoded["route"] == "success":
            assert (name, mime_type) == (
                decoded["filename"] + ".gz",
                "application/gzip",
            )
            content = gzip.decompress(content)
        assert content == decoded["content"]


def test_replay_dead_letters(spark, run, data_dir, by_mime, feeds):
    expected = []
    for row in by_mime:
        codec = feeds.get(row["feed"], {}).get("codec", "snappy-hadoop")
        retried = row["route"] == "failure" and codec != "snappy-hadoop"
        route, _, _, *metadata = summarize_output(
            models.decoded(spark, row, codec) if retried else row
        )
        expected.append((row["pack_id"], 1 + retried, route, *metadata))
    assert_same_rows(tuples(compression.replay_dead_letters(spark, data_dir)), expected)

    files, settings = read_tables(spark, data_dir, "packed_files", "feeds")
    for _ in range(2):
        ledger = jobs.DecompressionLedger(run)
        ledger.decompress(files)
        ledger.replay(settings)
    assert_same_rows(tuples(ledger.receipts.read()), expected)
    unresolved = [(row[0], row[4]) for row in expected if row[2] == "failure"]
    assert_same_rows(
        tuples(ledger.dead_letters.read(), "pack_id", F.md5("content")), unresolved
    )


def test_lineage_events(spark, data_dir, packed, by_mime):
    expected = []
    for row, decoded in zip(packed, by_mime):
        origin = ("packed", row["pack_id"])
        size = len(decoded["content"])
        source = f"file:/in/{row['feed']}/{row['filename']}"
        expected.append((*origin, "RECEIVE", source, None, len(row["content"])))
        if decoded["decoded"]:
            expected.append((*origin, "MODIFY", None, None, size))
        if decoded["route"] == "success":
            target = f"file:/out/{row['feed']}/{decoded['filename']}"
            expected.append((*origin, "SEND", target, None, size))
    for fetch in run_sql(remote.FTP_FETCH_SQL, data_dir).to_pylist():
        origin = ("request", fetch["request_id"])
        if fetch["route"] == "success":
            expected.append((*origin, "FETCH", fetch["uri"], None, fetch["size"]))
        elif fetch["route"] != "comms.failure":
            expected.append((*origin, "ROUTE", None, fetch["route"], None))
    assert_same_rows(
        tuples(audit.lineage_events(spark, data_dir).drop("duration_ms")), expected
    )


def test_compress_by_mime_type(spark):
    rows = [
        ("a", mime_type, b"x")
        for mime_type in ("application/x-gzip", "text/plain", None)
    ]
    files = frame(spark, "filename string, mime_type string, content binary", rows)
    result = compress_files(files, update_filename=True)
    assert tuples(result, "route", "filename", "mime_type", col("content") == b"x") == [
        ("success", "a.gz", "application/gzip", False),
        ("success", "a", "text/plain", True),
        ("failure", "a", None, True),
    ]


def test_unsupported_codecs_are_rejected_before_execution(spark, run):
    files = frame(
        spark, "feed string, filename string, content binary", [("f", "a", b"x")]
    )
    with pytest.raises(ValueError, match="rar"):
        compress_files(files, "rar")
    with pytest.raises(ValueError, match="snappy-hadoop"):
        decompress_files(files, "snappy-hadoop")
    with pytest.raises(SettingsError, match="codec"):
        jobs.compress_by_feed(
            run, files, frame(spark, "feed string, codec string", [("f", "rar")])
        )
