"""Batch compression and decompression jobs.

Each job stores a ``records`` table partitioned by ``route``. Its ``failure`` partition is the
quarantine: those rows keep their original payload and record the reason in ``error``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from filefeed import payloads
from filefeed.formats.codecs import WRITE_ONLY
from filefeed.functions.columns import total
from filefeed.operators.compression import compress_files, decompress_files
from filefeed.routes import REFUSED, SUCCESS, failed
from filefeed.settings import validate_feeds, with_settings
from filefeed.sinks.tables import KeyedTable, Run

_PACKED_COLUMNS = ["pack_id", "feed", "filename", "mime_type", *payloads.COLUMNS]


def _with_codec(files: DataFrame, feeds: DataFrame) -> DataFrame:
    return with_settings(files, feeds, "codec", "update_filename")


def compress_by_feed(run: Run, files: DataFrame, feeds: DataFrame) -> DataFrame:
    """Compress every file of a known feed using that feed's codec."""
    validate_feeds(feeds.select("feed", "codec"))
    configured = _with_codec(files, feeds)
    compressed = compress_files(
        configured, col("codec"), col("update_filename"), run.spool
    )
    return run.store("records", compressed, ["route"])


def decompress_by_mime(run: Run, files: DataFrame) -> DataFrame:
    """Decompress each file based on its MIME type. Unrecognized types pass through unchanged."""
    decompressed = decompress_files(files, update_filename=True, spool=run.spool)
    return run.store("records", decompressed, ["route"])


def decompress_by_feed(run: Run, files: DataFrame, feeds: DataFrame) -> DataFrame:
    """Decompress every file of a known feed using that feed's codec, regardless of MIME type.

    Feeds with a write-only codec are recorded in ``refused_feeds`` before any file is read.
    Their files are not stored, and are returned unchanged with the route ``refused``.
    """
    validate_feeds(feeds.select("feed", "codec"))
    is_write_only = col("codec").isin(*WRITE_ONLY)
    refused_feeds = run.store(
        "refused_feeds", feeds.filter(is_write_only).select("feed", "codec")
    )
    readable = _with_codec(files, feeds.filter(~is_write_only))
    decompressed = decompress_files(
        readable, col("codec"), col("update_filename"), run.spool
    )
    refused = with_settings(files, refused_feeds, "codec").withColumns(
        {"route": lit(REFUSED), "size": payloads.size(files)}
    )
    return run.store("records", decompressed, ["route"]).unionByName(
        refused, allowMissingColumns=True
    )


def recompress(run: Run, files: DataFrame, codec: str = "gzip") -> DataFrame:
    """Recompress mixed-codec files to ``codec`` in one pass; return totals per input MIME type."""
    incoming = files.withColumns(
        {"mime_in": col("mime_type"), "bytes_in": payloads.size(files)}
    )
    decompressed = decompress_files(incoming, update_filename=True, spool=run.spool)
    checksummed = decompressed.withColumn("crc32", payloads.crc32(decompressed))
    compressed = compress_files(
        checksummed, codec, update_filename=True, spool=run.spool
    )
    records = run.store("records", compressed, ["route"])
    is_success = col("route") == SUCCESS
    sums = {
        "bytes_in": "bytes_in",
        "plain_bytes": "size_in",
        "crc_sum": "crc32",
        "bytes_out": "size",
    }
    return records.groupBy(coalesce("mime_in", lit("(none)")).alias("mime_type")).agg(
        count("*").alias("files"),
        count_if(~is_success).alias("failed"),
        *(
            total(when(is_success, col(source))).alias(name)
            for name, source in sums.items()
        ),
    )


class DecompressionLedger:
    """Track the latest decompression ``receipts`` and the unresolved ``dead_letters``."""

    def __init__(self, run: Run):
        self._run = run
        self.receipts = KeyedTable(
            run.spark,
            run.path("receipts"),
            ["pack_id"],
            "pack_id bigint, attempts int, route string, size bigint, md5 string",
        )
        self.dead_letters = KeyedTable(
            run.spark,
            run.path("dead_letters"),
            ["pack_id"],
            f"""pack_id bigint, feed string, filename string, mime_type string, {payloads.SCHEMA},
            error string, attempts int""",
        )

    def decompress(self, files: DataFrame) -> None:
        """Run the first decompression attempt, by MIME type, and dead-letter any failures."""
        records = decompress_by_mime(self._run, files).withColumn("attempts", lit(1))
        self.receipts.upsert(
            records.withColumn("md5", payloads.md5(records)), self._run.name
        )
        self.dead_letters.upsert(failed(records), self._run.name)

    def replay(self, feeds: DataFrame) -> None:
        """Retry each dead letter once with its feed's codec, deleting recovered ones from the table."""
        pending = (
            self.dead_letters.read().filter("attempts = 1").select(*_PACKED_COLUMNS)
        )
        retryable = _with_codec(pending, feeds.filter(~col("codec").isin(*WRITE_ONLY)))
        decompressed = decompress_files(
            retryable, col("codec"), col("update_filename"), self._run.spool
        )
        records = self._run.store("replayed", decompressed, ["route"]).withColumn(
            "attempts", lit(2)
        )
        load_id = f"{self._run.name}-replay"
        self.receipts.upsert(records.withColumn("md5", payloads.md5(records)), load_id)
        self.dead_letters.upsert(records, load_id, drop_where=col("route") == SUCCESS)
