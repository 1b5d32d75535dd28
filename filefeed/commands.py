"""CLI command handlers. Their docstrings are used as the help text."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, expr, lit, ltrim

from filefeed.connectors.brokers import FolderBrokers, KafkaBrokers
from filefeed.connectors.clients import Brokers, SiteClient
from filefeed.connectors.live_ftp import FtpSiteClient
from filefeed.connectors.live_http import LiveHttpClient
from filefeed.connectors.snapshot import (
    SnapshotHttpClient,
    SnapshotSiteClient,
    create_stub_endpoint,
)
from filefeed.operators.compression import compress_files, decompress_files
from filefeed.plans import bundles, relay, remote, uploads, web
from filefeed.plans.conversion import convert_files
from filefeed.plans.forwarding import forward_files
from filefeed.plans.ingest import ingest_directory
from filefeed.plans.release import release_delivered
from filefeed.plans.remote_upload import upload_feed_files
from filefeed.plans.shipping import ship_bundles
from filefeed.plans.verification import verify_destination
from filefeed.queries.catalog import find_queries
from filefeed.queries.common import OUTPUT_SETTING
from filefeed.sinks.tables import Run
from filefeed.sources.folders import list_files
from filefeed.streaming.pickup import FolderWatcher
from filefeed.streaming.relay import FeedRelay
from filefeed.streaming.runner import await_all


def ingest(run: Run, args: Namespace) -> DataFrame:
    """Ingest the files in INPUT/FEED into the table OUTPUT/records."""
    feeds = _table(run, args.settings)
    records = ingest_directory(run, args.input, feeds, args.now, remove=args.remover)
    return records.groupBy("feed").count()


def watch(run: Run, args: Namespace) -> DataFrame:
    """Continuously ingest new files from INPUT/FEED into the table OUTPUT/records."""
    feeds = _table(run, args.settings)
    watcher = FolderWatcher(
        run.spark, args.input, run.folder, args.batch_size, feeds, args.remover
    )
    await_all(*watcher.start(args.every))
    return watcher.records.read().groupBy("feed").count()


def run_feeds(run: Run, args: Namespace) -> DataFrame:
    """Deliver the file records in INPUT and publish notifications, using each feed's settings."""
    return relay.run_feeds(
        run,
        _addressed(_table(run, args.input), args),
        _table(run, args.settings),
        _destination(run, args),
        _brokers(run, args),
        args.now,
        target_entries=_table(run, args.existing),
        remove=args.remover,
    )


def stream_feeds(run: Run, args: Namespace) -> DataFrame:
    """Continuously deliver new file records from the table INPUT and publish notifications."""
    job = FeedRelay(
        _table(run, args.settings),
        run.folder,
        _destination(run, args),
        _brokers(run, args),
        args.batch_size,
        args.now,
        _table(run, args.existing),
        args.remover,
    )
    reader = run.spark.readStream.schema(_table(run, args.input).drop("load").schema)
    files = reader.option("recursiveFileLookup", True).parquet(args.input)
    await_all(job.start(_addressed(files, args), args.every))
    return job.accounts().groupBy("verdict", "outcome").count()


def release(run: Run, args: Namespace) -> DataFrame:
    """Remove the source files in INPUT/FEED that still match their delivery receipts."""
    receipts = _table(run, args.receipts)
    feeds = _table(run, args.settings)
    actions = release_delivered(run, receipts, feeds, args.input, args.remover)
    return actions.groupBy("action").count()


def verify(run: Run, args: Namespace) -> DataFrame:
    """Report missing, changed and unexpected files in the destination INPUT to OUTPUT/findings."""
    findings = verify_destination(run, _table(run, args.receipts), args.input)
    return findings.groupBy("finding").count()


def compress(run: Run, args: Namespace) -> DataFrame:
    """Compress the file records in INPUT into the table OUTPUT/records."""
    compressed = compress_files(_table(run, args.input), args.codec, True, run.spool)
    return run.store("records", compressed, ["route"]).groupBy("route").count()


def decompress(run: Run, args: Namespace) -> DataFrame:
    """Decompress the file records in INPUT into the table OUTPUT/records."""
    decompressed = decompress_files(
        _table(run, args.input), args.codec, True, run.spool
    )
    return run.store("records", decompressed, ["route"]).groupBy("route").count()


def convert(run: Run, args: Namespace) -> DataFrame:
    """Compress, decompress or untar each file under INPUT into a folder named after its path."""
    target = concat(ltrim("path", lit("/")), "filename")
    job_columns = {"action": lit(args.action), "codec": lit(args.codec).cast("string")}
    inputs = list_files(run.spark, args.input).withColumns(
        {"target": target, **job_columns}
    )
    return (
        convert_files(run, inputs, _destination(run, args))
        .receipts.groupBy("route")
        .count()
    )


def unpack(run: Run, args: Namespace) -> DataFrame:
    """Decompress and untar the archives in INPUT into one folder per feed and day."""
    receipts = relay.unpack_and_deliver(
        run, _table(run, args.input), _destination(run, args)
    )
    return receipts.groupBy("outcome").count()


def bundle(run: Run, args: Namespace) -> DataFrame:
    """Bundle the file records in INPUT into one ZIP per feed for the last hour."""
    files = _table(run, args.input)
    feeds = _table(run, args.settings)
    if args.backfill:
        return bundles.backfill(run, files, feeds, args.now, _destination(run, args))
    return bundles.bundle_hour(
        run, files, feeds, args.now, _destination(run, args), args.remover
    )


def ship(run: Run, args: Namespace) -> DataFrame:
    """Bundle the files in INPUT/FEED that are due and write the ZIPs to the table OUTPUT/carrier."""
    feeds = _table(run, args.settings)
    return ship_bundles(
        run, args.input, feeds, args.now, _destination(run, args), args.remover
    )


def send(run: Run, args: Namespace) -> DataFrame:
    """Split the file records in INPUT into chunks and write them to the table OUTPUT/carrier."""
    chunks = uploads.send_uploads(run, _table(run, args.input), args.now)
    return chunks.agg(count("*").alias("chunks"), F.sum("byte_count").alias("bytes"))


def receive(run: Run, args: Namespace) -> DataFrame:
    """Reassemble files from the chunks in the carrier table INPUT."""
    receipts = uploads.receive_uploads(
        run, _table(run, args.input), _destination(run, args)
    )
    return receipts.groupBy("route").count()


def list_sites(run: Run, args: Namespace) -> DataFrame:
    """List the files on all sites and write the result to the table OUTPUT/listing."""
    listing = remote.list_sites(
        run, _create_site_client(run, args), _table(run, args.sites)
    )
    return listing.groupBy("host").count()


def fetch(run: Run, args: Namespace) -> DataFrame:
    """Fetch the files requested in the table INPUT into the table OUTPUT/records."""
    requests = _table(run, args.input)
    sites = _table(run, args.sites)
    records = remote.fetch_requested(
        run, _create_site_client(run, args), requests, sites
    )
    return records.groupBy("route").count()


def upload(run: Run, args: Namespace) -> DataFrame:
    """Upload the file records in INPUT to their feeds' sites."""
    tables = _read_tables(run, args.input, args.settings, args.sites)
    return (
        upload_feed_files(run, _create_site_client(run, args), *tables)
        .groupBy("outcome")
        .count()
    )


def forward(run: Run, args: Namespace) -> DataFrame:
    """Fetch the files in the table INPUT, forward them over HTTP and post-process the originals."""
    requests, sites, entries = _read_tables(run, args.input, args.sites, args.snapshot)
    http_client = (
        create_stub_endpoint(run.spark, args.endpoint)
        if args.snapshot
        else LiveHttpClient()
    )
    listing = None if entries is None else entries.drop("content")
    site_client = _create_site_client(run, args)
    return forward_files(
        run, site_client, http_client, args.endpoint, requests, sites, listing
    )


def call(run: Run, args: Namespace) -> DataFrame:
    """Send the HTTP requests in the table INPUT, writing OUTPUT/lookups and OUTPUT/receipts."""
    requests, sites, entries = _read_tables(run, args.input, args.sites, args.snapshot)
    client = SnapshotHttpClient(sites, entries) if args.snapshot else LiveHttpClient()
    lookups = run.once("lookups", lambda: web.fetch_urls(run, client, requests))
    receipts = web.send_requests(run, client, requests)
    return (
        lookups.select("route").union(receipts.select("route")).groupBy("route").count()
    )


def query(run: Run, args: Namespace) -> DataFrame:
    """Run a predefined query on the tables in the folder INPUT and save it to OUTPUT/NAME."""
    run.spark.conf.set(OUTPUT_SETTING, run.folder)
    try:
        return run.once(
            args.name, lambda: find_queries()[args.name](run.spark, args.input)
        )
    finally:
        run.spark.conf.unset(OUTPUT_SETTING)


def _table(run: Run, path: str | None) -> DataFrame | None:
    return None if path is None else run.spark.read.parquet(path)


def _read_tables(run: Run, *paths: str | None) -> list[DataFrame | None]:
    return [_table(run, path) for path in paths]


def _destination(run: Run, args: Namespace) -> str:
    return args.destination or run.path("destination")


def _addressed(files: DataFrame, args: Namespace) -> DataFrame:
    return (
        files.withColumn("target_dir", expr(args.target_dir))
        if args.target_dir
        else files
    )


def _brokers(run: Run, args: Namespace) -> Brokers:
    if args.kafka:
        return KafkaBrokers(dict(args.kafka))
    return FolderBrokers(run.spark, run.path("brokers"))


def _create_site_client(run: Run, args: Namespace) -> SiteClient:
    if args.snapshot:
        return SnapshotSiteClient(
            _table(run, args.sites), _table(run, args.snapshot), run.path("hosts")
        )
    return FtpSiteClient(
        args.passwords, spool=run.spool, remove=vars(args).get("remover")
    )
