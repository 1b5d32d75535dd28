"""List, fetch and mirror files from remote sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from filefeed.connectors.clients import LOGIN_KEY, SiteClient
from filefeed.operators.manifests import compare_with_local, number_batches
from filefeed.plans.attempts import call_unless_settled
from filefeed.routes import COMMS_FAILURE
from filefeed.scratch import materialize
from filefeed.settings import broadcast_if_small
from filefeed.sinks.tables import Run
from filefeed.sources.remote import ListOptions, fetch_files, list_remote_files


def find_reachable_sites(run: Run, client: SiteClient, sites: DataFrame) -> DataFrame:
    """Return the reachable sites. All sites are stored in ``site_status`` with any ``error``."""
    offline = sites.filter("NOT online").withColumn(
        "error", lit("the site is marked offline")
    )
    status = run.store(
        "site_status", client.probe(sites.filter("online")).unionByName(offline)
    )
    return status.filter("error IS NULL").drop("error")


def list_sites(
    run: Run,
    client: SiteClient,
    sites: DataFrame,
    options: ListOptions = ListOptions(),
    batch_size: int | None = 5000,
) -> DataFrame:
    """Store the ``listing`` of all reachable sites, numbering batches per host in path order."""

    def build_listing() -> DataFrame:
        files = list_remote_files(
            client, find_reachable_sites(run, client, sites), options
        )
        if batch_size is None:
            return files
        return number_batches(materialize(files), ["host"], ["remote_path"], batch_size)

    return run.once("listing", build_listing)


def fetch_requested(
    run: Run, client: SiteClient, requests: DataFrame, sites: DataFrame
) -> DataFrame:
    """Fetch each distinct request into the ``records`` table, partitioned by route.

    Later runs retry only the requests whose site was unreachable.
    """
    return call_unless_settled(
        run,
        "records",
        requests.distinct(),
        "request_id",
        lambda pending: fetch_files(client, pending, sites),
        settled=lambda records: records.filter(col("route") != COMMS_FAILURE),
    )


def plan_mirror(
    run: Run, remote_entries: DataFrame, local_files: DataFrame
) -> DataFrame:
    """Store the remote/local ``comparison`` and a ``fetch_list`` of missing or stale files."""
    comparison = run.store(
        "comparison", compare_with_local(remote_entries, local_files)
    )
    run.store("fetch_list", comparison.filter("status != 'current'").drop("file_id"))
    return comparison


def mirror_sites(
    run: Run,
    client: SiteClient,
    remote_entries: DataFrame,
    local_files: DataFrame,
    sites: DataFrame,
) -> DataFrame:
    """Plan a mirror and fetch the files in its ``fetch_list`` into ``records``.

    Each file version is retried across runs until it is fetched successfully. A change in size or
    modification time counts as a new version.
    """
    plan_mirror(run, remote_entries, local_files)
    logins = broadcast_if_small(sites.select(*LOGIN_KEY))
    requests = run.table("fetch_list").read([run.name]).join(logins, "host", "left")
    return call_unless_settled(
        run,
        "records",
        requests,
        "version_id",
        lambda pending: fetch_files(client, pending, sites),
    )
