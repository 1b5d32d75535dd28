"""List and fetch files from remote sites through any ``SiteClient``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, length, lit, substr, when

from filefeed import payloads
from filefeed.connectors.clients import LOGIN_KEY, SiteClient
from filefeed.functions.paths import ROOT, path_parts, resolve_path
from filefeed.operators.filters import filter_hidden, filter_name, filter_path
from filefeed.routes import SUCCESS
from filefeed.scratch import materialize_and_count
from filefeed.settings import broadcast_if_small

_SITE_COLUMNS = [*LOGIN_KEY, "home_dir"]


@dataclass(frozen=True)
class ListOptions:
    """Recursion and filter options for a listing. Regexes use Java syntax and must match in full.

    ``path_regex`` applies to a file's folder relative to ``home_dir``, without the trailing ``/``.
    """

    recurse: bool = True
    follow_links: bool = False
    ignore_dotted: bool = True
    file_regex: str | None = None
    path_regex: str | None = None
    depth_limit: int = 100


def walk_folders(
    client: SiteClient, sites: DataFrame, options: ListOptions
) -> DataFrame:
    """Return each ``folder`` reachable from a site's ``home_dir``, with its minimum ``depth``.

    Traverses all sites together, breadth first, and materializes the results after each pass.
    Visited folders are skipped, so the traversal terminates on symlink cycles.
    """
    frontier = sites.select(
        *_SITE_COLUMNS, col("home_dir").alias("folder"), lit(0).alias("depth")
    )
    visited, depth = frontier, 0
    max_depth = options.depth_limit - 1 if options.recurse else 0
    while depth < max_depth:
        levels = []
        for _ in range(min(client.levels_per_pass, max_depth - depth)):
            levels.append(
                _list_subfolders(client, levels[-1] if levels else frontier, options)
            )
        depth += len(levels)
        discovered = reduce(DataFrame.unionByName, levels)
        if options.follow_links:
            min_depths = discovered.groupBy(*_SITE_COLUMNS, "folder").agg(
                F.min("depth").alias("depth")
            )
            discovered = min_depths.join(visited, ["host", "folder"], "left_anti")
        materialized, frontier_count = materialize_and_count(
            discovered, col("depth") == depth
        )
        visited = visited.unionByName(materialized)
        frontier = materialized.filter(col("depth") == depth)
        if not frontier_count:
            break
    return visited


def _list_subfolders(
    client: SiteClient, folders: DataFrame, options: ListOptions
) -> DataFrame:
    subfolders = client.subfolders(folders, options.follow_links)
    if options.ignore_dotted:
        subfolders = subfolders.filter("NOT startswith(name, '.')")
    next_level = subfolders.selectExpr(
        *_SITE_COLUMNS, "subfolder AS folder", "depth + 1 AS depth"
    )
    return next_level.distinct() if options.follow_links else next_level


def select_remote_files(entries: DataFrame, options: ListOptions) -> DataFrame:
    """Filter entries to the files matching ``options``. Requires ``folder`` and ``home_dir``.

    Adds ``filename``, ``remote_path`` and ``path``. ``path`` is the folder relative to the site's
    ``home_dir``, or the full folder path if it lies outside ``home_dir``.
    """
    folder, home = col("folder"), col("home_dir")
    path = (
        when(folder == home, ROOT)
        .when(folder.startswith(home), substr(folder, length(home) + 1))
        .otherwise(folder)
    )
    files = entries.filter("kind = 'file'").withColumns(
        {"path": path, "filename": col("name"), "remote_path": concat("folder", "name")}
    )
    if not options.recurse:
        files = files.filter(folder == home)
    if options.ignore_dotted:
        # A symlink that is not itself hidden may point into a hidden folder.
        files = filter_hidden(files, include_folders=not options.follow_links)
    if options.file_regex is not None:
        files = filter_name(files, options.file_regex)
    if options.path_regex is not None:
        files = filter_path(files, options.path_regex)
    return files.drop("name", "kind")


def list_remote_files(
    client: SiteClient, sites: DataFrame, options: ListOptions = ListOptions()
) -> DataFrame:
    """List the files on reachable sites, with their attributes. Symlinks are never listed."""
    return select_remote_files(
        client.entries(walk_folders(client, sites, options)), options
    )


def with_remote_path(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the site's ``home_dir`` and resolve ``remote_file`` against it as ``remote_path``."""
    with_home_dir = requests.join(
        broadcast_if_small(sites.select("host", "home_dir")), "host", "left"
    )
    return with_home_dir.withColumn(
        "remote_path", resolve_path("home_dir", "remote_file")
    )


def fetch_files(client: SiteClient, requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Fetch each request's ``remote_file`` as a file record with its ``uri``.

    ``route`` is ``success``, ``not.found``, ``permission.denied`` or ``comms.failure``.
    """
    records = client.fetch(with_remote_path(requests, sites))
    parts = path_parts("remote_file")
    metadata = {
        "path": parts["folder"],
        "filename": parts["filename"],
        "size": payloads.size(records),
        "uri": concat(
            lit("ftp://"), concat_ws(":", "host", "port"), lit("/"), "remote_file"
        ),
    }
    is_success = col("route") == SUCCESS
    return records.withColumns(
        {name: when(is_success, value) for name, value in metadata.items()}
    )
