"""Column expressions for path strings. None of them access the file system."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from filefeed.functions.columns import ColumnOrName, column

# The ``path`` value for a file at the top level of its feed's folder.
ROOT = "/"


def base_name(path: ColumnOrName) -> Column:
    """Return the part after the last ``/``, or the whole path if there is none."""
    return substring_index(path, "/", -1)


def parent_folder(path: ColumnOrName) -> Column:
    """Return the path up to and including the last ``/``, or an empty string if there is none."""
    return regexp_extract(path, r"(?s)\A.*/", 0)


def without_last_slash(folder: ColumnOrName) -> Column:
    return regexp_replace(folder, r"/\z", "")


def with_trailing_slash(folder: ColumnOrName) -> Column:
    return concat(without_last_slash(folder), lit("/"))


def extension(name: ColumnOrName) -> Column:
    """Return the last file extension, including its dot, or an empty string if there is none."""
    return regexp_extract(name, r"\.[^.]*\z", 0)


def path_parts(path: ColumnOrName) -> Column:
    """Split a path into a struct of ``folder`` (null if absent), ``filename`` and ``extension``."""
    return struct(
        when(column(path).contains("/"), without_last_slash(parent_folder(path))).alias(
            "folder"
        ),
        base_name(path).alias("filename"),
        extension(base_name(path)).alias("extension"),
    )


def resolve_path(
    base: ColumnOrName, path: ColumnOrName, *, backslashes: bool = False
) -> Column:
    """Resolve ``path`` against ``base`` unless absolute, optionally treating backslashes as ``/``."""
    path = translate(path, "\\", "/") if backslashes else column(path)
    return when(path.startswith("/"), path).otherwise(
        concat(with_trailing_slash(base), path)
    )


def is_plain_name(name: ColumnOrName) -> Column:
    """Check whether ``name`` is a single segment that is safe from path traversal. Never null."""
    name = column(name)
    return name.isNotNull() & ~name.isin("", ".", "..") & ~name.contains("/")


def normalize_path(path: ColumnOrName) -> Column:
    """Remove empty and ``.`` segments from a relative path."""
    return array_join(array_remove(array_remove(split(path, "/"), ""), "."), "/")


def enclosing_folders(path: ColumnOrName) -> Column:
    """Return every prefix of ``path`` that ends in ``/``, shortest first."""
    segments = split(path, "/")
    return transform(
        F.slice(segments, 1, size(segments) - 1),
        lambda _, index: concat(
            array_join(F.slice(segments, 1, index + 1), "/"), lit("/")
        ),
    )


def feed_file_path(
    feed: ColumnOrName = "feed",
    path: ColumnOrName = "path",
    filename: ColumnOrName = "filename",
) -> Column:
    """Build a record's file path relative to the root folder of all feeds."""
    subfolder = when(column(path) == ROOT, "").otherwise(column(path))
    return concat(feed, lit("/"), subfolder, filename)


def file_uri(*parts: ColumnOrName) -> Column:
    """Build an unescaped ``file:`` URI from path parts, matching the audit log format."""
    return concat(lit("file:"), *parts)
