"""Column expressions for a file record's free-form attribute map."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    create_map,
    lit,
    map_concat,
    map_filter,
    map_zip_with,
)

from filefeed.functions.columns import ColumnOrName
from filefeed.functions.times import format_file_time

MIME_TYPE = "mime.type"


def filter_non_null_pairs(pairs: ColumnOrName) -> Column:
    """Drop ``(name, value)`` pairs with a null name or value, preserving order."""
    return F.filter(
        pairs, lambda pair: pair["name"].isNotNull() & pair["value"].isNotNull()
    )


def pairs_to_map(pairs: ColumnOrName) -> Column:
    """Convert the non-null pairs to a map, keeping the last value for duplicate names."""

    def upsert_pair(attributes: Column, pair: Column) -> Column:
        other_entries = map_filter(attributes, lambda name, _: name != pair["name"])
        return map_concat(other_entries, create_map(pair["name"], pair["value"]))

    return aggregate(filter_non_null_pairs(pairs), _empty_map(), upsert_pair)


def update_attributes(
    attributes: ColumnOrName,
    put: Mapping[str, Column] | None = None,
    remove: Iterable[str] = (),
) -> Column:
    """Drop the keys in ``remove``, then upsert the entries in ``put``.

    A null map is treated as empty, and null values in ``put`` are ignored.
    """
    entries = [
        part for name, value in (put or {}).items() for part in (lit(name), value)
    ]
    updates = map_filter(
        create_map(*entries).cast("map<string,string>"),
        lambda _, value: value.isNotNull(),
    )
    retained = map_filter(
        coalesce(attributes, _empty_map()), lambda name, _: ~name.isin(*remove)
    )
    return map_zip_with(retained, updates, lambda _, old, new: coalesce(new, old))


def standard_attributes() -> dict[str, Column]:
    """Map the attribute names that consumers expect on every file to the record's values."""
    return {
        "filename": col("filename"),
        "path": col("path"),
        "absolute.path": col("absolute_path"),
        "file.lastModifiedTime": format_file_time("mtime"),
        "file.creationTime": format_file_time("arrived_at"),
        "file.owner": col("owner_name"),
        "file.group": col("group_name"),
        "file.permissions": col("permissions"),
    }


def _empty_map() -> Column:
    return create_map().cast("map<string,string>")
