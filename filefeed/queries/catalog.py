"""Discover the built-in queries and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from filefeed import queries

Query = Callable[[SparkSession, str], DataFrame]


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the module's public functions with the signature ``(SparkSession, str) -> DataFrame``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(function.__annotations__.values())
        == ["SparkSession", "str", "DataFrame"]
    }


def find_queries() -> dict[str, Query]:
    queries_by_name: dict[str, Query] = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        queries_by_name |= get_module_queries(importlib.import_module(module.name))
    return queries_by_name
