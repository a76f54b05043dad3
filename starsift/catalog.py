"""Registry of built-in queries: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "operators",
    "plans",
    "quality",
    "analytics",
    "sketches",
    "models",
    "streaming",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return a package's queries, keyed by name."""
    module = import_module(f"starsift.{package}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
