"""Registry of queries by name. A query takes a session and a data directory and returns a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "layers",
    "plans",
    "streaming",
    "corrections",
    "quality",
    "reports",
    "fraud",
    "network",
    "learning",
    "synthetic",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions defined in a package's ``queries`` module, keyed by name."""
    module = importlib.import_module(f"lastro.{package}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
