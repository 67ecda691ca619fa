"""Catalog of named queries that run against a data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "events",
    "analyses",
    "dashboard",
    "accounts",
    "network",
    "models",
    "synthetic",
    "plans",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the functions defined in each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"forgepulse.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
    }
