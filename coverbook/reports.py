"""Registry of predefined queries from all packages. Each takes a SparkSession and a data directory or warehouse."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "sources",
    "staging",
    "marts",
    "quality",
    "plans",
    "actuarial",
    "estimates",
    "models",
    "synthetic",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"coverbook.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
